"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``queries`` applies them to the
stored tables.  Texts are read whole, as UTF-8 bytes.
"""
