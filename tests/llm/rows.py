"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: NULLs, empty and blank texts, one word, repeated rows and ids, odd characters.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (5, "two words"), (6, "Ünï   códe # ## <b>"),
       (None, "no id here at all"), (None, None), (7, "x" * 5000), (7, "another text with the same id")]


def prose(rng: random.Random, n: int, pool: int = 400) -> str:
    """``n`` invented words."""
    return " ".join(f"w{rng.randrange(pool)}{'.' if rng.random() < 0.1 else ''}" for _ in range(n))


def documents(spark, rows):
    """Rows (doc_id, text) or (doc_id, text, source) as a documents table in several partitions."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1]) if r[1] else None) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
