"""The operators over the stored tables, each on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm import (decontaminate, exactdedup, fillmiddle, lm, maintext, mixing, passages, quality, qualityrules,
                         resampling, sequences, sharding, simhash)
from voltide.llm.text import fold, read_table
from voltide.session import stored

#: The id after each document in token files.
END_ID = 2
#: Documents with at least this score are good.
GOOD = 0.7


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Classifier:
    """Trained on the labels outside fold 2 of 4, which is held out."""
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 4) != 2)
    return quality.train(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: a score from 0 to 1, and whether it is good."""
    docs = read_table(spark, folder, "documents")
    model = quality_classifier(spark, docs, folder)
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in Arrow files, read back: place, length and checksum of each."""
    return sequences.round_trip(read_table(spark, folder, "documents"), tokenizer_path(), END_ID)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate class."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 by source takes."""
    found = mixing.mixture(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    found = sharding.assign(read_table(spark, folder, "documents"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return maintext.extract(read_table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exactdedup.duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 chance of every document under a bigram model of all but fold 2 of 7."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    return lm.score(docs, "held_out")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measured in every document, which it fails, and whether the strict policy keeps it."""
    entries = stored(qualityrules.ledger(read_table(spark, folder, "documents")), "rule-ledger")
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~qualityrules.passes(qualityrules.BASE)).alias("base_failed"),
                          qualityrules.passes(qualityrules.STRICT).alias("kept"), "failed")


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for training to fill gaps: its cuts, and digests of the output and of the text rebuilt from it."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    made = read_table(spark, folder, "documents").select("doc_id", fillmiddle.transformed().alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(fillmiddle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents drawn for their likeness to the benchmark's texts, with every document's score."""
    found = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
