"""Prepare a corpus: reject toxic texts, drop near copies and benchmark leaks, mask secrets, mix the sources.

``STAGES`` names the steps in order. Each takes (spark, docs, tables folder)
and works on all rows that the step before kept; ``run`` applies them to the
documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, near_duplicates, secret_scan, toxicity
from tillroll.llm.queries import table
from tillroll.llm.texts import written


def packed(docs: DataFrame) -> DataFrame:
    """The documents with their whole rows in ``_document``, out of the way of the operators' own columns."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("_document"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score less than 0.7 for toxicity."""
    model = toxicity.fit_on_labels(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(packed(docs), model, keep=["_document"]).where("score < 0.7").select("_document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and documents without an id."""
    dropped = near_duplicates.group_near_copies(docs).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.find_passages(packed(docs), table(spark, sf_dir, "benchmark"), keep=["_document"])
    leak = decontamination.is_contaminated(F.col("n_words"), decontamination.hit_words(F.col("hits")))
    return found.where(~leak).select("_document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew."""
    found = secret_scan.find_secrets(packed(docs), keep=["_document"])
    masked = found.withColumn("_text", secret_scan.redact(F.col("_document.text"), F.col("secrets")))
    rows = masked.withColumn("_document", F.col("_document").withField("text", F.col("_text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("_document", F.col("_document").withField("n_chars", F.length("_text").cast("long")))
    return rows.select("_document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in a stream that mixes the sources by their smoothed sizes."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the documents of ``sf_dir``; every step's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
