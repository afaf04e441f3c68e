"""The text operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    fingerprints,
    languages,
    main_text,
    mixing,
    near_duplicates,
    periodic_runs,
    repeats,
    resampling,
    secret_scan,
    token_counts,
    toxicity,
    whitening,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier part of it, has already."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw half of the documents in proportion to how much they resemble those labelled as good."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    target = resampling.good_texts(docs, table(spark, tables_dir, "labels"))
    return resampling.resample(docs, target, keep=["doc_id"])


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles are at least three quarters alike."""
    return near_duplicates.group_near_copies(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a stream that mixes the sources by their smoothed sizes."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, keep=["doc_id", "source", "n_chars"])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited version whose end comes from the next document.

    ``near_edited`` and ``near_next`` compare the document with its edited
    version and with the next document.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    n = F.length(text)
    versions = fingerprints.with_followers(docs).select(
        "doc_id",
        text.alias("text"),
        F.concat(F.left(text, n - F.floor(n / 4)), F.left(F.coalesce("head", F.lit("")), F.floor(n / 4))).alias("edited"),
        "digests",
        "next_digests",
    )
    digests = versions.withColumn("edited_digests", fingerprints.paragraph_digests(F.col("edited")))
    none = F.array().cast("array<bigint>")
    sketches = digests.withColumn("next_digests", F.coalesce("next_digests", none)).select(
        "*",
        fingerprints.sketch(F.col("digests")).alias("sketch"),
        fingerprints.sketch(F.col("edited_digests")).alias("edited_sketch"),
        fingerprints.sketch(F.col("next_digests")).alias("next_sketch"),
    )

    def near(other: str) -> Column:
        return fingerprints.likeness(*map(F.col, ("digests", f"{other}_digests", "sketch", f"{other}_sketch")))

    return sketches.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text"), F.col("sketch")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited"), F.col("edited_sketch")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        near("next").alias("near_next"),
    )


def remainder(by: int) -> Column:
    """A fixed share of the documents: the checksum of the id modulo ``by``."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that two thirds of the labels may train."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(docs, table(spark, tables_dir, "labels").where(remainder(3) != 1))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that three quarters of the documents may train."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(remainder(4) != 2))
    found = languages.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and from which items."""
    found = decontamination.find_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    counted = found.select("doc_id", "n_words", decontamination.hit_words(F.col("hits")).alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets of each document, with those only one source holds."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"), keep=["doc_id"])
    certain = F.filter("secrets", lambda s: s["kind"].isin([k.name for k in secret_scan.CERTAIN]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k.name) for k in secret_scan.CERTAIN],
        F.sha2(secret_scan.joined_spans(certain), 256).alias("base_sha256"),
        secret_scan.joined_spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four main directions of the distinct ones, one row for each direction."""
    rows = table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(rows)
    shares = [float(v) for v in model.variances / (model.total_variance or float("nan"))]
    found = whitening.whiten(rows, model, keep=["vec_id"])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(shares or [0.0]), F.col("place") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def with_planted_loops(docs: DataFrame) -> DataFrame:
    """Make a tenth of the texts, picked by their id's checksum, repeat some of their words up to the end.

    Such a text goes on from its word a with copies of the p words that start there.
    """
    checksum = F.crc32(F.col("doc_id").cast("string"))
    words = docs.select("*", F.when(checksum % 10 == 0, F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).alias("_words"))
    n, g = F.size("_words"), F.floor(checksum / 10)
    a = (g % n).cast("int")
    p = (1 + F.floor((n - a) / (3 + g % 8))).cast("int")
    sized = words.select("*", n.alias("_n"), F.when(n > 0, a).alias("_a"), F.when(n > 0, p).alias("_p"))
    copies = F.flatten(F.array_repeat(F.slice("_words", F.col("_a") + 1, F.col("_p")), F.ceil((F.col("_n") - F.col("_a")) / F.col("_p")).cast("int")))
    looped = F.concat(F.slice("_words", F.lit(1), F.col("_a")), F.slice(copies, F.lit(1), F.col("_n") - F.col("_a")))
    return sized.select("doc_id", F.when(F.col("_n") > 0, F.array_join(looped, " ")).otherwise(F.col("text")).alias("text"))


def word_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic runs of every document, a tenth of them made to loop, and the texts without the repeats."""
    docs = with_planted_loops(table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = periodic_runs.find_periodic_runs(docs, keep=["doc_id"])
    # The greatest length comes first; equally long runs keep their order by start, then period.
    ranked = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    top = found.withColumn("_top", F.get(ranked, F.lit(0)))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_top.start",
        "_top.length",
        "_top.period",
        F.floor(F.col("_top.length") * 1000 / F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than a context of 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
