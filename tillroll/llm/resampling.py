"""Choose texts like a target collection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over all
texts, one over the target texts. A text's weight is the ratio of its chances
under the two. Adding Gumbel noise to the logarithms of the weights and taking
the largest sums draws texts without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import TextFunction, bounded_sample, column, map_texts, written

BUCKETS = 10_000


def buckets(text: bytes | None) -> np.ndarray:
    """The hash buckets of the words and word pairs of a text, in lower case."""
    parts = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) >> np.uint64(7)
    return np.concatenate([hashes % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)]).astype(np.int64)


def model(texts: DataFrame, text: str) -> np.ndarray:
    """Chance of each bucket over all texts; every bucket starts with one observation."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total += np.bincount(buckets(value), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], names=["bucket", "n"])

    counted = texts.select(column(text).cast("binary")).mapInArrow(count, "bucket int, n long")
    counts = np.ones(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] += row["n"]
    return counts / counts.sum()


def _weigher(ratios: np.ndarray, length: int) -> TextFunction:
    def weigh(texts: list[bytes | None]) -> list[list[float]]:
        found = (buckets(t) for t in texts)
        return [[float(ratios[b].mean()) * length if len(b) else -float(length) for b in found]]

    return weigh


def smallest_taken(scores: DataFrame, score: str, k: int) -> int | None:
    """The k-th largest value of a long column, found by counting ever narrower ranges."""
    low, high = scores.agg(F.min(score), F.max(score)).first()
    if low is None or k <= 0:
        return None
    while low < high:
        width = max(1, -(-(high - low + 1) // 4096))
        inside = scores.where(F.col(score).between(low, high))
        part = F.floor((F.col(score) - low) / F.lit(width)) if width > 1 else F.col(score) - low
        counts = dict(inside.groupBy(part.cast("long").alias("part")).agg(F.count("*")).collect())
        for number in sorted(counts, reverse=True):
            if counts[number] >= k:
                break
            k -= counts[number]
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 100,
    seed: int = 11,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``log_weight`` and ``selected``, which marks the drawn ``share`` of the documents.

    Weights are taken per word and word pair and count as for ``length`` of
    them, so that long texts have no advantage. Null texts and texts without
    words weigh least. Documents that share an id get the same noise; ties at
    the last place drawn are all selected. Input columns named ``log_weight``
    or ``selected`` are replaced.
    """
    ratios = np.log(model(target, text) / model(docs, text))
    weighed = map_texts(docs, text, lambda: _weigher(ratios, length), [T.StructField("log_weight", T.DoubleType())], keep)
    chance = (F.pmod(F.xxhash64(column(doc_id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = ((F.col("log_weight") - F.log(-F.log(chance))) * float(1 << 20)).cast("long")
    weighed = written(weighed.withColumn("_noisy", noisy), "weights")
    last = smallest_taken(weighed, "_noisy", round(share * weighed.count()))
    selected = F.col("_noisy") >= last if last is not None else F.lit(False)
    return weighed.withColumn("selected", selected).drop("_noisy")


def good_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", sample: int = 5000) -> DataFrame:
    """A sample of about ``sample`` documents labelled as good, as a target."""
    good = labels.where(column(label) == 1).select(column(doc_id).alias("_id"), column(label).alias("_label"))
    chosen = F.broadcast(bounded_sample(good, "_label", "_id", sample))
    return docs.join(chosen, column(doc_id) == F.col("_id"), "left_semi")
