"""Group near copies of documents by MinHash with sequential Bayesian verification.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Documents that agree in a band of MinHash values
are candidates. Their signatures are compared batch by batch, and a pair is
given up as soon as the chance that it is similar enough, given the matches so
far, falls below the chosen miss probability. What is left is confirmed on the
full shingle sets.

Documents with equal sets count as one from the start. Within a band's bucket,
members are first compared with one of them only; a large group of copies so
needs as many comparisons as it has members. Where these links leave a bucket
in several groups, all its sets are compared at the end, so that no link is
lost: a table of which set has which shingle, times itself, counts what any two
sets have in common. No pair is written out unless it is a link, and large
buckets are dealt in blocks to many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import connected_components
from tillroll.llm.texts import TextFunction, column, map_texts, mostly_among, written

SHINGLE = 5
#: Least similarity as a fraction, so that it is compared without rounding.
SIMILAR = (3, 4)
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-6
#: A block of a bucket has about so many sets, or shingles if the sets are large.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20
#: So many shingles are counted at a time.
COLUMNS = 4096
_random = np.random.default_rng(20240517)
FACTORS, SHIFTS, PLACES, BAND_FACTORS = (
    _random.integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for n in (HASHES, HASHES, SHINGLE, ROWS)
)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; of the whole text if it has fewer.

    ASCII letters count in lower case; words are what ASCII white space separates.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    if len(parts) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(parts), seed=len(parts))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = len(parts) - SHINGLE + 1
    mixed = sum((hashes[k : k + n] * PLACES[k] for k in range(SHINGLE)), np.zeros(n, np.uint64))
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions, over slices of a long text's shingles."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(values), 2048):
        least = np.minimum(least, ((values[i : i + 2048, None] * FACTORS + SHIFTS) >> np.uint64(32)).min(axis=0))
    return least


def _describer() -> TextFunction:
    def describe(texts: list[bytes | None]) -> tuple[list, ...]:
        counts, digests, signatures, bands = [], [], [], []
        for text in texts:
            values = shingles(text)
            counts.append(len(values))
            if not len(values):
                for column_ in (digests, signatures, bands):
                    column_.append(None)
                continue
            least = signature(values)
            keys = (least.reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)
            digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
            signatures.append(least.astype(np.uint16).tobytes())
            bands.append(keys.view(np.int64))
        return counts, digests, signatures, bands

    return describe


def least_matches(n: int, p: float = SIMILAR[0] / SIMILAR[1]) -> int:
    """Fewest matches among ``n`` hashes that leave a pair a chance of more than ``MISS`` to be similar enough.

    ``p`` is the chance of a match at the least similarity. With all chances
    equally likely beforehand, that of at least ``p`` after m matches is the
    chance of at most m successes in n + 1 trials with ``p``.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        if chance > MISS:
            return m
    return n


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures match too rarely, looking at further hashes only while a pair may hold."""
    needed = [(n, least_matches(n)) for n in range(BATCH, HASHES + 1, BATCH)]
    for batch in batches:
        if not batch.num_rows:
            continue
        first, second = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES) for c in ("sig_a", "sig_b"))
        rows, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
        for n, least in needed:
            matches[rows] += (first[rows, n - BATCH : n] == second[rows, n - BATCH : n]).sum(axis=1)
            rows = rows[matches[rows] >= least]
        yield batch.select(["a", "b"]).take(pa.array(rows))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are similar enough by their full shingle sets."""
    text, known = None, shingles(None)
    for batch in batches:
        keep = []
        for first, second in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
            if first != text:  # pairs with the same first text mostly follow one another
                text, known = first, shingles(first)
            other = shingles(second)
            common = len(np.intersect1d(known, other, assume_unique=True))
            keep.append(SIMILAR[1] * common >= SIMILAR[0] * (len(known) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sizes_fit(first: str, second: str) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return SIMILAR[1] * F.least(first, second) >= SIMILAR[0] * F.greatest(first, second)


def _links(pairs: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame | None:
    """The pairs (a, b) that are similar enough; None if no signatures come close."""
    first = signatures.select(F.col("id").alias("a"), F.col("signature").alias("sig_a"), F.col("n").alias("n_a"))
    second = signatures.select(F.col("id").alias("b"), F.col("signature").alias("sig_b"), F.col("n").alias("n_b"))
    compared = pairs.join(second, "b").join(first, "a").where(_sizes_fit("n_a", "n_b")).select("a", "b", "sig_a", "sig_b")
    promising = written(compared.mapInArrow(_promising, "a long, b long"), "promising")
    if promising.isEmpty():
        return None
    ids = promising.select(F.col("a").alias("id")).union(promising.select("b")).distinct()
    wanted = mostly_among(texts, "id", ids)
    both = promising.join(wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return written(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long"), "links")


def similar_pairs(sets: list[np.ndarray], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i < j) of sets from different groups that are similar enough."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, number = owner[shared[number]], (np.cumsum(shared) - 1)[number[shared[number]]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(number, [start, start + COLUMNS])
        has = np.zeros((n, number[b - 1] - start + 1), np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        common += has @ has.T
    alike = SIMILAR[1] * common >= SIMILAR[0] * (sizes[:, None] + sizes - common)
    return np.nonzero(np.triu(alike & (groups[:, None] != groups), 1))


def _similar_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block; rows (block, id, component, shingles) of a block follow one another."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        ids = np.array([r[1] for r in rows])
        a, b = similar_pairs([r[3] for r in rows], np.array([r[2] for r in rows]))
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    held: list[tuple] = []
    for batch in batches:
        keys, ids, components = (batch.column(i).to_pylist() for i in range(3))
        for row in zip(keys, ids, components, (np.frombuffer(x, np.uint64) for x in batch.column(3).to_pylist()), strict=True):
            if held and held[0][0] != row[0]:
                yield links(held)
                held = []
            held.append(row)
    if held:
        yield links(held)


def _links_within(split: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """The links between different components within the buckets (id, band, component)."""
    sized = split.join(signatures.select("id", "n"), "id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    placed = split.join(sized.groupBy("band").agg(blocks.alias("blocks")), "band")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.struct("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    wanted = mostly_among(texts, "id", split.select("id").distinct())
    sets = map_texts(wanted, "text", lambda: lambda xs: [[shingles(x).tobytes() for x in xs]], [T.StructField("shingles", T.BinaryType())], ["id"])
    rows = placed.select(F.xxhash64(block).alias("block"), "id", "component").join(sets, "id").select("block", "id", "component", "shingles")
    dealt = rows.repartition("block").sortWithinPartitions("block")
    return written(dealt.mapInArrow(_similar_in_blocks, "a long, b long"), "links")


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``component_id`` is the smallest id that links lead to, ``kept`` marks the
    document that has it. Documents without words have no shingles and are
    linked with nothing. Rows that share an id are one document: they get one
    component, and all or none of them are kept. Rows without an id are linked
    with nothing; their component is null, and they are kept.
    """
    source = docs.select(column(doc_id).cast("long").alias("id"), column(text).alias("text"))
    made = [
        T.StructField("n", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("signature", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
    described = written(map_texts(source, "text", _describer, made, ["id"]), "described")
    with_id = described.where("id is not null and n > 0")
    classes = written(with_id.groupBy("digest").agg(F.min("id").alias("class")), "classes")
    heads = classes.select(F.col("class").alias("id"), "digest")
    signatures = written(with_id.join(heads, ["id", "digest"]).dropDuplicates(["id"]), "signatures")
    members = signatures.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(shared, "band"), "members")
    # The text that others were copied from shares the most bands with them, and is closest to them all.
    central = members.groupBy("id").agg(F.sum("size").alias("shared"))
    members = written(members.drop("size").join(central, "id"), "central_members")
    texts = source.where("id is not null").select("id", F.col("text").cast("binary").alias("text"))

    stars = None
    for round_ in range(3):
        if stars is None:
            placed = members.withColumn("component", F.col("id"))
        else:
            placed = members.join(stars, members["id"] == stars["node"], "left").select(
                "id", "band", "shared", F.coalesce("component", "id").alias("component")
            )
        first = F.xxhash64("id") if round_ else -F.col("shared")
        order = F.struct(first.alias("order"), "id", "component")
        pivots = (
            placed.groupBy("band")
            .agg(F.min(order).alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low != high")
            .select("band", F.col("pivot.id").alias("pivot"), F.col("pivot.component").alias("pivot_component"))
        )
        if round_ < 2:
            pairs = placed.join(pivots, "band").where("component != pivot_component").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
            found = _links(pairs.distinct(), signatures, texts)
        else:
            split = written(placed.join(pivots.select("band"), "band").select("id", "band", "component"), "split_buckets")
            found = _links_within(split, signatures, texts)
        if found is not None:
            known = stars and stars.select(F.col("node").alias("a"), F.col("component").alias("b"))
            stars = connected_components(found.union(known) if known else found)

    of_class = classes.withColumn("component", F.col("class"))
    if stars:
        of_class = classes.join(stars, classes["class"] == stars["node"], "left").select(
            "digest", F.coalesce("component", "class").alias("component")
        )
    grouped = described.select("id", "n", "digest").join(of_class.select("digest", "component"), "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return grouped.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
