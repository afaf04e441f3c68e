"""Interleave sources in proportion to target weights by Pfair scheduling.

Each source is cut into blocks of about equal text length. Block k of a source
with weight w may start at time k / w and has to be placed by (k + 1) / w;
serving the released block with the earliest deadline in every time slot keeps
each source within one block of its target share at all times. Weights are
whole parts of one period, so the schedule repeats: one period is worked out
once, and a block's slot follows from its number by arithmetic.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import carried, column, written


def whole_parts(weights: dict[str, float], period: int) -> dict[str, int]:
    """Split ``period`` slots in proportion to the weights, at least one slot per source.

    The slots left after rounding down go to the largest remainders.
    """
    total = sum(weights.values())
    free = period - len(weights)
    exact = {s: w / total * free for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    by_remainder = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for s in by_remainder[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def one_period(parts: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) of a period with ``parts[source]`` blocks of each source.

    Earliest deadline first among released blocks; whole-number arithmetic, so
    that no rounding moves a release or a deadline.
    """
    period = sum(parts.values())
    waiting = [(0, s, 0) for s in sorted(parts)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // parts[source]), source, k))
        _, source, k = heapq.heappop(ready)
        slots.append((source, k, slot))
        if k + 1 < parts[source]:
            heapq.heappush(waiting, ((k + 1) * period // parts[source], source, k + 1))
    return slots


def target_shares(lengths: dict[str, int], weights: dict[str, float], smoothing: float) -> dict[str, float]:
    """Each source's share: as given, or its part of what the given shares leave over."""
    given = {s: weights[s] for s in lengths if s in weights}
    others = {s: max(1, n) ** smoothing for s, n in lengths.items() if s not in given}
    left = max(0.0, 1.0 - sum(given.values()))
    return given | {s: left * size / sum(others.values()) for s, size in others.items()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    block_chars: int = 100_000,
    part_chars: int = 16_000_000,
    period: int = 10_000,
    smoothing: float = 0.5,
    seed: int = 17,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``slot`` and ``place``: reading by (slot, place) gives the mixed order.

    ``weights`` maps sources to target shares of the text. Sources it leaves
    out, all of them if it is None, divide what the given shares leave by their
    text length to the power ``smoothing``, which lifts small sources; every
    source gets one slot of a period at least. Within a source,
    documents come in a pseudo-random order fixed by ``seed``. Every document
    is placed once: where a source has run out, its slots stay empty and the
    others keep their proportions.

    A null source counts as the source ``''``. Null and empty texts have length 0 and
    take the place their order gives them. Repeated rows are placed one after
    the other. An empty table gives an empty result. More sources than
    ``period`` slots are an error. Input columns named ``slot`` or ``place`` are replaced.
    """
    spark = docs.sparkSession
    names = carried(docs, keep, ["slot", "place", "_source", "_order", "_chars", "_part", "_before", "_start"])
    rows = docs.select(
        *[column(c) for c in names],
        F.coalesce(column(source).cast("string"), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), column(doc_id)).alias("_order"),
        F.coalesce(F.length(column(text)), F.lit(0)).cast("long").alias("_chars"),
    )
    # Every source is dealt in parts, so that no task gets a whole source.
    parts = 1 + (rows.agg(F.sum("_chars").alias("chars")).first()["chars"] or 0) // part_chars
    rows = rows.withColumn("_part", F.pmod(F.shiftrightunsigned("_order", 1), F.lit(parts)))
    sums = written(rows.groupBy("_source", "_part").agg(F.sum("_chars").alias("_chars")), "source_parts")
    totals = {r["_source"]: r["chars"] for r in sums.groupBy("_source").agg(F.sum("_chars").alias("chars")).take(period + 1)}
    if len(totals) > period:
        raise ValueError(f"more than {period} sources need a period of at least as many slots")
    target = target_shares(totals, weights or {}, smoothing)
    slots = spark.createDataFrame(
        [(s, k, n, slot) for n_of in [whole_parts(target, period)] for s, k, slot in one_period(n_of) for n in [n_of[s]]]
        if totals
        else [],
        "_source string, _k long, _n long, _slot long",
    )
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_source", "_part", F.coalesce(F.sum("_chars").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_part").orderBy("_order", "_chars").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("_chars").over(within), F.lit(0))
    block = F.floor(F.col("_start") / block_chars)
    counts = slots.select("_source", "_n").distinct()
    return (
        rows.join(before, ["_source", "_part"])
        .withColumn("_start", start)
        .join(F.broadcast(counts), "_source")
        .withColumn("_block", block)
        .withColumn("_k", F.pmod("_block", "_n"))
        .join(F.broadcast(slots.drop("_n")), ["_source", "_k"])
        .select(
            *[column(c) for c in names],
            (F.floor(F.col("_block") / F.col("_n")) * period + F.col("_slot")).alias("slot"),
            F.col("_start").alias("place"),
        )
    )
