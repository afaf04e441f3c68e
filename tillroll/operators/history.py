"""Type-2 history of dimension attributes, point-in-time rebuilds and late-key repair.

The history of a whole load sequence is computed in closed form: each
transaction counts from the first load that delivered it, so a user's order
count after load b is a running sum over that user's first-delivery loads, and
a product's means after load b are running sums over its per-load totals.
Rows are first reduced to (entity, load) totals (one row per entity per load at
most), and the per-entity windows run over those, never over raw rows. A hot
entity such as the guest account therefore contributes one row per load.

:func:`scd2_apply` is the incremental form: it folds one new snapshot into an
existing history, closing and opening versions where tracked values change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import customer_segment
from tillroll.functions.dates import ntz
from tillroll.functions.keys import md5_key
from tillroll.functions.money import SUM_TYPE, cents, mean_cents, mean_whole_via_hundredths
from tillroll.operators.dimensions import build_users


def _versions(per_load: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Collapse per-load values into maximal runs of equal tracked values."""
    w = Window.partitionBy(*keys).orderBy("load")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("load").over(w).isNull()
    starts = per_load.withColumn("_start", first | changed).where(F.col("_start"))
    w2 = Window.partitionBy(*keys).orderBy("load")
    return starts.select(
        *keys,
        *tracked,
        F.col("load").alias("valid_from"),
        F.lead("load").over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def scd2_users(staging: DataFrame) -> DataFrame:
    """Segment history per user: one version per run of loads with one segment."""
    first_seen = staging.groupBy("user_id", "transaction_id").agg(F.min("loaded_at").alias("load"))
    new_per_load = first_seen.groupBy("user_id", "load").agg(F.count(F.lit(1)).alias("new_orders"))
    running = Window.partitionBy("user_id").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    per_load = new_per_load.select(
        "user_id", "load", customer_segment(F.sum("new_orders").over(running)).alias("customer_segment")
    )
    versions = _versions(per_load, ["user_id"], ["customer_segment"])
    return versions.select(
        md5_key("user_id").alias("user_master_id"),
        F.col("user_id").alias("source_user_id"),
        "customer_segment",
        "valid_from",
        "valid_to",
        "is_current",
    )


def scd2_products(staging: DataFrame) -> DataFrame:
    """Mean price and mean discount history per (product, category) across loads."""
    per_load = staging.groupBy("product_id", "category", F.col("loaded_at").alias("load")).agg(
        F.sum(cents("price")).cast(SUM_TYPE).alias("p_sum"),
        F.count(cents("price")).alias("p_n"),
        F.sum("discount_percentage").alias("d_sum"),
        F.count("discount_percentage").alias("d_n"),
    )
    running = Window.partitionBy("product_id", "category").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_load.select(
        "product_id",
        "category",
        "load",
        F.sum("p_sum").over(running).alias("p_sum"),
        F.sum("p_n").over(running).alias("p_n"),
        F.sum("d_sum").over(running).alias("d_sum"),
        F.sum("d_n").over(running).alias("d_n"),
    )
    values = cum.select(
        "product_id",
        "category",
        "load",
        F.coalesce(mean_cents(F.col("p_sum"), F.col("p_n")), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("avg_price"),
        F.when(F.col("d_n") > 0, mean_whole_via_hundredths(F.col("d_sum"), F.col("d_n")))
        .otherwise(F.lit(0))
        .cast("decimal(38,0)")
        .alias("avg_discount_pct"),
    )
    versions = _versions(values, ["product_id", "category"], ["avg_price", "avg_discount_pct"])
    return versions.select(
        md5_key("product_id").alias("product_master_id"),
        F.col("product_id").alias("source_product_id"),
        "category",
        "avg_price",
        "avg_discount_pct",
        "valid_from",
        "valid_to",
        "is_current",
    )


def users_as_of(staging: DataFrame, as_of: dt.datetime) -> DataFrame:
    """User metrics and segment as they stood after the loads up to ``as_of``."""
    seen = staging.where(F.col("loaded_at") <= ntz(as_of))
    users = build_users(seen, as_of)
    return users.select("source_user_id", "total_orders", "lifetime_value", "customer_segment")


def segment_migrations(history: DataFrame) -> DataFrame:
    """Users moving between segments per month, from the segment history."""
    w = Window.partitionBy("source_user_id").orderBy("valid_from")
    moves = history.select(
        "source_user_id",
        "valid_from",
        F.lag("customer_segment").over(w).alias("from_segment"),
        F.col("customer_segment").alias("to_segment"),
    ).where(F.col("from_segment").isNotNull())
    return moves.groupBy(
        F.trunc(F.to_date("valid_from"), "month").alias("migration_month"), "from_segment", "to_segment"
    ).agg(F.count_distinct("source_user_id").alias("users"))


def scd2_apply(
    history: DataFrame | None, snapshot: DataFrame, keys: list[str], tracked: list[str], ts: dt.datetime
) -> DataFrame:
    """Fold one snapshot into a type-2 history.

    ``history`` has the key, tracked, valid_from, valid_to and is_current
    columns (or is None for the first snapshot). A key whose tracked values
    changed (NULL equal to NULL) gets its current version closed at ``ts`` and
    a new one opened; a new key gets its first version; others stay as they are.
    """
    stamp = ntz(ts)
    opened = snapshot.select(
        *keys, *tracked, stamp.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    if history is None:
        return opened
    current = history.where(F.col("is_current"))
    closed_before = history.where(~F.col("is_current"))
    h = current.select(*keys, *[F.col(c).alias(f"h_{c}") for c in tracked], F.col("valid_from").alias("h_from"))
    s = snapshot.select(*keys, *[F.col(c).alias(f"s_{c}") for c in tracked], F.lit(True).alias("_present"))
    cmp = h.join(s, keys, "full_outer")
    in_hist = F.col("h_from").isNotNull()
    present = F.col("_present").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    open_to = F.lit(None).cast("timestamp_ntz")
    kept = cmp.where(in_hist & (~present | same)).select(
        *keys, *[F.col(f"h_{c}").alias(c) for c in tracked], F.col("h_from").alias("valid_from"),
        open_to.alias("valid_to"), F.lit(True).alias("is_current"),
    )
    closing = cmp.where(in_hist & present & ~same).select(
        *keys, *[F.col(f"h_{c}").alias(c) for c in tracked], F.col("h_from").alias("valid_from"),
        stamp.alias("valid_to"), F.lit(False).alias("is_current"),
    )
    opening = cmp.where(present & (~in_hist | ~same)).select(
        *keys, *[F.col(f"s_{c}").alias(c) for c in tracked], stamp.alias("valid_from"),
        open_to.alias("valid_to"), F.lit(True).alias("is_current"),
    )
    cols = [*keys, *tracked, "valid_from", "valid_to", "is_current"]
    return closed_before.select(*cols).unionByName(kept).unionByName(closing).unionByName(opening)


def late_dimension_repair(staging: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Order keys before and after the dimensions caught up with late rows.

    Early dimensions hold the users and products first delivered at or before
    ``cutoff``; a row whose user or product came later has no key until the
    repair fills it from dimensions built on all rows. A row loaded at or
    before the cutoff always finds its user and product in the early
    dimensions, so only rows loaded after it are looked up, against the
    distinct early ids.
    """
    cut = ntz(cutoff)
    early = staging.where(F.col("loaded_at") <= cut)
    late = staging.where(~(F.col("loaded_at") <= cut))
    early_users = early.select("user_id").distinct().withColumn("_user_early", F.lit(True))
    early_products = early.select("product_id").distinct().withColumn("_product_early", F.lit(True))
    looked_up = (
        late.select("transaction_id", "user_id", "product_id")
        .join(early_users, "user_id", "left")
        .join(early_products, "product_id", "left")
        .select(
            "transaction_id",
            "user_id",
            "product_id",
            F.col("_user_early").isNull().alias("user_repaired"),
            F.col("_product_early").isNull().alias("product_repaired"),
        )
    )
    on_time = early.select(
        "transaction_id",
        "user_id",
        "product_id",
        F.lit(False).alias("user_repaired"),
        F.lit(False).alias("product_repaired"),
    )
    rows = on_time.unionByName(looked_up)
    return rows.select(
        F.col("transaction_id").alias("source_transaction_id"),
        md5_key("user_id").alias("user_master_id"),
        md5_key("product_id").alias("product_master_id"),
        "user_repaired",
        "product_repaired",
    )


def product_price_drift(history: DataFrame, threshold: float = 0.2) -> DataFrame:
    """History versions whose mean price moved by more than ``threshold`` (relative) from the version before.

    The window partitions by product and category and runs over that pair's
    versions only.
    """
    w = Window.partitionBy("source_product_id", "category").orderBy("valid_from")
    with_prev = history.select(
        "source_product_id",
        "category",
        "valid_from",
        F.lag("avg_price").over(w).alias("previous_avg_price"),
        "avg_price",
    )
    # Relative to the old price's size, so a negative old mean keeps the direction right.
    change = (F.col("avg_price") - F.col("previous_avg_price")) / F.abs(F.col("previous_avg_price"))
    return with_prev.where(
        F.col("previous_avg_price").isNotNull() & (F.col("previous_avg_price") != 0) & (F.abs(change) > threshold)
    ).select("source_product_id", "category", "valid_from", "previous_avg_price", "avg_price",
             change.cast("double").alias("change"))
