"""Type-2 histories advanced load by load against the history stored so far.

Each run takes the loads after the last finished step (up to ``through``), works
out the tracked values after each of those loads from the stored running
totals, collapses runs of equal values, closes the current versions that
change and opens the new ones. History and totals lie in hash buckets, and a
step writes only the buckets with keys of the new loads (see
:mod:`tillroll.sources.steps`); a run that stops midway is simply repeated from
the step before. Processing several
pending loads in one run gives the same versions as processing them one at a
time, because the values after every load are computed, not only after the
last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import customer_segment
from tillroll.functions.dates import ntz
from tillroll.functions.keys import md5_key
from tillroll.functions.money import SUM_TYPE, cents, mean_cents, mean_whole_via_hundredths
from tillroll.schemas import _schema
from tillroll.sources.steps import Step

USER_HISTORY = _schema("user_id string, customer_segment string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
PRODUCT_HISTORY = _schema(
    "product_id string, category string, avg_price decimal(18,2), avg_discount_pct decimal(38,0), "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)
SALES = _schema("user_id string, transaction_id string, load timestamp_ntz")
ORDER_COUNTS = _schema("user_id string, orders bigint")
PRODUCT_SUMS = _schema(f"product_id string, category string, p_sum {SUM_TYPE}, p_n bigint, d_sum bigint, d_n bigint")


def _pending(staging: DataFrame, last: dt.datetime | None, through: dt.datetime | None) -> DataFrame:
    rows = staging
    if last is not None:
        rows = rows.where(F.col("loaded_at") > ntz(last))
    if through is not None:
        rows = rows.where(F.col("loaded_at") <= ntz(through))
    return rows


def _fold(history: DataFrame, values: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Fold per-load values (keys, load, tracked...) into the stored versions."""
    w = Window.partitionBy(*keys).orderBy("load")
    current = history.where(F.col("is_current")).select(*keys, F.struct(*tracked).alias("_current"))
    now = F.struct(*tracked)
    before = F.coalesce(F.lag(now).over(w), F.col("_current"))
    starts = values.join(current, keys, "left").withColumn("_start", before.isNull() | ~now.eqNullSafe(before)).where("_start")
    opened = starts.select(
        *keys, *tracked, F.col("load").alias("valid_from"), F.lead("load").over(w).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())
    first_change = opened.groupBy(*keys).agg(F.min("valid_from").alias("_closed_at"))
    closes = F.col("is_current") & F.col("_closed_at").isNotNull()
    closed = history.join(first_change, keys, "left").withColumns(
        {"valid_to": F.when(closes, F.col("_closed_at")).otherwise(F.col("valid_to")), "is_current": F.col("is_current") & ~closes}
    )
    return closed.select(history.columns).unionByName(opened)


def _last_load(step: Step) -> dt.datetime | None:
    return dt.datetime.fromisoformat(step.values["last_load"]) if "last_load" in step.values else None


def advance_user_history(
    spark: SparkSession, staging: DataFrame, root: str, through: dt.datetime | None = None
) -> DataFrame:
    """Advance the segment history stored under ``root`` by the loads after its last step.

    The sales first delivered by the pending loads are written as this step's
    increment; the history and the order counts are derived from it.
    """
    step = Step(spark, root)
    batch = _pending(staging, _last_load(step), through)
    newest = batch.agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return step.before("history", USER_HISTORY)
    sale = ["user_id", "transaction_id"]
    firsts = batch.groupBy(*sale).agg(F.min("loaded_at").alias("load"))
    new = step.append("sales", firsts.join(step.before("sales", SALES).select(*sale), sale, "left_anti"))
    touched = step.touched(new, "user_id")
    counts = step.before("counts", ORDER_COUNTS, touched)
    per_load = new.groupBy("user_id", "load").agg(F.count("*").alias("new_orders")).join(counts, "user_id", "left")
    running = Window.partitionBy("user_id").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce("orders", F.lit(0)) + F.sum("new_orders").over(running)
    totals = per_load.select("user_id", "load", total.alias("orders"))
    values = totals.select("user_id", "load", customer_segment("orders").alias("customer_segment"))
    history = _fold(step.before("history", USER_HISTORY, touched), values, ["user_id"], ["customer_segment"])
    step.replace_buckets("history", history, "user_id", touched)
    # Counts only grow, so the greatest is the latest.
    latest = counts.unionByName(totals.select("user_id", "orders")).groupBy("user_id").agg(F.max("orders").alias("orders"))
    step.replace_buckets("counts", latest, "user_id", touched)
    step.finish(last_load=newest.isoformat())
    return step.after("history")


def user_history_view(history: DataFrame) -> DataFrame:
    return history.select(
        md5_key("user_id").alias("user_master_id"),
        F.col("user_id").alias("source_user_id"),
        "customer_segment",
        "valid_from",
        "valid_to",
        "is_current",
    )


def _product_values(sums: DataFrame) -> DataFrame:
    price = F.coalesce(mean_cents(F.col("p_sum"), F.col("p_n")), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    discount = (
        F.when(F.col("d_n") > 0, mean_whole_via_hundredths(F.col("d_sum"), F.col("d_n")))
        .otherwise(F.lit(0))
        .cast("decimal(38,0)")
    )
    return sums.select("product_id", "category", "load", price.alias("avg_price"), discount.alias("avg_discount_pct"))


def advance_product_history(
    spark: SparkSession, staging: DataFrame, root: str, through: dt.datetime | None = None
) -> DataFrame:
    """Advance the price and discount history stored under ``root`` by the pending loads.

    The pending loads' totals are written once; running totals, history and
    the new stored totals come from them.
    """
    step = Step(spark, root)
    keys = ["product_id", "category"]
    measures = [c for c in PRODUCT_SUMS.names if c not in keys]
    batch = _pending(staging, _last_load(step), through)
    per_load = step.aside(
        batch.groupBy(*keys, F.col("loaded_at").alias("load")).agg(
            F.sum(cents("price")).cast(SUM_TYPE).alias("p_sum"),
            F.count(cents("price")).alias("p_n"),
            F.sum("discount_percentage").alias("d_sum"),
            F.count("discount_percentage").alias("d_n"),
        ),
        "load_totals",
    )
    newest = per_load.agg(F.max("load")).first()[0]
    if newest is None:
        return step.before("history", PRODUCT_HISTORY)
    touched = step.touched(per_load, "product_id")
    sums = step.before("sums", PRODUCT_SUMS, touched)
    running = Window.partitionBy(*keys).orderBy("load").rowsBetween(Window.unboundedPreceding, 0)

    def total(m: str) -> Column:
        # A load whose discounts are all NULL has a NULL sum; it adds nothing.
        return (F.coalesce(F.sum(m).over(running), F.lit(0)) + F.coalesce(f"_stored.{m}", F.lit(0))).cast(PRODUCT_SUMS[m].dataType)

    stored = sums.select(*keys, F.struct(*measures).alias("_stored"))
    totals = per_load.join(stored, keys, "left").select(*keys, "load", *[total(m).alias(m) for m in measures])
    history = _fold(step.before("history", PRODUCT_HISTORY, touched), _product_values(totals), keys, ["avg_price", "avg_discount_pct"])
    step.replace_buckets("history", history, "product_id", touched)
    latest = totals.groupBy(*keys).agg(F.max_by(F.struct(*measures), "load").alias("_new"))
    merged = sums.select(*keys, F.struct(*measures).alias("_stored")).join(latest, keys, "full_outer")
    step.replace_buckets("sums", merged.select(*keys, F.coalesce("_new", "_stored").alias("_sums")).select(*keys, "_sums.*"), "product_id", touched)
    step.finish(last_load=newest.isoformat())
    return step.after("history")


def product_history_view(history: DataFrame) -> DataFrame:
    return history.select(
        md5_key("product_id").alias("product_master_id"),
        F.col("product_id").alias("source_product_id"),
        "category",
        "avg_price",
        "avg_discount_pct",
        "valid_from",
        "valid_to",
        "is_current",
    )
