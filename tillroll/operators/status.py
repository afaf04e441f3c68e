"""Late-arriving order status updates: keys, merge, batch merge, history.

An update names its line item by the raw key fields, so its key is built
exactly like a transaction key. The winning update of a line item is the one
with the greatest (status_at, loaded_at, update_id); that is a ``max`` over a
struct, so it is found with a plain aggregation (partial on every map side)
rather than a window, and merging batch after batch is associative: the state
after any sequence of batches equals one merge of all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import normalize_status
from tillroll.functions.dates import ntz
from tillroll.functions.keys import transaction_key
from tillroll.functions.money import cents
from tillroll.operators.key_search import join_in_place
from tillroll.runtime import path_exists
from tillroll.sources.steps import Step

ORDER_KEY = "source_transaction_id"


def update_key() -> Column:
    return transaction_key(
        F.col("src_user_id"), F.col("src_product_id"), F.col("src_purchase_date"), F.col("src_final_price")
    )


def keyed_updates(updates: DataFrame) -> DataFrame:
    """Updates once per update_id, with their key and normalised status (NULL if unknown)."""
    return updates.dropDuplicates(["update_id"]).select(
        "update_id",
        update_key().alias("transaction_key"),
        F.col("order_status").alias("raw_status"),
        normalize_status("order_status").alias("status"),
        "final_price",
        F.col("status_at").cast("timestamp_ntz").alias("status_at"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def usable_updates(updates: DataFrame) -> DataFrame:
    k = keyed_updates(updates)
    return k.where(F.col("transaction_key").isNotNull() & F.col("status").isNotNull())


def _ranked() -> Column:
    return F.struct(
        F.col("status_at"), F.col("loaded_at"), F.col("update_id"), F.col("status"), F.col("final_price")
    )


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per transaction key, the update with the greatest (status_at, loaded_at, update_id)."""
    return (
        usable_updates(updates)
        .groupBy("transaction_key")
        .agg(F.max(_ranked()).alias("w"))
    )


def apply_winners(orders: DataFrame, winners: DataFrame, updated_at: Column) -> DataFrame:
    """Order rows with status, final price and update time taken from their winning update.

    Most orders never get an update, so only those that may have one are shuffled.
    """
    w = winners.withColumnRenamed("transaction_key", ORDER_KEY)
    joined = join_in_place(orders, w, ORDER_KEY)
    has = F.col("w").isNotNull()
    replaced = {
        "order_status": F.when(has, F.col("w.status")).otherwise(F.col("order_status")),
        "original_final_price": F.when(has, F.coalesce(cents(F.col("w.final_price")), F.col("original_final_price")))
        .otherwise(F.col("original_final_price")),
        "dbt_updated_at": F.when(has, updated_at).otherwise(F.col("dbt_updated_at")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in orders.columns], F.col("w"))


def merge_status(orders: DataFrame, updates: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """All order columns after upserting the winning status updates."""
    return apply_winners(orders, winning_updates(updates), ntz(run_ts)).drop("w")


MERGE_COLUMNS = ["order_master_id", ORDER_KEY, "order_status", "original_final_price", "dbt_updated_at"]


def incremental_merge(orders: DataFrame, updates: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return merge_status(orders, updates, run_ts).select(*MERGE_COLUMNS)


# --- batch-by-batch merge with a persisted state ------------------------------


def _state_rows(candidates: DataFrame) -> DataFrame:
    """Keep, per key, the candidate whose winning update ranks highest."""
    best = F.max(F.struct(F.col("w"), F.col("applied_on"))).alias("c")
    return candidates.groupBy("transaction_key").agg(best).select(
        "transaction_key", F.col("c.w").alias("w"), F.col("c.applied_on").alias("applied_on")
    )


def merge_status_batches(
    spark: SparkSession, updates: DataFrame, state_dir: str, through_day: dt.date | None = None
) -> DataFrame | None:
    """Merge the daily arrival batches not yet merged, up to ``through_day``.

    The state (winning update and the day of its batch per transaction key) is
    stored under ``state_dir`` in hash buckets; a stop at any point resumes
    from the next unmerged batch (see :mod:`tillroll.sources.steps`). Pending
    batches are merged together, which gives the same state as merging them
    one by one because the winner is a maximum. None if nothing ever arrived.
    """
    step = Step(spark, state_dir)
    batch = usable_updates(updates).withColumn("batch_day", F.to_date("loaded_at"))
    if last := step.values.get("last_day"):
        batch = batch.where(F.col("batch_day") > F.lit(dt.date.fromisoformat(last)))
    if through_day is not None:
        batch = batch.where(F.col("batch_day") <= F.lit(through_day))
    newest = batch.agg(F.max("batch_day")).first()[0]
    if newest is None:
        return step.before("winners") if last else None
    incoming = _state_rows(batch.select("transaction_key", _ranked().alias("w"), F.col("batch_day").alias("applied_on")))
    touched = step.touched(batch, "transaction_key")
    previous = step.before("winners", incoming.schema, touched)
    step.replace_buckets("winners", _state_rows(previous.unionByName(incoming)), "transaction_key", touched)
    step.finish(last_day=newest.isoformat())
    return step.after("winners")


def apply_batch_state(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Order rows with status and final price from the merged state, and the batch day."""
    s = state.withColumnRenamed("transaction_key", ORDER_KEY)
    cols = orders.select("order_master_id", ORDER_KEY, "order_status", "original_final_price")
    joined = join_in_place(cols, s, ORDER_KEY)
    has = F.col("w").isNotNull()
    return joined.select(
        "order_master_id",
        ORDER_KEY,
        F.when(has, F.col("w.status")).otherwise(F.col("order_status")).alias("order_status"),
        F.when(has, F.coalesce(cents(F.col("w.final_price")), F.col("original_final_price")))
        .otherwise(F.col("original_final_price"))
        .alias("original_final_price"),
        "applied_on",
    )


# --- history -------------------------------------------------------------------


def order_history(updates: DataFrame, staging: DataFrame) -> DataFrame:
    """Status versions per line item: consecutive repeats of a status collapse into one.

    The window partitions by line item, whose update count is small and
    bounded by how often an order can change status.
    """
    known = staging.select(F.col("transaction_id").alias("transaction_key")).distinct()
    kept = usable_updates(updates).join(known, "transaction_key", "left_semi")
    order = Window.partitionBy("transaction_key").orderBy("status_at", "loaded_at", "update_id")
    changes = kept.withColumn("prev", F.lag("status").over(order)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("status"))
    )
    return changes.select(
        F.col("transaction_key").alias(ORDER_KEY),
        F.row_number().over(order).cast("long").alias("order_version"),
        F.col("status").alias("order_status"),
        F.col("prev").alias("previous_status"),
        "status_at",
        "update_id",
    )


def order_status_transitions(history: DataFrame) -> DataFrame:
    return history.groupBy("previous_status", "order_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(ORDER_KEY).alias("orders"),
    )


def append_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Bring the history table at ``path`` up to date with ``history``, all versions known by now.

    A late update can come between two stored versions and renumber those after
    it, so the versions of an order are never just added to. The table is kept
    in 256 parts by order key, and the parts whose rows differ are replaced. A
    rerun, also after a stop half-way, replaces what still differs.
    """
    part = F.concat(F.lit("p"), F.substring(ORDER_KEY, 1, 2))

    def stored() -> DataFrame:
        return spark.read.schema(history.schema).parquet(path).select(*history.columns)

    def contents(rows: DataFrame) -> DataFrame:
        return rows.groupBy(part.alias("part")).agg(F.count("*"), F.bit_xor(F.xxhash64(*history.columns)))

    changed = history.withColumn("part", part)
    if path_exists(spark, path):
        differing = [r.part for r in contents(history).subtract(contents(stored())).collect()]
        changed = changed.where(F.col("part").isin(differing))
    writer = changed.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)
    return stored()


def orphan_status_updates(updates: DataFrame, staging: DataFrame) -> DataFrame:
    """Updates naming no staged line item: a key field missing, or no matching key."""
    k = keyed_updates(updates)
    known = staging.select(F.col("transaction_id").alias("transaction_key")).distinct()
    missing = k.where(F.col("transaction_key").isNull()).withColumn("reason", F.lit("missing_field"))
    unmatched = (
        k.where(F.col("transaction_key").isNotNull())
        .join(known, "transaction_key", "left_anti")
        .withColumn("reason", F.lit("no_match"))
    )
    return missing.unionByName(unmatched).select(
        "update_id",
        "transaction_key",
        F.col("raw_status").alias("order_status"),
        "status_at",
        "loaded_at",
        "reason",
    )


def refund_rates_by_category(merged_orders: DataFrame) -> DataFrame:
    per_cat = merged_orders.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_if(F.col("order_status") == "REFUNDED").alias("refunded"),
        F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled"),
    )
    return per_cat.select(
        "product_category",
        "line_items",
        "refunded",
        "cancelled",
        (F.col("refunded") / F.col("line_items")).cast("double").alias("refund_rate"),
        (F.col("cancelled") / F.col("line_items")).cast("double").alias("cancel_rate"),
    )


def order_status_summary(merged_orders: DataFrame) -> DataFrame:
    return merged_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("original_final_price").cast("decimal(28,2)").alias("revenue_usd"),
    )
