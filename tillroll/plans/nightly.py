"""The nightly build: stored staging and master tables advanced by the rows loaded since.

New raw rows are staged and appended. Dimensions are kept as running totals per
user and per product and category; a night's totals are added to them, and only
hash buckets with keys of the new rows are written anew. Distinct counts grow by
the keys that the stored staging rows don't have yet. The order fact only ever
gains rows: those of the new line items, and one more for each earlier sale of a
product that is now sold under a further category. All tables change together,
or not at all (see :mod:`tillroll.sources.steps`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import ntz
from tillroll.functions.keys import packed
from tillroll.functions.money import CENTS_TYPE, SUM_TYPE, cents, convert
from tillroll.operators.currency import latest_rate
from tillroll.operators.dimensions import product_rows, user_rows
from tillroll.operators.key_search import narrowed
from tillroll.operators.orders import build_orders
from tillroll.operators.quality import check_report
from tillroll.operators.staging import stage_transactions
from tillroll.schemas import ORDERS_SCHEMA, PRODUCTS_SCHEMA, STAGING_SCHEMA, USERS_SCHEMA, _schema
from tillroll.sources.sinks import enforce_schema
from tillroll.sources.steps import Step

RELATIONS = ["stg_transactions", "master_users", "master_products", "master_orders"]
# When a row was processed says nothing about what it holds.
PROCESSING_TIMES = ["dbt_processed_at", "dbt_updated_at", "dbt_valid_from"]

PRODUCT = ["product_id", "category"]
USER_TOTALS = _schema(
    "user_id string, first_purchase_date date, last_purchase_date date, total_orders bigint, "
    f"lifetime_cents {SUM_TYPE}, last_loaded_at timestamp_ntz, built_at timestamp_ntz"
)
PRODUCT_TOTALS = _schema(
    "product_id string, category string, times_sold bigint, unique_customers bigint, "
    f"price_cents_sum {SUM_TYPE}, price_count bigint, discount_sum bigint, discount_count bigint, "
    "first_sold_date date, last_sold_date date, built_at timestamp_ntz"
)
# Totals that are not added up are the earliest or the latest of both sides.
EARLIEST = {"first_purchase_date", "first_sold_date"}
LATEST = {"last_purchase_date", "last_sold_date", "last_loaded_at", "built_at"}


def merged_totals(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per key over both sides."""
    def merge(name: str) -> Column:
        how = F.min if name in EARLIEST else F.max if name in LATEST else F.sum
        return how(name).cast(stored.schema[name].dataType).alias(name)

    both = stored.unionByName(new.select(stored.columns))
    return both.groupBy(*keys).agg(*[merge(c) for c in stored.columns if c not in keys])


def unseen(key: list[str], batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The combinations of ``key`` that ``batch`` has and ``stored`` has not.

    The stored rows are only read, never shuffled, while the batch's keys fit a broadcast.
    """
    wanted = batch.select(*key).distinct()
    known = stored.select(*key).join(wanted, key, "left_semi").distinct()
    return wanted.join(known, key, "left_anti")


def further_sales(owner: list[str], batch: DataFrame, known: DataFrame) -> DataFrame:
    """Each transaction of ``batch`` once per ``owner`` that ``known``, the stored sales of the same transactions, lacks."""
    def sales(rows: DataFrame) -> DataFrame:
        return rows.select(*owner, packed("transaction_id").alias("sale"))

    return sales(batch).distinct().join(sales(known), [*owner, "sale"], "left_anti")


def user_changes(batch: DataFrame, new_sales: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """What the new rows add to each user's totals."""
    sums = batch.groupBy("user_id").agg(
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.sum(cents("final_price")).cast(SUM_TYPE).alias("lifetime_cents"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    orders = new_sales.groupBy("user_id").agg(F.count("*").alias("total_orders"))
    return sums.join(orders, "user_id", "left").withColumn("built_at", ntz(run_ts)).fillna(0, ["total_orders"])


def product_changes(batch: DataFrame, new_sales: DataFrame, new_buyers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """What the new rows add to the totals of each product and category."""
    sums = batch.groupBy(*PRODUCT).agg(
        F.sum(cents("price")).cast(SUM_TYPE).alias("price_cents_sum"),
        F.count(cents("price")).alias("price_count"),
        F.sum("discount_percentage").alias("discount_sum"),
        F.count("discount_percentage").alias("discount_count"),
        F.min("purchase_date").alias("first_sold_date"),
        F.max("purchase_date").alias("last_sold_date"),
    )
    sales = new_sales.groupBy(*PRODUCT).agg(F.count("*").alias("times_sold"))
    buyers = new_buyers.groupBy(*PRODUCT).agg(F.count("*").alias("unique_customers"))
    joined = sums.join(sales, PRODUCT, "left").join(buyers, PRODUCT, "left")
    return joined.withColumn("built_at", ntz(run_ts)).fillna(0, ["times_sold", "unique_customers"])


def differing(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Per key present afterwards: ``is_new``, and ``is_changed`` if its row was another before."""
    compared = [c for c in after.columns if c not in [*keys, *PROCESSING_TIMES]]
    old = before.select(*keys, F.struct(*compared).alias("_old"))
    rows = after.select(*keys, F.struct(*compared).alias("_row")).join(old, keys, "left")
    is_new = F.col("_old").isNull()
    return rows.select(*keys, is_new.alias("is_new"), (~is_new & ~F.col("_row").eqNullSafe(F.col("_old"))).alias("is_changed"))


def counted(changes: DataFrame) -> tuple[int, int]:
    return tuple(changes.agg(F.count_if("is_new"), F.count_if("is_changed")).first())


def key_changes(sides: dict[str, DataFrame]) -> DataFrame:
    """Per order key: ``is_new`` if it is added but not known, ``is_changed`` if it is both, or moved."""
    rows = [df.select(packed(df.columns[0]).alias("key"), F.lit(side).alias("side")) for side, df in sides.items()]
    on = {side: F.bool_or(F.col("side") == side) for side in ("added", "known", "moved")}
    grouped = reduce(lambda a, b: a.union(b), rows).groupBy("key")
    return grouped.agg(
        (on["added"] & ~on["known"]).alias("is_new"), (on["added"] & on["known"] | on["moved"]).alias("is_changed")
    )


def further_categories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Categories that products sold earlier have gained, each with one that the product had already."""
    had = before.groupBy("source_product_id").agg(F.min("category").alias("had"))
    gained = after.join(before, ["source_product_id", "category"], "left_anti")
    return gained.join(had, "source_product_id").select(
        F.col("product_master_id"), F.col("had").alias("product_category"), F.col("category").alias("gained")
    )


def repriced(orders: DataFrame, rate: Column) -> DataFrame:
    """The order fact with its amounts converted at another rate."""
    price, final = convert(F.col("original_price"), rate), convert(F.col("original_final_price"), rate)
    new = {"price_gbp": price, "final_price_gbp": final, "discount_amount_gbp": (price - final).cast(CENTS_TYPE)}
    return orders.withColumns(new)


def advance_build(
    spark: SparkSession,
    raw: DataFrame,
    rates: DataFrame,
    root: str,
    run_ts: dt.datetime,
    through: dt.datetime | None = None,
    run_checks: bool = True,
    buckets: int = 16,
) -> DataFrame:
    """Add the raw rows loaded since the last run, up to ``through``, to the tables under ``root``.

    Returns one row per table: its row counts before and after, how many keys
    are new and how many have other rows than before. A first run starts from
    empty tables. Without new loads nothing is written. The declared checks run
    on the updated tables, and their report is stored as ``check_report``. The
    first run fixes the number of hash buckets that the dimensions lie in.
    """
    step = Step(spark, root, buckets)
    pending = raw if through is None else raw.where(F.col("LOADED_AT") <= ntz(through))
    if since := step.values.get("through"):
        pending = pending.where(F.col("LOADED_AT") > ntz(dt.datetime.fromisoformat(since)))
    newest = pending.agg(F.max("LOADED_AT")).first()[0]
    rows_before = step.values.get("rows", dict.fromkeys(RELATIONS, 0))
    if newest is None:
        return change_report(spark, rows_before, rows_before, {})

    batch = step.append("stg_transactions", enforce_schema(stage_transactions(pending, run_ts), STAGING_SCHEMA, "stg_transactions"))
    stored = step.before("stg_transactions", STAGING_SCHEMA)
    changes = {"stg_transactions": advance_dimensions(step, batch, stored, run_ts)}
    rate = spark.range(1).select(latest_rate(rates).cast("double")).first()[0]
    changes |= advance_orders(step, batch, rate, run_ts)
    for name, keys in (("master_users", ["source_user_id"]), ("master_products", ["source_product_id", "category"])):
        touched = step.values.pop(f"touched_{name}")
        schema = {"master_users": USERS_SCHEMA, "master_products": PRODUCTS_SCHEMA}[name]
        changes[name] = counted(differing(step.before(name, schema, touched), step.after(name, touched), keys))

    rows_after = {name: step.after(name).count() for name in RELATIONS}
    if run_checks:
        loaded = raw.where(F.col("LOADED_AT") <= ntz(newest))
        relations = {"raw_transactions": loaded, "exchange_rates": rates} | {name: step.after(name) for name in RELATIONS}
        step.rewrite("check_report", check_report(relations, run_ts.date()))
    step.finish(through=newest.isoformat(), rows=rows_after, rate=rate)
    return change_report(spark, rows_before, rows_after, changes)


def advance_dimensions(step: Step, batch: DataFrame, stored: DataFrame, run_ts: dt.datetime) -> tuple[int, int]:
    """Update users and products; returns how many transactions of the batch are new, and how many known."""
    keys = batch.select("transaction_id")
    candidates = narrowed(stored.select("transaction_id", "user_id", *PRODUCT), "transaction_id", keys)
    seen = candidates.join(keys.distinct(), "transaction_id", "left_semi")
    known = step.aside(seen.distinct(), "known_sales")
    user_sales = further_sales(["user_id"], batch, known)
    product_sales = further_sales(PRODUCT, batch, known)
    buyers = unseen([*PRODUCT, "user_id"], batch, stored)

    for table, totals, schema, key, keys, new, build, master in (
        ("user_totals", USER_TOTALS, USERS_SCHEMA, "user_id", ["user_id"],
         user_changes(batch, user_sales, run_ts), user_rows, "master_users"),
        ("product_totals", PRODUCT_TOTALS, PRODUCTS_SCHEMA, "product_id", PRODUCT,
         product_changes(batch, product_sales, buyers, run_ts), product_rows, "master_products"),
    ):
        touched = step.touched(batch, key)
        step.replace_buckets(table, merged_totals(step.before(table, totals, touched), new, keys), key, touched)
        rows = enforce_schema(build(step.after(table, touched), F.col("built_at")), schema, master)
        step.replace_buckets(master, rows, f"source_{key}", touched)
        step.values[f"touched_{master}"] = touched
    transactions = batch.select(packed("transaction_id")).distinct().count()
    again = known.select("transaction_id").distinct().count()
    return transactions - again, again


def advance_orders(step: Step, batch: DataFrame, rate: float | None, run_ts: dt.datetime) -> dict[str, tuple[int, int]]:
    """Add the batch's order rows, and those of earlier sales whose product has a further category."""
    touched = step.values["touched_master_products"]
    products = step.after("master_products", touched)
    rate_column = F.lit(rate).cast("double")
    orders = step.before("master_orders", ORDERS_SCHEMA)
    changed = None
    if "rate" in step.values and step.values["rate"] != rate:
        new = repriced(orders, rate_column)
        moved = ~F.col("price_gbp").eqNullSafe(F.col("_row.price_gbp")) | ~F.col("final_price_gbp").eqNullSafe(F.col("_row.final_price_gbp"))
        both = repriced(orders.withColumn("_row", F.struct("price_gbp", "final_price_gbp")), rate_column)
        changed = both.where(moved).select("source_transaction_id")
        orders = step.rewrite("master_orders", new)
    gained = step.aside(further_categories(step.before("master_products", PRODUCTS_SCHEMA, touched), products), "gained_categories")
    rows = build_orders(batch, products, rate_column, run_ts)
    if not gained.isEmpty():
        copies = orders.join(gained, ["product_master_id", "product_category"]).withColumns(
            {"product_category": F.col("gained"), "dbt_processed_at": ntz(run_ts), "dbt_updated_at": ntz(run_ts)}
        )
        rows = rows.unionByName(copies.select(rows.columns))
    added = step.append("master_orders", enforce_schema(rows, ORDERS_SCHEMA, "master_orders"))
    # A key with more rows than before has changed; it is new if no earlier order had it.
    keys = added.select("source_transaction_id")
    known = narrowed(step.before("master_orders", ORDERS_SCHEMA).select("source_transaction_id"), "source_transaction_id", keys)
    sides = {"added": keys, "known": known} | ({} if changed is None else {"moved": changed})
    return {"master_orders": counted(key_changes(sides))}


def change_report(spark: SparkSession, before: dict, after: dict, changes: dict) -> DataFrame:
    rows = [(name, before[name], after[name], *changes.get(name, (0, 0))) for name in RELATIONS]
    return spark.createDataFrame(rows, "relation string, rows_before bigint, rows_after bigint, new_keys bigint, changed_keys bigint")
