"""User and product dimensions.

Both are one aggregation of staging, so a hot group such as the shared guest
account is pre-aggregated on every map side and never lands whole in one task.
Few transactions are repeated: distinct ones are counted as all rows less the
repeats, and only rows that may be repeats are grouped by transaction. The
counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.codes import SOURCE_SYSTEM, customer_segment
from tillroll.functions.dates import ntz
from tillroll.functions.keys import md5_key, packed
from tillroll.functions.money import SUM_TYPE, cents, mean_cents, mean_whole_via_hundredths
from tillroll.operators.key_search import rows_of_likely_repeats


def _repeats(repeated: DataFrame, group: list[str]) -> DataFrame:
    """Per group and transaction in several rows, how many rows there are beyond the first, as a negative ``_sales``."""
    keys = repeated.where(F.col("transaction_id").isNotNull()).groupBy(*group, packed("transaction_id").alias("_key"))
    return keys.agg((1 - F.count("*")).alias("_sales")).where(F.col("_sales") < 0).select(*group, "_sales")


def _sale() -> Column:
    return F.when(F.col("transaction_id").isNotNull(), 1).otherwise(0).cast("long").alias("_sales")


def user_metrics(staging: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per user_id: purchase dates, distinct transactions, exact value in cents, last load.

    ``repeated`` has the staging rows of all repeated transactions, and maybe others; without it they are looked for.
    """
    if repeated is None:
        repeated = rows_of_likely_repeats(staging, "transaction_id")
    sales = staging.select("user_id", "purchase_date", cents("final_price").alias("_cents"), "loaded_at", _sale())
    return sales.unionByName(_repeats(repeated, ["user_id"]), allowMissingColumns=True).groupBy("user_id").agg(
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.sum("_sales").alias("total_orders"),
        F.sum("_cents").cast(SUM_TYPE).alias("lifetime_cents"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def build_users(staging: DataFrame, run_ts: dt.datetime, repeated: DataFrame | None = None) -> DataFrame:
    """One row per cleaned user id, with metrics, segment and placeholder history columns."""
    return user_rows(user_metrics(staging, repeated), ntz(run_ts))


def user_rows(metrics: DataFrame, valid_from: Column) -> DataFrame:
    """The user dimension's rows from each user's metrics."""
    return metrics.select(
        md5_key("user_id").alias("user_master_id"),
        F.col("user_id").alias("source_user_id"),
        "first_purchase_date",
        "last_purchase_date",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("lifetime_cents").cast("double").alias("lifetime_value"),
        customer_segment("total_orders").alias("customer_segment"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.col("last_loaded_at").cast("timestamp_ntz").alias("last_loaded_at"),
        valid_from.alias("dbt_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("dbt_valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.lit(None).cast("string").alias("deleted_reason"),
    )


def product_metrics(staging: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per (product_id, category): sales, buyers, price and discount sums, sale dates.

    Two buyers may share a transaction key, so both counts are taken on their own.
    ``repeated`` is as for :func:`user_metrics`.
    """
    if repeated is None:
        repeated = rows_of_likely_repeats(staging, "transaction_id")
    group = ["product_id", "category"]
    sales = staging.select(*group, "purchase_date", cents("price").alias("_cents"), "discount_percentage", _sale())
    # Most buyers buy a product once: tasks would collect their rows in vain before the shuffle.
    buyers = staging.where(F.col("user_id").isNotNull()).select(*group, "user_id").repartition(*group, "user_id").distinct()
    rows = sales.unionByName(_repeats(repeated, group), allowMissingColumns=True)
    rows = rows.unionByName(buyers.select(*group, F.lit(1).cast("long").alias("_buyers")), allowMissingColumns=True)
    return rows.groupBy(*group).agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("times_sold"),
        F.coalesce(F.sum("_buyers"), F.lit(0)).alias("unique_customers"),
        F.sum("_cents").cast(SUM_TYPE).alias("price_cents_sum"),
        F.count("_cents").alias("price_count"),
        F.sum("discount_percentage").alias("discount_sum"),
        F.count("discount_percentage").alias("discount_count"),
        F.min("purchase_date").alias("first_sold_date"),
        F.max("purchase_date").alias("last_sold_date"),
    )


def build_products(staging: DataFrame, run_ts: dt.datetime, repeated: DataFrame | None = None) -> DataFrame:
    """One row per (product_id, category) with exact mean price and twice-rounded mean discount."""
    return product_rows(product_metrics(staging, repeated), ntz(run_ts))


def product_rows(metrics: DataFrame, valid_from: Column) -> DataFrame:
    """The product dimension's rows from the metrics of each product and category."""
    avg_price = F.coalesce(mean_cents(F.col("price_cents_sum"), F.col("price_count")), F.lit(0).cast("decimal(18,2)"))
    avg_discount = F.when(
        F.col("discount_count") > 0, mean_whole_via_hundredths(F.col("discount_sum"), F.col("discount_count"))
    ).otherwise(F.lit(0).cast("decimal(38,0)"))
    return metrics.select(
        md5_key("product_id").alias("product_master_id"),
        F.col("product_id").alias("source_product_id"),
        "category",
        F.col("times_sold").cast("long").alias("times_sold"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        avg_price.cast("decimal(18,2)").alias("avg_price"),
        avg_discount.cast("decimal(38,0)").alias("avg_discount_pct"),
        "first_sold_date",
        "last_sold_date",
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        valid_from.alias("dbt_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("dbt_valid_to"),
        F.lit(True).alias("is_current"),
    )
