"""The line-item order fact.

Keys are deterministic MD5s, so the user and product keys are computed from
the row itself (every staged user and product is in the dimensions built from
the same staging). The only join left is to the products sold under more than
one category, which must multiply their order rows; see
:func:`attach_product_keys`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.codes import DEFAULT_ORDER_STATUS, REPORTING_CURRENCY, SOURCE_SYSTEM
from tillroll.functions.dates import ntz
from tillroll.functions.keys import md5_key
from tillroll.functions.money import CENTS_TYPE, PERCENT_TYPE, cents, convert


def order_columns(rate: Column, run_ts: dt.datetime) -> list[Column]:
    price = cents("price")
    final = cents("final_price")
    price_gbp = convert(price, rate)
    final_gbp = convert(final, rate)
    ts = ntz(run_ts)
    return [
        md5_key("transaction_id").alias("order_master_id"),
        F.col("transaction_id").alias("source_transaction_id"),
        F.col("user_master_id"),
        F.col("product_master_id"),
        F.col("purchase_date").alias("order_date"),
        "payment_method",
        F.col("product_category"),
        price.alias("original_price"),
        final.alias("original_final_price"),
        F.col("discount_percentage").cast(PERCENT_TYPE).alias("discount_percentage"),
        price_gbp.alias("price_gbp"),
        final_gbp.alias("final_price_gbp"),
        (price_gbp - final_gbp).cast(CENTS_TYPE).alias("discount_amount_gbp"),
        F.lit(REPORTING_CURRENCY).alias("reporting_currency"),
        F.lit(DEFAULT_ORDER_STATUS).alias("order_status"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.col("loaded_at").alias("source_loaded_at"),
        ts.alias("dbt_processed_at"),
        ts.alias("dbt_updated_at"),
    ]


def attach_product_keys(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Each staging row once per product row of its product_id.

    A product with one category has one dimension row, whose category is the
    row's own; only products sold under several categories multiply rows. So
    the join is to the (small) table of those products with their category
    list, a bounded list since categories are a fixed set, and each row is
    exploded over its product's categories. That table has a row per product,
    however many sales there are, so it is broadcast and the fact never shuffled.
    Requires ``products`` to be built from the same staging rows.
    """
    dim = products.select(F.col("source_product_id").alias("product_id"), F.col("category"))
    several = (
        dim.groupBy("product_id")
        .agg(F.sort_array(F.collect_set("category")).alias("_categories"))
        .where(F.size("_categories") > 1)
    )
    joined = staging.join(F.broadcast(several), "product_id", "left")
    categories = F.coalesce(F.col("_categories"), F.array(F.col("category")))
    return joined.select(
        *staging.columns,
        md5_key("product_id").alias("product_master_id"),
        F.explode(categories).alias("product_category"),
    )


def attach_user_keys(staging: DataFrame, users: DataFrame | None) -> DataFrame:
    """Add user_master_id: looked up in ``users`` when given, else derived from user_id."""
    if users is None:
        return staging.withColumn("user_master_id", md5_key("user_id"))
    dim = users.select(F.col("source_user_id").alias("user_id"), "user_master_id")
    return staging.join(dim, "user_id", "left")


def build_orders(
    staging: DataFrame,
    products: DataFrame,
    rate: Column,
    run_ts: dt.datetime,
    users: DataFrame | None = None,
) -> DataFrame:
    """One row per staging row and matching product row, in USD and GBP at ``rate``."""
    keyed = attach_user_keys(attach_product_keys(staging, products), users)
    # Bind the rate once so the one-value subquery is planned once, not per use.
    return keyed.withColumn("_rate", rate).select(*order_columns(F.col("_rate"), run_ts))
