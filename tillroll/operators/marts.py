"""Reporting marts over the master tables.

Every mart is one grouping of the fact or a dimension. Sums of money are exact
``decimal(28,2)`` sums; groups keep NULL keys as their own group, as SQL does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import SUM_TYPE, cents
from tillroll.operators.staging import required_present


def segment_summary(users: DataFrame) -> DataFrame:
    """Users and exact total lifetime value per customer segment."""
    return users.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(cents("lifetime_value")).cast(SUM_TYPE).cast("double").alias("lifetime_value"),
    )


def _month(col: str):
    return F.trunc(F.col(col), "month")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order date (NULL one row): line items, buyers, USD and GBP revenue, GBP discount."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("user_master_id").alias("users"),
        F.sum("original_final_price").cast(SUM_TYPE).alias("revenue_usd"),
        F.sum("final_price_gbp").cast(SUM_TYPE).alias("revenue_gbp"),
        F.sum("discount_amount_gbp").cast(SUM_TYPE).alias("discount_gbp"),
    )


def monthly_category_sales(orders: DataFrame) -> DataFrame:
    """Per (order month, product category): line items, GBP revenue, mean discount."""
    return orders.groupBy(_month("order_date").alias("order_month"), "product_category").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("final_price_gbp").cast(SUM_TYPE).alias("revenue_gbp"),
        F.avg(F.col("discount_percentage").cast("double")).alias("avg_discount_pct"),
    )


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Share of line items and GBP revenue per staged payment method (NULL one row)."""
    per_method = orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("final_price_gbp").cast(SUM_TYPE).alias("revenue_gbp"),
    )
    total = F.sum("line_items").over(Window.partitionBy())  # over one row per method
    return per_method.select(
        "payment_method", "line_items", "revenue_gbp", (F.col("line_items") / total).cast("double").alias("share")
    )


def top_products_by_category(orders: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by GBP revenue within each product category.

    Revenue is aggregated per (category, product) first, so the ranking window
    sees one row per product and never a whole category's line items.
    """
    per_product = orders.groupBy("product_category", "product_master_id").agg(
        F.sum("final_price_gbp").cast(SUM_TYPE).alias("revenue_gbp"),
        F.count(F.lit(1)).alias("line_items"),
    )
    w = Window.partitionBy("product_category").orderBy(
        F.col("revenue_gbp").desc_nulls_last(), F.col("product_master_id").asc_nulls_first()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "product_category", F.col("rank").cast("int"), "product_master_id", "revenue_gbp", "line_items"
    )


def top_customers(users: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` users by lifetime value (ties by source_user_id), ranked 1..k.

    A global top-k is a take-ordered: each partition keeps its own best k and
    only those k rows per partition reach the final ranking.
    """
    top = users.orderBy(F.col("lifetime_value").desc(), F.col("source_user_id").asc()).limit(k)
    w = Window.orderBy(F.col("lifetime_value").desc(), F.col("source_user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "source_user_id",
        "lifetime_value",
        "total_orders",
        "customer_segment",
    )


def customer_cohorts(staging: DataFrame, users: DataFrame) -> DataFrame:
    """Active buyers and USD revenue by first-purchase month and months since.

    Staging is aggregated to (user, purchase month) before joining the user
    table, so the join sees one row per active user-month.
    """
    active = (
        staging.where(F.col("purchase_date").isNotNull())
        .groupBy("user_id", _month("purchase_date").alias("purchase_month"))
        .agg(F.sum(cents("final_price")).cast(SUM_TYPE).alias("revenue"))
    )
    cohorts = users.where(F.col("first_purchase_date").isNotNull()).select(
        F.col("source_user_id").alias("user_id"), _month("first_purchase_date").alias("cohort_month")
    )
    joined = active.join(cohorts, "user_id")
    offset = (
        (F.year("purchase_month") - F.year("cohort_month")) * 12 + F.month("purchase_month") - F.month("cohort_month")
    ).cast("int")
    return joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.sum("revenue").cast(SUM_TYPE).alias("revenue_usd"),
    )


def purchase_intervals(staging: DataFrame) -> DataFrame:
    """Per repeat buyer: purchase days, mean and longest gap between purchase days.

    Rows shrink to distinct (user, day) first; the window then orders one
    user's purchase days, which a calendar bounds to a few thousand per user.
    """
    days = staging.where(F.col("purchase_date").isNotNull()).select("user_id", "purchase_date").distinct()
    w = Window.partitionBy("user_id").orderBy("purchase_date")
    gaps = days.withColumn("gap", F.datediff("purchase_date", F.lag("purchase_date").over(w)))
    per_user = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
        F.max("gap").alias("max_gap_days"),
    )
    return per_user.where(F.col("purchase_days") >= 2).select(
        F.col("user_id").alias("source_user_id"),
        F.col("purchase_days").cast("long"),
        (F.datediff("last", "first") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def segment_revenue_monthly(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly GBP revenue and buyers per customer segment of the order's user.

    Orders are first reduced to one row per (user, month), so the join to the
    user table sees each user once a month however many line items they have,
    and a hot account cannot skew it.
    """
    per_user_month = orders.groupBy("user_master_id", _month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("final_price_gbp").cast(SUM_TYPE).alias("revenue_gbp"),
    )
    segments = users.select("user_master_id", "customer_segment")
    joined = per_user_month.join(segments, "user_master_id", "left")
    return joined.groupBy("order_month", "customer_segment").agg(
        F.sum("line_items").cast("long").alias("line_items"),
        F.count("user_master_id").alias("users"),
        F.sum("revenue_gbp").cast(SUM_TYPE).alias("revenue_gbp"),
    )


def order_header(orders: DataFrame, grain: list[str] | None = None) -> DataFrame:
    """Line items rolled up to one row per value of ``grain`` (default user and day)."""
    grain = grain or ["user_master_id", "order_date"]
    return orders.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("product_master_id").alias("distinct_products"),
        F.sum("original_price").cast(SUM_TYPE).alias("total_price_usd"),
        F.sum("original_final_price").cast(SUM_TYPE).alias("total_final_usd"),
        F.sum("final_price_gbp").cast(SUM_TYPE).alias("total_final_gbp"),
        F.sort_array(F.collect_set("payment_method")).alias("payment_methods"),
    )


def approx_daily_users(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per order date (HyperLogLog++, fixed-size state per date)."""
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("user_master_id", relative_sd).cast("long").alias("approx_users")
    )


def approx_price_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 final prices per product category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and always returns one of the group's values.
    """
    price = F.col("original_final_price").cast("double")
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("product_category").agg(q.alias("q")).select(
        "product_category",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def revenue_reconciliation(raw: DataFrame, staging: DataFrame, orders: DataFrame) -> DataFrame:
    """USD revenue of each load, from the raw rows to the order fact.

    A transaction counts as a sale in the load that delivered it first; further
    deliveries are repeats. Each side is summed up per load before they meet.
    """

    def per_load(rows: DataFrame, load: str, name: str, amount: Column) -> DataFrame:
        return rows.groupBy(F.col(load).alias("loaded_at")).agg(F.sum(amount).cast(SUM_TYPE).alias(name))

    first = staging.groupBy("transaction_id").agg(F.min(F.struct("loaded_at", cents("final_price").alias("usd"))).alias("sale"))
    sides = [
        per_load(raw, "LOADED_AT", "raw", cents("FINAL_PRICE_RS")),
        per_load(raw.where(~required_present()), "LOADED_AT", "rejected", cents("FINAL_PRICE_RS")),
        per_load(staging, "loaded_at", "staged", cents("final_price")),
        per_load(first.select("sale.*"), "loaded_at", "sold", F.col("usd")),
        per_load(orders, "source_loaded_at", "orders", F.col("original_final_price")),
    ]
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides).groupBy("loaded_at").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(c) for c in ("raw", "rejected", "staged", "sold", "orders")]
    )
    return joined.select(
        "loaded_at",
        F.col("raw").alias("raw_usd"),
        F.col("rejected").alias("rejected_usd"),
        F.col("staged").alias("staged_usd"),
        (F.col("staged") - F.col("sold")).cast(SUM_TYPE).alias("repeated_usd"),
        F.col("orders").alias("orders_usd"),
        (F.col("orders") - F.col("staged")).cast(SUM_TYPE).alias("fan_out_usd"),
    )
