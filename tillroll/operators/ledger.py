"""A revenue ledger: sales on the day of purchase, later changes on the day they happened.

The order fact holds one amount per sale, the latest. Reports by purchase date
so change whenever an old sale is refunded. The ledger never changes an entry:
a refund, cancellation or corrected price adds one with the difference, and a
sale's entries add up to its latest amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, convert
from tillroll.operators.currency import with_rate_in_force
from tillroll.operators.status import ORDER_KEY, usable_updates


def revenue_ledger(staging: DataFrame, updates: DataFrame, rates: DataFrame) -> DataFrame:
    """One entry per sale and per update that changes its amount, in USD and GBP.

    An update without a price sets the amount back to that of the sale. GBP
    amounts use the rate in force on the day of the entry. Sales are shuffled
    once, by their key; repeated deliveries are merged before that.
    """
    sales = staging.groupBy(F.col("transaction_id").alias(ORDER_KEY)).agg(
        F.min("purchase_date").alias("sold_on"), F.min(cents("final_price")).alias("sale")
    )
    changes = usable_updates(updates).select(
        F.col("transaction_key").alias(ORDER_KEY), "update_id", "status", "status_at", "loaded_at",
        cents("final_price").alias("price"),
    )
    in_order = Window.partitionBy(ORDER_KEY).orderBy("status_at", "loaded_at", "update_id")
    amount = F.coalesce("price", "sale")
    steps = (
        sales.join(changes, ORDER_KEY, "left")
        .withColumn("difference", amount - F.coalesce(F.lag(amount).over(in_order), F.col("sale")))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("changes_so_far", F.count_if(F.col("difference") != 0).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    sale = F.struct(
        F.lit(1).cast("long").alias("entry_no"),
        F.lit("SALE").alias("entry_type"),
        F.lit(None).cast("long").alias("update_id"),
        F.col("sold_on").alias("booked_on"),
        F.col("sale").alias("amount_usd"),
    )
    change = F.struct(
        (F.col("changes_so_far") + 1).alias("entry_no"),
        F.col("status").alias("entry_type"),
        F.col("update_id").cast("long").alias("update_id"),
        F.to_date("status_at").alias("booked_on"),
        cents("difference").alias("amount_usd"),
    )
    # The row of a sale's first update, or its only row, also brings the entry of the sale itself.
    entries = F.array(F.when(F.col("place") == 1, sale), F.when(F.col("difference") != 0, change))
    booked = steps.select(ORDER_KEY, F.inline(F.filter(entries, lambda e: e.isNotNull())))
    return with_rate_in_force(booked, rates, "booked_on").select(
        *booked.columns, convert(F.col("amount_usd"), F.col("in_force.rate")).alias("amount_gbp")
    )
