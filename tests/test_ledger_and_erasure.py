"""The revenue ledger, the certified order fact and the erasure of ids from the inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import staging, status
from tillroll.plans import queries
from tillroll.schemas import STAGING_SCHEMA

RUN_TS = dt.datetime(2026, 1, 1)


def test_ledger_adds_up_to_the_latest_amounts(spark, sf001):
    booked = queries.revenue_ledger(spark, sf001).groupBy("source_transaction_id").agg(F.sum("amount_usd").alias("usd"))
    merged = queries.incremental_merge(spark, sf001).select("source_transaction_id", "original_final_price").distinct()
    both = merged.join(booked, "source_transaction_id", "full")
    assert both.count() and both.where(~F.col("usd").eqNullSafe(F.col("original_final_price"))).isEmpty()


def staged(spark, *rows):
    """Staged line items made up for the test, from (transaction, price, final price, discount, day, loaded on, category)."""
    full = [
        (t, "U", "P", category, day, "UPI", price, discount, final, dt.datetime(2024, 5, loaded), RUN_TS)
        for t, price, final, discount, day, loaded, category in rows
    ]
    return spark.createDataFrame(full, STAGING_SCHEMA)


DAY = dt.date(2024, 4, 1)


def same_rows(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
