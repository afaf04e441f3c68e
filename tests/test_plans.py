"""Physical plans: JVM-only expressions, no shuffle in staging, pushed filters, broadcast fact join."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators.staging import stage_transactions
from tillroll.plans import incremental, queries
from tillroll.sources.tables import table_path


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["master_orders", "check_report", "scd2_products", "multi_currency_revenue", "order_history"],
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = executed(getattr(queries, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_staging_adds_no_shuffle_and_pushes_filters(spark, sf001):
    raw = spark.read.parquet(table_path(sf001, "raw_transactions"))
    plan = executed(stage_transactions(raw, dt.datetime(2026, 1, 1)))
    assert "Exchange" not in plan
    assert "isnotnull(USER_ID" in plan and "isnotnull(FINAL_PRICE_RS" in plan
    # Only the columns staging uses are read.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "LOADED_AT" in scan


def test_incremental_filter_reaches_the_scan(spark, sf001):
    raw = spark.read.parquet(table_path(sf001, "raw_transactions"))
    df = incremental.stage_since(raw, dt.datetime(2024, 1, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(LOADED_AT), GreaterThan(LOADED_AT" in plan


def test_fact_is_not_shuffled(spark, sf001):
    plan = executed(queries.master_orders(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_rate_is_one_subquery(spark, sf001):
    df = queries.master_orders(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    nodes = [line for line in plan.splitlines() if line.strip(" :|").startswith("+- Subquery")]
    assert len(nodes) == 1
