"""The build: raw + rates → staging → users, products → orders → checks.

:func:`build_models` composes the lazy DataFrames; :func:`full_build` runs them
as one repeatable job that publishes staging as a view, checks each master
table's schema, writes both dimensions before the fact, writes the check report
and fails when an error-level check fails. Tables written by one step are read
back by the next, which cuts lineage and gives the planner real sizes.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.check_history import log_run, run_id
from tillroll.operators.currency import latest_rate
from tillroll.operators.dimensions import build_products, build_users
from tillroll.operators.key_search import rows_of_likely_repeats
from tillroll.operators.orders import build_orders
from tillroll.operators.quality import check_report
from tillroll.operators.staging import publish_staging, stage_transactions
from tillroll.schemas import ORDERS_SCHEMA, PRODUCTS_SCHEMA, USERS_SCHEMA
from tillroll.sources.sinks import Warehouse, enforce_schema


class ChecksFailed(RuntimeError):
    """An error-level data-quality check failed; the build's tables stay for review."""

    def __init__(self, message: str, summary: DataFrame | None = None):
        super().__init__(message)
        self.summary = summary


@dataclass
class Models:
    raw: DataFrame
    rates: DataFrame
    staging: DataFrame
    users: DataFrame
    products: DataFrame
    orders: DataFrame

    def relations(self) -> dict[str, DataFrame]:
        return {
            "raw_transactions": self.raw,
            "stg_transactions": self.staging,
            "master_users": self.users,
            "master_products": self.products,
            "master_orders": self.orders,
            "exchange_rates": self.rates,
        }


def build_models(raw: DataFrame, rates: DataFrame, run_ts: dt.datetime) -> Models:
    """All model DataFrames of one run, lazily composed (nothing runs yet)."""
    staging = stage_transactions(raw, run_ts)
    users = enforce_schema(build_users(staging, run_ts), USERS_SCHEMA, "master_users")
    products = enforce_schema(build_products(staging, run_ts), PRODUCTS_SCHEMA, "master_products")
    # The fact needs the products' categories only, not their metrics.
    sold = staging.select(F.col("product_id").alias("source_product_id"), "category").distinct()
    orders = enforce_schema(build_orders(staging, sold, latest_rate(rates), run_ts), ORDERS_SCHEMA, "master_orders")
    return Models(raw, rates, staging, users, products, orders)


@dataclass
class BuildResult:
    models: Models
    report: DataFrame
    summary: DataFrame
    failed: bool


def full_build(
    spark: SparkSession,
    raw: DataFrame,
    rates: DataFrame,
    run_ts: dt.datetime,
    warehouse: Warehouse,
    fail_on_error: bool = True,
) -> BuildResult:
    """Build and write every table of one run, then run and write all checks.

    The report is also added to the history of check results.

    Raises :class:`ChecksFailed` after writing everything when an error-level
    check fails and ``fail_on_error`` is set; the report and tables stay.
    """
    # Staging feeds both dimensions, the fact and the checks: compute it once,
    # write it, and let every reader scan the written copy.
    warehouse.write(stage_transactions(raw, run_ts), "staging", "stg_transactions")
    staging = publish_staging(warehouse.read("staging", "stg_transactions"))
    # Both dimensions and the check on transaction keys need the rows with repeated keys: look for them once.
    repeated = rows_of_likely_repeats(staging.select("transaction_id", "user_id", "product_id", "category"), "transaction_id")
    warehouse.write(repeated, "staging", "likely_repeats")
    repeated = warehouse.read("staging", "likely_repeats")
    users = enforce_schema(build_users(staging, run_ts, repeated), USERS_SCHEMA, "master_users")
    products = enforce_schema(build_products(staging, run_ts, repeated), PRODUCTS_SCHEMA, "master_products")
    # The dimensions do not depend on each other: submit both jobs at once so
    # their stages share the cluster instead of running back to back.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(warehouse.write_master, users, "master_users"),
            pool.submit(warehouse.write_master, products, "master_products"),
        ]
        for f in done:
            f.result()
    users = warehouse.read("master", "master_users")
    products = warehouse.read("master", "master_products")
    orders = enforce_schema(
        build_orders(staging, products, latest_rate(rates), run_ts), ORDERS_SCHEMA, "master_orders"
    )
    warehouse.write_master(orders, "master_orders")
    orders = warehouse.read("master", "master_orders")
    models = Models(raw, rates, staging, users, products, orders)

    report = check_report(models.relations(), run_ts.date(), {"stg_transactions": repeated})
    warehouse.write(report, "audit", "check_report")
    report = warehouse.read("audit", "check_report")
    log_run(spark, report, run_id(run_ts), run_ts, warehouse.path("audit", "check_history"))
    summary = build_summary(spark, models, report)
    failed = report.where(F.col("status") == "error").limit(1).count() > 0
    if failed and fail_on_error:
        raise ChecksFailed("error-level data-quality checks failed; see the check report", summary)
    return BuildResult(models, report, summary, failed)


def build_summary(spark: SparkSession, models: Models, report: DataFrame) -> DataFrame:
    """One row per produced relation: row count and its error and warn checks."""
    counts = [
        ("stg_transactions", models.staging),
        ("master_users", models.users),
        ("master_products", models.products),
        ("master_orders", models.orders),
        ("check_report", report),
    ]
    rows = None
    for name, df in counts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows")
        rows = one if rows is None else rows.unionByName(one)
    graded = report.groupBy(F.col("relation")).agg(
        F.count_if(F.col("status") == "error").alias("error_checks"),
        F.count_if(F.col("status") == "warn").alias("warn_checks"),
    )
    return rows.join(graded, "relation", "left").select(
        "relation",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("error_checks"), F.lit(0)).cast("long").alias("error_checks"),
        F.coalesce(F.col("warn_checks"), F.lit(0)).cast("long").alias("warn_checks"),
    )
