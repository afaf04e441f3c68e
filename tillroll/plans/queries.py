"""Query entry points: each takes a SparkSession and a folder of input tables.

Every function reads the tables it needs from ``tables_dir`` (one Parquet file
or folder per table), runs its job and returns the resulting DataFrame. The
parameters that the jobs take (run time, thresholds, k) have fixed defaults
here so that reruns give identical results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import currency, staging
from tillroll.plans import build as build_plan
from tillroll.runtime import run_folder
from tillroll.sources.sinks import COMPRESSION, Warehouse
from tillroll.sources.tables import read_rates, read_raw, read_table

# The run time every query stamps by default: after the last load of the data.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)


def _staging(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return staging.stage_transactions(read_raw(spark, tables_dir), run_ts)


def _models(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> build_plan.Models:
    return build_plan.build_models(read_raw(spark, tables_dir), read_rates(spark, tables_dir), run_ts)


# --- ingest -----------------------------------------------------------------


# --- models -----------------------------------------------------------------


def stg_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.publish_staging(_staging(spark, tables_dir))


def master_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).users


def master_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).products


def master_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).orders


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import segment_summary as summarise

    return summarise(master_users(spark, tables_dir))


# --- currency ---------------------------------------------------------------


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.latest_rates(read_rates(spark, tables_dir))


def rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.rate_intervals(read_rates(spark, tables_dir))


def conversion_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.conversion_probe(spark, read_rates(spark, tables_dir))


def asof_conversion(spark: SparkSession, tables_dir: str, target: str = "GBP") -> DataFrame:
    return currency.asof_conversion(_staging(spark, tables_dir), read_rates(spark, tables_dir), target)


def multi_currency_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.multi_currency_revenue(_staging(spark, tables_dir), read_rates(spark, tables_dir))


def fx_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency.fx_restatement(_staging(spark, tables_dir), read_rates(spark, tables_dir))


# --- checks and the full build ----------------------------------------------


def check_report(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The checks run after the build, over the tables it wrote."""
    warehouse = Warehouse(spark, run_folder(spark, "check_report"))
    result = build_plan.full_build(
        spark, read_raw(spark, tables_dir), read_rates(spark, tables_dir), run_ts, warehouse, fail_on_error=False
    )
    return result.report


def full_build(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "full_build"))
    result = build_plan.full_build(
        spark, read_raw(spark, tables_dir), read_rates(spark, tables_dir), run_ts, warehouse, fail_on_error=False
    )
    return result.summary




# --- staging drill-downs and profiles -------------------------------------------


def rejected_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows, written to a quarantine table and read back."""
    warehouse = Warehouse(spark, run_folder(spark, "rejected_raw_rows"))
    warehouse.write(staging.rejected_rows(read_raw(spark, tables_dir)), "quarantine", "rejected_raw_rows")
    return warehouse.read("quarantine", "rejected_raw_rows")


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import raw_profile as profile

    return profile(read_raw(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import exact_duplicate_rows as dups

    return dups(read_raw(spark, tables_dir))


def duplicate_transaction_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import duplicate_transaction_keys as dups

    return dups(_staging(spark, tables_dir))


def unparsed_purchase_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import unparsed_purchase_dates as unparsed

    return unparsed(read_raw(spark, tables_dir))


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import unmapped_codes as unmapped

    return unmapped(read_raw(spark, tables_dir))


def price_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import price_rule_violations as violations

    return violations(_staging(spark, tables_dir))


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import product_category_conflicts as conflicts

    return conflicts(_staging(spark, tables_dir))


def rate_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import rate_key_duplicates as dups

    return dups(read_rates(spark, tables_dir))


def deletion_reason_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import deletion_reason_violations as violations

    return violations(read_table(spark, tables_dir, "deletion_requests"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late line items, written as a side table and read back."""
    from tillroll.operators.profiling import late_arrivals as late

    warehouse = Warehouse(spark, run_folder(spark, "late_arrivals"))
    warehouse.write(late(_staging(spark, tables_dir)), "staging", "late_arrivals")
    return warehouse.read("staging", "late_arrivals")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import load_audit as audit

    return audit(read_raw(spark, tables_dir))


# --- marts -------------------------------------------------------------------------


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import daily_sales as mart

    return mart(master_orders(spark, tables_dir))


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import monthly_category_sales as mart

    return mart(master_orders(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import payment_method_mix as mart

    return mart(master_orders(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    from tillroll.operators.marts import top_products_by_category as mart

    return mart(master_orders(spark, tables_dir), k)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    from tillroll.operators.marts import top_customers as mart

    return mart(master_users(spark, tables_dir), k)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import customer_cohorts as mart

    m = _models(spark, tables_dir)
    return mart(m.staging, m.users)


def purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import purchase_intervals as mart

    return mart(_staging(spark, tables_dir))


def segment_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import segment_revenue_monthly as mart

    m = _models(spark, tables_dir)
    return mart(m.orders, m.users)


def order_header(spark: SparkSession, tables_dir: str, grain: list[str] | None = None) -> DataFrame:
    from tillroll.operators.marts import order_header as mart

    return mart(master_orders(spark, tables_dir), grain)


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import approx_daily_users as mart

    return mart(master_orders(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.marts import approx_price_quantiles as mart

    return mart(master_orders(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow each load's USD revenue into the order fact."""
    from tillroll.operators.marts import revenue_reconciliation as reconcile

    m = _models(spark, tables_dir)
    return reconcile(m.raw, m.staging, m.orders)


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Score users by how recently, how often and for how much they bought."""
    from tillroll.operators import scores

    # Scoring reads the users' measures several times, so they are worked out once and written.
    path = run_folder(spark, "rfm_scores") + "/user_measures"
    scores.user_measures(_staging(spark, tables_dir), as_of).write.parquet(path)
    return scores.rfm_scores(spark.read.parquet(path))


# --- monitoring ----------------------------------------------------------------------


def freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    from tillroll.operators.monitoring import freshness as check

    m = _models(spark, tables_dir)
    return check(m.staging, m.orders, now)


def volume_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import volume_drift as drift

    return drift(_staging(spark, tables_dir))


def key_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import key_health as health

    m = _models(spark, tables_dir)
    return health(m.staging, m.users, m.orders)


def null_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import null_drift as drift

    return drift(_staging(spark, tables_dir))


def master_null_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rates of the three master tables per load day, graded by their change."""
    from tillroll.operators.monitoring import master_null_drift as drift

    return drift(_staging(spark, tables_dir))


def check_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of check results with the moments at which checks started to fail."""
    from tillroll.operators.check_history import check_trend as trend

    return trend(read_table(spark, tables_dir, "check_results"))


def anomaly_metrics_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import append_metrics, daily_metrics

    path = run_folder(spark, "anomaly_metrics_log") + "/daily_metrics"
    return append_metrics(spark, daily_metrics(_staging(spark, tables_dir)), path)


def metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import daily_metrics
    from tillroll.operators.monitoring import metric_anomalies as flag

    return flag(daily_metrics(_staging(spark, tables_dir)))


# --- status updates ------------------------------------------------------------------


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_status_updates")


def incremental_merge(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    from tillroll.operators import status

    merged = status.incremental_merge(master_orders(spark, tables_dir), _updates(spark, tables_dir), run_ts)
    path = run_folder(spark, "incremental_merge") + "/master_orders_merged"
    merged.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


def incremental_merge_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    updates = _updates(spark, tables_dir)
    state_dir = run_folder(spark, "incremental_merge_batches")
    # Merge the first half of the arrival days, stop, then resume from the marker.
    days = updates.select(F.to_date("loaded_at").alias("d")).agg(F.min("d"), F.max("d")).first()
    if days[0] is not None:
        midpoint = days[0] + (days[1] - days[0]) / 2
        status.merge_status_batches(spark, updates, state_dir, through_day=midpoint)
    state = status.merge_status_batches(spark, updates, state_dir)
    orders = master_orders(spark, tables_dir)
    if state is None:
        return orders.select(
            "order_master_id", "source_transaction_id", "order_status", "original_final_price",
            F.lit(None).cast("date").alias("applied_on"),
        )
    return status.apply_batch_state(orders, state)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    history = status.order_history(_updates(spark, tables_dir), _staging(spark, tables_dir))
    path = run_folder(spark, "order_history") + "/order_history"
    return status.append_history(spark, history, path)


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    history = status.order_history(_updates(spark, tables_dir), _staging(spark, tables_dir))
    return status.order_status_transitions(history)


def orphan_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    return status.orphan_status_updates(_updates(spark, tables_dir), _staging(spark, tables_dir))


def _merged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    return status.merge_status(master_orders(spark, tables_dir), _updates(spark, tables_dir), DEFAULT_RUN_TS)


def refund_rates_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    return status.refund_rates_by_category(_merged_orders(spark, tables_dir))


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import status

    return status.order_status_summary(_merged_orders(spark, tables_dir))


def revenue_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book sales on their purchase date, and refunds and price changes on the day they happened."""
    from tillroll.operators import ledger

    return ledger.revenue_ledger(_staging(spark, tables_dir), _updates(spark, tables_dir), read_rates(spark, tables_dir))


# --- history and privacy ---------------------------------------------------------------

DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, 0, 0, 0)


def scd2_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment history, advanced over every load not yet in the stored history (a first run here)."""
    from tillroll.plans import history_jobs

    root = run_folder(spark, "scd2_users")
    return history_jobs.user_history_view(history_jobs.advance_user_history(spark, _staging(spark, tables_dir), root))


def scd2_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and discount history, advanced over every load not yet in the stored history."""
    from tillroll.plans import history_jobs

    root = run_folder(spark, "scd2_products")
    return history_jobs.product_history_view(
        history_jobs.advance_product_history(spark, _staging(spark, tables_dir), root)
    )


def users_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from tillroll.operators import history

    return history.users_as_of(_staging(spark, tables_dir), as_of)


def segment_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators import history

    return history.segment_migrations(scd2_users(spark, tables_dir))


def late_dimension_repair(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    from tillroll.operators import history

    return history.late_dimension_repair(_staging(spark, tables_dir), cutoff)


def gdpr_delete(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the user table with deletion flags, then grade the deleted users' reasons (warn level)."""
    from tillroll.operators import privacy

    users = privacy.flag_deleted_users(
        master_users(spark, tables_dir), read_table(spark, tables_dir, "deletion_requests"), run_ts
    )
    warehouse = Warehouse(spark, run_folder(spark, "gdpr_delete"))
    warehouse.write(users, "master", "master_users")
    flagged = warehouse.read("master", "master_users")
    warehouse.write(privacy.erasure_reason_check(flagged), "audit", "deleted_reason_check")
    return flagged.select("user_master_id", "source_user_id", "is_deleted", "deleted_at", "deleted_reason")


def gdpr_mask(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write the user table and the order fact with deleted users masked; list the masked users."""
    from tillroll.operators import privacy

    m, requests = _models(spark, tables_dir, run_ts), read_table(spark, tables_dir, "deletion_requests")
    warehouse = Warehouse(spark, run_folder(spark, "gdpr_mask"))
    warehouse.write(privacy.mask_users(m.users, requests, run_ts), "master", "master_users")
    warehouse.write(privacy.mask_orders(m.orders, requests, run_ts), "master", "master_orders")
    return privacy.masked_user_report(warehouse.read("master", "master_users"), warehouse.read("master", "master_orders"))


def gdpr_erase_sources(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write copies of the input tables without deleted users' ids; count the rows that named each of them."""
    from tillroll.plans.erasure import SOURCES, erase_from_sources

    sources = {name: read_table(spark, tables_dir, name) for name in SOURCES}
    return erase_from_sources(spark, sources, run_folder(spark, "gdpr_erase_sources"), run_ts)


def orders_without_deleted_users(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    from tillroll.operators import privacy

    m = _models(spark, tables_dir, run_ts)
    users = privacy.flag_deleted_users(m.users, read_table(spark, tables_dir, "deletion_requests"), run_ts)
    kept = privacy.orders_without_deleted_users(m.orders, users)
    return kept.select("order_master_id", "source_transaction_id", "user_master_id", "order_date", "final_price_gbp")


# --- partial writes ----------------------------------------------------------------------

DEFAULT_BACKFILL = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))


def partition_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.plans import incremental

    orders = master_orders(spark, tables_dir).select(
        "order_master_id", "source_transaction_id", "order_date", "original_final_price", "final_price_gbp"
    )
    return incremental.partition_by_date(spark, orders, run_folder(spark, "partition_by_date") + "/master_orders")


BACKFILL_COLUMNS = [
    "order_master_id", "source_transaction_id", "user_master_id", "product_master_id", "order_date",
    "original_final_price", "final_price_gbp", "dbt_processed_at",
]


def backfill(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = DEFAULT_BACKFILL[0],
    end: dt.date = DEFAULT_BACKFILL[1],
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    previous_run_ts: dt.datetime = DEFAULT_RUN_TS - dt.timedelta(days=1),
) -> DataFrame:
    from tillroll.plans import incremental

    path = run_folder(spark, "backfill") + "/master_orders"
    # The table as an earlier full build left it, then the range rebuilt with this run's time.
    earlier = _models(spark, tables_dir, previous_run_ts).orders.select(*BACKFILL_COLUMNS)
    incremental.write_by_date(earlier, path)
    rebuilt = _models(spark, tables_dir, run_ts).orders.select(*BACKFILL_COLUMNS)
    return incremental.backfill_orders(spark, rebuilt, path, start, end)


def incremental_staging(spark: SparkSession, tables_dir: str, watermark: dt.datetime | None = None) -> DataFrame:
    from tillroll.plans import incremental

    target = run_folder(spark, "incremental_staging") + "/stg_transactions"
    raw = read_raw(spark, tables_dir)
    if watermark is not None:
        spark.createDataFrame([{"watermark": watermark.isoformat()}]).coalesce(1).write.mode("overwrite").json(
            target + "/_watermark"
        )
    return incremental.incremental_staging(spark, raw, target).rows


def incremental_build(
    spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_CUTOFF, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Bring tables built from the loads up to ``since`` up to date with all later loads."""
    from tillroll.plans.nightly import advance_build

    root = run_folder(spark, "incremental_build")
    raw, rates = read_raw(spark, tables_dir), read_rates(spark, tables_dir)
    advance_build(spark, raw, rates, root, run_ts - dt.timedelta(days=1), through=since, run_checks=False)
    return advance_build(spark, raw, rates, root, run_ts)


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master tables, then list their columns and metadata as stored."""
    m = _models(spark, tables_dir)
    warehouse = Warehouse(spark, run_folder(spark, "data_dictionary"))
    tables = {"master_users": m.users, "master_products": m.products, "master_orders": m.orders}
    for name, rows in tables.items():
        warehouse.write_master(rows, name)
    return warehouse.dictionary("master", list(tables))


# --- streaming -----------------------------------------------------------------------------


# --- operational reports of this library's own -------------------------------------


def guest_account_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import guest_account_share as share

    return share(_staging(spark, tables_dir))


def load_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.monitoring import load_gaps as gaps

    return gaps(read_raw(spark, tables_dir))


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillroll.operators.profiling import redelivered_rows as redelivered

    return redelivered(read_raw(spark, tables_dir))


def product_price_drift(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    from tillroll.operators import history

    return history.product_price_drift(history.scd2_products(_staging(spark, tables_dir)), threshold)
