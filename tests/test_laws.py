"""Properties that tie queries together: reruns, incremental runs, streams and rebuilds agree."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import history, status
from tillroll.plans import incremental, queries
from tillroll.plans.queries import DEFAULT_RUN_TS
from tillroll.runtime import run_folder
from tillroll.sources.tables import read_raw, read_table


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_staging_law(spark, sf001):
    raw = read_raw(spark, sf001)
    target = run_folder(spark, "law_incremental") + "/stg"
    loads = sorted(r[0] for r in raw.select("LOADED_AT").distinct().collect())
    cut = loads[len(loads) // 2]
    # First run sees only the early loads, later runs resume from the stored watermark.
    first = incremental.incremental_staging(spark, raw.where(F.col("LOADED_AT") <= F.lit(cut)), target)
    assert first.watermark == cut
    second = incremental.incremental_staging(spark, raw, target)
    third = incremental.incremental_staging(spark, raw, target)
    assert third.rows.count() == 0
    together = incremental.read_staged(spark, target)
    expected = queries.stg_transactions(spark, sf001).drop("dbt_processed_at")
    assert rows_of(together, expected.columns) == rows_of(expected)
    assert second.watermark == loads[-1]


def test_batch_merge_equals_single_merge(spark, sf001):
    single = queries.incremental_merge(spark, sf001)
    batched = queries.incremental_merge_batches(spark, sf001)
    cols = ["order_master_id", "source_transaction_id", "order_status", "original_final_price"]
    assert rows_of(single, cols) == rows_of(batched, cols)
    applied = batched.where(F.col("applied_on").isNotNull()).count()
    winners = status.winning_updates(read_table(spark, sf001, "order_status_updates")).select(
        F.col("transaction_key").alias("source_transaction_id")
    )
    assert applied == single.join(winners, "source_transaction_id", "left_semi").count()


def test_merge_is_idempotent(spark, sf001):
    orders = queries.master_orders(spark, sf001)
    updates = read_table(spark, sf001, "order_status_updates")
    once = status.merge_status(orders, updates, DEFAULT_RUN_TS)
    twice = status.merge_status(once, updates.unionByName(updates), DEFAULT_RUN_TS)
    assert rows_of(once) == rows_of(twice)


def test_partition_round_trip_and_pruning(spark, sf001):
    back = queries.partition_by_date(spark, sf001)
    orders = queries.master_orders(spark, sf001)
    assert rows_of(back) == rows_of(orders, back.columns)
    plan = back.where(F.col("order_date") == F.lit(dt.date(2024, 1, 5)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_date" in plan


def test_backfill_returns_the_rebuilt_range(spark, sf001):
    out = queries.backfill(spark, sf001)
    in_range = F.col("order_date").between(*map(F.lit, queries.DEFAULT_BACKFILL))
    assert out.where(~in_range | (F.col("dbt_processed_at") != F.lit(DEFAULT_RUN_TS))).count() == 0
    assert out.count() == queries.master_orders(spark, sf001).where(in_range).count()


def test_backfill_empties_dates_without_rows(spark):
    from tillroll.plans.incremental import backfill_orders, read_by_date, write_by_date
    from tillroll.runtime import run_folder

    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    path = run_folder(spark, "test") + "/orders"
    before = spark.createDataFrame([(1, d) for d in days] + [(1, None)], "n int, order_date date")
    write_by_date(before, path)
    rebuilt = spark.createDataFrame([(2, days[0]), (2, days[2])], "n int, order_date date")
    assert sorted(map(tuple, backfill_orders(spark, rebuilt, path, days[0], days[1]).collect())) == [(2, days[0])]
    kept = read_by_date(spark, path, before)
    assert {tuple(r) for r in kept.collect()} == {(2, days[0]), (1, days[2]), (1, None)}


def test_scd2_users_against_load_by_load(spark, sf001):
    stg = queries.stg_transactions(spark, sf001)
    hist = history.scd2_users(stg)
    # Brute force: the segment after each load, then runs of equal segments.
    loads = sorted(r[0] for r in stg.select("loaded_at").distinct().collect())
    firsts = stg.groupBy("user_id", "transaction_id").agg(F.min("loaded_at").alias("l")).collect()
    per_user = {}
    for r in firsts:
        per_user.setdefault(r.user_id, []).append(r.l)
    want = set()
    for user, ls in per_user.items():
        ls.sort()
        prev, start, n, i = None, None, 0, 0
        runs = []
        for load in loads:
            while i < len(ls) and ls[i] <= load:
                n += 1
                i += 1
            if n == 0:
                continue
            seg = "VIP" if n >= 10 else "LOYAL" if n >= 5 else "REPEAT" if n >= 2 else "NEW"
            if seg != prev:
                runs.append([seg, load])
                prev = seg
        for j, (seg, frm) in enumerate(runs):
            to = runs[j + 1][1] if j + 1 < len(runs) else None
            want.add((user, seg, frm, to))
    got = {(r.source_user_id, r.customer_segment, r.valid_from, r.valid_to) for r in hist.collect()}
    assert got == want
    current = {r.source_user_id: r.customer_segment for r in hist.where("is_current").collect()}
    master = {r.source_user_id: r.customer_segment for r in queries.master_users(spark, sf001).collect()}
    assert current == master


def test_scd2_products_current_equals_master(spark, sf001):
    hist = queries.scd2_products(spark, sf001)
    cur = rows_of(hist.where("is_current"), ["source_product_id", "category", "avg_price", "avg_discount_pct"])
    master = rows_of(queries.master_products(spark, sf001), ["source_product_id", "category", "avg_price", "avg_discount_pct"])
    assert cur == master


def test_users_as_of_matches_history(spark, sf001):
    as_of = queries.DEFAULT_AS_OF
    point = {r.source_user_id: r.customer_segment for r in queries.users_as_of(spark, sf001).collect()}
    hist = queries.scd2_users(spark, sf001).where(
        (F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of)))
    )
    assert point == {r.source_user_id: r.customer_segment for r in hist.collect()}
    late = history.users_as_of(queries.stg_transactions(spark, sf001), dt.datetime(2030, 1, 1))
    master = queries.master_users(spark, sf001)
    assert rows_of(late) == rows_of(master, late.columns)


def test_approx_daily_users_error_bound(spark, sf001):
    approx = {r.order_date: r.approx_users for r in queries.approx_daily_users(spark, sf001).collect()}
    exact = {
        r.order_date: r.n
        for r in queries.master_orders(spark, sf001).groupBy("order_date").agg(F.countDistinct("user_master_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact if exact[d]]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_approx_quantiles_rank_bound(spark, sf001):
    approx = {r.product_category: r for r in queries.approx_price_quantiles(spark, sf001).collect()}
    values = {}
    for r in queries.master_orders(spark, sf001).select("product_category", "original_final_price").collect():
        if r.original_final_price is not None:
            values.setdefault(r.product_category, []).append(float(r.original_final_price))
    assert set(approx) >= set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, got in ((0.5, approx[cat].p50), (0.9, approx[cat].p90), (0.99, approx[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, f"{cat} {q}: {got} is not a value of the category"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_full_build_counts(spark, sf001):
    summary = {r.relation: r for r in queries.full_build(spark, sf001).collect()}
    assert summary["check_report"].rows == 101
    assert summary["master_orders"].rows == queries.master_orders(spark, sf001).count()
    assert summary["stg_transactions"].rows == queries.stg_transactions(spark, sf001).count()
    report = queries.check_report(spark, sf001)
    errors = Counter(r.relation for r in report.where("status = 'error'").collect())
    for rel, row in summary.items():
        assert row.error_checks == errors.get(rel, 0)


def test_metrics_log_rerun_replaces_days(spark, sf001):
    from tillroll.operators.monitoring import append_metrics, daily_metrics

    path = run_folder(spark, "law_metrics") + "/m"
    metrics = daily_metrics(queries.stg_transactions(spark, sf001))
    first = append_metrics(spark, metrics, path).count()
    again = append_metrics(spark, metrics.where(F.col("metric_date") < F.lit(dt.date(2023, 1, 1))), path).count()
    assert first == again


def test_top_k_sizes(spark, sf001):
    assert queries.top_customers(spark, sf001).count() == 100
    top = queries.top_products_by_category(spark, sf001, k=3)
    per_cat = Counter(r.product_category for r in top.collect())
    assert all(v <= 3 for v in per_cat.values())


@pytest.mark.parametrize("name", ["order_history"])
def test_history_rerun_adds_no_versions(spark, sf001, name):
    from tillroll.operators.status import append_history, order_history

    path = run_folder(spark, "law_history") + "/h"
    h = order_history(read_table(spark, sf001, "order_status_updates"), queries.stg_transactions(spark, sf001))
    n1 = append_history(spark, h, path).count()
    n2 = append_history(spark, h, path).count()
    assert n1 == n2 == h.count()


def test_late_update_renumbers_versions(spark):
    from tillroll.operators.status import append_history

    path = run_folder(spark, "law_late_history") + "/h"
    schema = "source_transaction_id string, order_version long, order_status string, previous_status string, status_at timestamp_ntz, update_id long"
    day = [dt.datetime(2024, 1, d) for d in range(1, 4)]
    other = ("ff01", 1, "COMPLETED", None, day[0], 9)
    before = [("ab12", 1, "PENDING", None, day[0], 1), ("ab12", 2, "REFUNDED", "PENDING", day[2], 2), other]
    after = [before[0], ("ab12", 2, "COMPLETED", "PENDING", day[1], 3), ("ab12", 3, "REFUNDED", "COMPLETED", day[2], 2), other]
    for rows in (before, after, after):
        stored = append_history(spark, spark.createDataFrame(rows, schema), path)
        assert sorted(map(tuple, stored.collect())) == rows


def test_rate_with_many_decimals_converts_exactly(spark):
    from tillroll.functions.money import convert

    # 1,000,000,000,000.00 times the rate ends in half a cent only with all fifteen decimals.
    frame = spark.sql("SELECT CAST(1000000000000 AS DECIMAL(18,2)) AS usd, 0.100000000000005D AS rate")
    assert frame.select(convert(F.col("usd"), F.col("rate"))).first()[0] == Decimal("100000000000.01")


def test_asof_conversion_joins_nothing(spark, sf001):
    plan = queries.asof_conversion(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation [") <= 2


@pytest.mark.parametrize("steps", [1, 3])
def test_stepwise_history_equals_closed_form(spark, sf001, steps):
    from tillroll.plans import history_jobs

    stg = queries.stg_transactions(spark, sf001)
    lo, hi = stg.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cuts = [lo + (hi - lo) * (i + 1) / steps for i in range(steps - 1)] + [None]
    users_root = run_folder(spark, "law_step_users")
    products_root = run_folder(spark, "law_step_products")
    for cut in cuts:
        users = history_jobs.advance_user_history(spark, stg, users_root, through=cut)
        products = history_jobs.advance_product_history(spark, stg, products_root, through=cut)
    # A rerun after the last load changes nothing.
    users = history_jobs.advance_user_history(spark, stg, users_root)
    assert rows_of(history_jobs.user_history_view(users)) == rows_of(history.scd2_users(stg))
    assert rows_of(history_jobs.product_history_view(products)) == rows_of(history.scd2_products(stg))


def test_master_tables_carry_metadata(spark, sf0001):
    from tillroll.plans.build import ChecksFailed, full_build
    from tillroll.sources.sinks import Warehouse
    from tillroll.sources.tables import read_rates

    wh = Warehouse(spark, run_folder(spark, "law_metadata"), prefix="law_meta")
    full_build(spark, read_raw(spark, sf0001), read_rates(spark, sf0001), DEFAULT_RUN_TS, wh, fail_on_error=False)
    props = wh.table_properties("master", "master_users")
    assert props["tillroll.grain"] == "one row per user"
    assert {"tillroll.owner", "tillroll.version"} <= set(props)
    with pytest.raises(ChecksFailed):
        full_build(spark, read_raw(spark, sf0001), read_rates(spark, sf0001), DEFAULT_RUN_TS, wh)
