"""User scores, masked users, the check log and the data dictionary."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import check_history, scores
from tillroll.plans import queries
from tillroll.runtime import run_folder
from tillroll.schemas import CHECK_REPORT_DDL
from tillroll.sources.tables import read_table


def test_scores_equal_plain_ranking(spark):
    rng = random.Random(7)
    for n in (0, 1, 2, 4, 5, 7, 900):
        # Two thirds share one value, so several levels may end at it.
        users = [(f"u{i}", rng.choice([3, 3, rng.randrange(400)]), rng.choice([1, 1, rng.randrange(60)]), Decimal(rng.randrange(10**6)) / 100) for i in range(n)]
        frame = spark.createDataFrame(users, "user_id string, recency_days int, frequency bigint, monetary decimal(28,2)")
        found = {r.user_id: r for r in scores.rfm_scores(frame).collect()}
        assert len(found) == n
        for name, r, f, m in users:
            worse = [sum(u[1] > r for u in users), sum(u[2] < f for u in users), sum(u[3] < m for u in users)]
            expected = [1 + 5 * w // n for w in worse]
            assert [found[name].r_score, found[name].f_score, found[name].m_score] == expected
            assert found[name].rfm == "".join(map(str, expected))


def test_scores_sort_no_more_than_ranges(spark, sf001):
    plan = queries.rfm_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan


def test_masked_ids_are_gone_and_orders_find_their_users(spark, sf001):
    masked = queries.gdpr_mask(spark, sf001).collect()
    users = queries.master_users(spark, sf001)
    orders = queries.master_orders(spark, sf001)
    flagged = queries.gdpr_delete(spark, sf001).where("is_deleted").collect()
    gone = {v for r in flagged for v in (r.source_user_id, r.user_master_id)}
    assert flagged and not gone & {v for r in masked for v in (r.source_user_id, r.user_master_id)}
    assert len({r.user_master_id for r in masked}) == len(masked) == users.count()
    assert sum(r.order_rows for r in masked) == orders.count()
    assert Counter(r.order_rows for r in masked) == Counter(r[1] for r in orders.groupBy("user_master_id").count().collect())
    assert masked and {tuple(r) for r in masked} == {tuple(r) for r in queries.gdpr_mask(spark, sf001).collect()}


def test_a_run_is_logged_once(spark):
    report = spark.createDataFrame([("t", "unique", "c", "c is unique", "error", 2, "error")], CHECK_REPORT_DDL)
    path, day = run_folder(spark, "test_check_log") + "/history", dt.datetime(2026, 1, 1)
    for run in (1, 1, 2, 1):
        logged = check_history.log_run(spark, report, run, day + dt.timedelta(days=run), path)
    assert sorted((r.run_id, r.run_ts.day, r.failures) for r in logged.collect()) == [(1, 2, 2), (2, 3, 2)]


def test_unfinished_results_neither_start_nor_end_a_spell(spark):
    counts = [0, None, 3, None, 4, 0, None, 5]
    day = dt.datetime(2026, 1, 1)
    rows = [(100 - i, day + dt.timedelta(days=i), "t", "unique", "c", "r", "error" if i < 5 else "warn", n, "x") for i, n in enumerate(counts)]
    logged = spark.createDataFrame([*rows, rows[2]], f"run_id bigint, run_ts timestamp_ntz, {CHECK_REPORT_DDL}")
    found = sorted(check_history.check_trend(logged).collect(), key=lambda r: r.run_ts)
    assert [(r.failures, r.previous_failures, r.started_failing, r.failing_since and r.failing_since.day) for r in found] == [
        (0, None, False, None), (3, 0, True, 3), (4, 3, False, 3), (0, 4, False, None), (5, 0, True, 8),
    ]


def test_dictionary_describes_the_stored_tables(spark, sf0001):
    rows = queries.data_dictionary(spark, sf0001).collect()
    assert Counter(r.relation for r in rows) == {"master_users": 15, "master_products": 13, "master_orders": 19}
    assert all(r.comment.strip() and r.owner == "data_engineering" and r.version == 1 for r in rows)
    assert {(r.relation, r.grain, r.contains_pii) for r in rows} == {
        ("master_users", "one row per user", True),
        ("master_products", "one row per product", False),
        ("master_orders", "one row per transaction", False),
    }
    assert ("master_orders", 8, "original_price", "decimal(18,2)") in {tuple(r)[:4] for r in rows}


def test_revenue_laws(spark, sf001):
    rows = queries.revenue_reconciliation(spark, sf001).collect()
    assert all(r.raw_usd == r.rejected_usd + r.staged_usd for r in rows)
    staging = queries.stg_transactions(spark, sf001)
    sales = staging.groupBy("transaction_id").agg(F.first(F.col("final_price").cast("decimal(18,2)")).alias("usd")).agg(F.sum("usd")).first()[0]
    assert sum(r.staged_usd - r.repeated_usd for r in rows) == sales
    assert len(rows) == read_table(spark, sf001, "raw_transactions").select("LOADED_AT").distinct().count()
