"""Every query with a DuckDB statement of its result, compared on two data sets."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tillroll.plans import queries
from tillroll.plans.sql import available, oracle_sql

CORE = {
    "stg_transactions", "master_users", "master_products", "master_orders", "segment_summary",
    "latest_rates", "rate_intervals", "conversion_probe",
}
OTHERS = [n for n in available() if n not in CORE]


def test_price_drift_against_brute_force(spark, sf001):
    drift = {(r.source_product_id, r.category, r.valid_from): r.change for r in queries.product_price_drift(spark, sf001).collect()}
    hist = sorted(
        ((r.source_product_id, r.category, r.valid_from, float(r.avg_price)) for r in queries.scd2_products(spark, sf001).collect()),
        key=lambda t: (t[0], t[1], t[2]),
    )
    want = {}
    for prev, cur in zip(hist, hist[1:]):
        if prev[:2] == cur[:2] and prev[3] != 0 and abs(cur[3] - prev[3]) / abs(prev[3]) > 0.2:
            want[cur[:3]] = (cur[3] - prev[3]) / abs(prev[3])
    assert drift.keys() == want.keys()
    assert all(abs(drift[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("name", OTHERS)
def test_matches_oracle_sf001(spark, sf001, name):
    assert_same_rows(getattr(queries, name)(spark, sf001), oracle_sql(name), sf001)


@pytest.mark.parametrize("name", OTHERS)
def test_matches_oracle_odd(spark, odd_dir, name):
    assert_same_rows(getattr(queries, name)(spark, odd_dir), oracle_sql(name), odd_dir)
