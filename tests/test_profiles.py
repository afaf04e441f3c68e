"""Profiles of raw rows group short keys, not whole rows, and stay exact."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.profiling import exact_duplicate_rows, raw_profile
from tillroll.schemas import RAW_SCHEMA


def raw_rows(spark):
    def row(user, price):
        return (user, "p1", "01-01-2024", None, price, 5, price, " UPI", dt.datetime(2024, 1, 2))

    return spark.createDataFrame([row("u1", 0.0), row("u1", -0.0), row("u2", 1.5), row(None, 1.5), row(None, 1.5), row(None, 1.5)], RAW_SCHEMA)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_raw_profile_counts_values_as_short_rows(spark):
    found = raw_profile(raw_rows(spark))
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values, r.blank_values, r.padded_values) for r in found.collect()}
    assert got["USER_ID"] == (6, 3, 2, 0, 0)
    assert got["CATEGORY"] == (6, 6, 0, 0, 0)
    assert got["PRICE_RS"] == (6, 0, 2, None, None)
    assert got["PAYMENT_METHOD"] == (6, 0, 1, 0, 6)
    assert len(got) == 9
    assert "Expand" not in optimized(found)


def test_exact_duplicates_are_grouped_after_their_hashes(spark):
    found = exact_duplicate_rows(raw_rows(spark))
    assert sorted((r.USER_ID or "", r.copies) for r in found.collect()) == [("", 3), ("u1", 2)]
    assert "xxhash64" in optimized(found)
