"""Single operators on small invented inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.codes import customer_segment
from tillroll.functions.dates import parse_day_month_year
from tillroll.functions.money import convert, half_away_div, mean_whole_via_hundredths
from tillroll.operators import currency, privacy
from tillroll.schemas import RATES_SCHEMA, USERS_SCHEMA
from tillroll.sources.sinks import SchemaMismatch, enforce_schema

RATES = [
    ("USD", "GBP", 0.62, dt.date(1995, 6, 1)),
    ("USD", "GBP", 0.80, dt.date(1998, 1, 1)),
    ("USD", "GBP", 0.66, dt.date(2000, 1, 1)),
    ("USD", "GBP", 0.75, dt.date(2024, 12, 1)),
    ("USD", "EUR", 0.85, dt.date(1999, 1, 1)),
    ("USD", "EUR", 0.96, dt.date(2025, 1, 1)),
]


def test_day_month_year_parsing(spark):
    texts = ["05-03-2024", "5-3-2024", "31-02-2024", "2024-03-05", "05-03-24", "", " 05-03-2024", "05-03-20245"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_day_month_year("s").alias("d")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5)] + [None] * 6


def test_segments(spark):
    df = spark.createDataFrame([(n,) for n in [1, 2, 4, 5, 9, 10, 250]], "n long")
    got = [r.s for r in df.select(customer_segment("n").alias("s")).collect()]
    assert got == ["NEW", "REPEAT", "REPEAT", "LOYAL", "LOYAL", "VIP", "VIP"]


def test_discount_rounded_twice(spark):
    # 2499 / 200 = 12.495: rounded to 12.50 and then to 13; rounding once would give 12.
    df = spark.createDataFrame([(2499, 200), (-2499, 200), (2400, 200)], "total long, n long")
    got = [r.m for r in df.select(mean_whole_via_hundredths(F.col("total"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal(13), Decimal(-13), Decimal(12)]


def test_half_away_division(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 4)], "a long, b long")
    got = [r.q for r in df.select(half_away_div(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [3, -3, 2, -2, 0]


def test_percent_overflow_raises(spark):
    df = spark.createDataFrame([(1000,)], "d long")
    with pytest.raises(Exception):
        df.select(F.col("d").cast("decimal(5,2)")).collect()


def test_conversion_probe_and_pairs(spark):
    rates = spark.createDataFrame(RATES, RATES_SCHEMA)
    probe = currency.conversion_probe(spark, rates).first()
    assert probe.amount_gbp == Decimal("75.00") and probe.rate_used == 0.75
    one = spark.range(1)
    assert one.select(currency.latest_rate(rates, "USD", "EUR").alias("r")).first().r == 0.96
    assert one.select(currency.latest_rate(rates, "USD", "JPY").alias("r")).first().r is None


def test_convert_rounds_half_away(spark):
    df = spark.createDataFrame([(Decimal("0.30"), 0.75), (Decimal("-0.30"), 0.75)], "a decimal(18,2), r double")
    got = [r.c for r in df.select(convert(F.col("a"), F.col("r")).alias("c")).collect()]
    assert got == [Decimal("0.23"), Decimal("-0.23")]


def test_declared_schema_rejects_changed_columns(spark):
    ok = spark.createDataFrame([], USERS_SCHEMA)
    enforce_schema(ok, USERS_SCHEMA, "master_users")
    with pytest.raises(SchemaMismatch):
        enforce_schema(ok.drop("deleted_reason"), USERS_SCHEMA, "master_users")
    with pytest.raises(SchemaMismatch):
        enforce_schema(ok.withColumn("extra", F.lit(1)), USERS_SCHEMA, "master_users")
    with pytest.raises(SchemaMismatch):
        enforce_schema(ok.withColumn("total_orders", F.col("total_orders").cast("int")), USERS_SCHEMA, "master_users")


def test_erasure_flags_and_reason_check(spark):
    users = spark.createDataFrame(
        [("k1", "U1", None, None, None), ("k2", "U2", None, None, None)],
        "user_master_id string, source_user_id string, is_deleted boolean, deleted_at timestamp_ntz, deleted_reason string",
    )
    # Invented requests: two for U1 (the earlier wins), one naming nobody, one after the run.
    requests = spark.createDataFrame(
        [
            (1, " u1 ", "typo reason", dt.datetime(2024, 5, 1), "app"),
            (2, "U1", "USER_REQUEST", dt.datetime(2024, 6, 1), "email"),
            (3, "NOBODY", "USER_REQUEST", dt.datetime(2024, 6, 1), "email"),
            (4, "U2", "USER_REQUEST", dt.datetime(2030, 1, 1), "email"),
        ],
        "request_id long, user_id string, reason string, requested_at timestamp_ntz, channel string",
    )
    flagged = privacy.flag_deleted_users(users, requests, dt.datetime(2025, 1, 1))
    got = {r.source_user_id: (r.is_deleted, r.deleted_reason) for r in flagged.collect()}
    assert got == {"U1": (True, "typo reason"), "U2": (False, None)}
    report = privacy.erasure_reason_check(flagged).first()
    assert (report.failures, report.status) == (1, "warn")


def test_scd2_apply_closes_and_opens_versions(spark):
    from tillroll.operators.history import scd2_apply

    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    snap = "k string, seg string"
    h = scd2_apply(None, spark.createDataFrame([("k1", "A"), ("k2", "B")], snap), ["k"], ["seg"], t1)
    h = scd2_apply(h, spark.createDataFrame([("k1", "A"), ("k2", "C"), ("k3", "D")], snap), ["k"], ["seg"], t2)
    h = scd2_apply(h, spark.createDataFrame([("k2", "C"), ("k3", None)], snap), ["k"], ["seg"], t3)
    got = {(r.k, r.seg, r.valid_from, r.valid_to, r.is_current) for r in h.collect()}
    assert got == {
        ("k1", "A", t1, None, True),
        ("k2", "B", t1, t2, False),
        ("k2", "C", t2, None, True),
        ("k3", None, t3, None, True),
        ("k3", "D", t2, t3, False),
    }
