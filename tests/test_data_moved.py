"""Jobs on large tables send few and short rows through their shuffles, and stay exact."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tillroll.operators.dimensions import product_metrics, user_metrics
from tillroll.operators.monitoring import null_counts_per_load_day
from tillroll.operators.privacy import masked_user_report
from tillroll.plans.incremental import read_by_date, write_by_date


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_null_counts_group_products_once(spark):
    day, date = dt.datetime(2024, 1, 2), dt.date(2024, 1, 1)
    rows = [
        ("u1", "p1", "TOYS", date, "UPI", 5, day),
        ("u1", "p1", "TOYS", None, None, 5, day),
        ("u2", "p1", "OTHER", None, "UPI", None, day),
        ("u2", "p2", "BEAUTY", date, "UPI", 5, day),
    ]
    ddl = "user_id string, product_id string, category string, purchase_date date, payment_method string, discount_percentage int, loaded_at timestamp_ntz"
    found = null_counts_per_load_day(spark.createDataFrame(rows, ddl))
    assert {(r.column_name, r.rows, r.nulls) for r in found.collect()} == {
        ("first_purchase_date", 2, 0), ("first_sold_date", 3, 1),
        ("order_date", 7, 4), ("payment_method", 7, 2), ("discount_percentage", 7, 2),
    }
    # For each table one grouping within the day and one of the day.
    assert optimized(found).count("Aggregate [") == 6


def test_keys_are_sent_to_their_dates_as_bytes(spark, tmp_path, monkeypatch):
    key = F.md5(F.col("id").cast("string"))
    orders = spark.range(20).select(key.alias("order_master_id"), F.lit("no md5").alias("user_master_id"), F.lit(dt.date(2024, 1, 1)).alias("order_date"))
    sent = []
    hint = type(orders).hint
    monkeypatch.setattr(type(orders), "hint", lambda df, *a: sent.append(dict(df.dtypes)) or hint(df, *a))
    write_by_date(orders, str(tmp_path))
    assert sent[0]["order_master_id"] == sent[0]["user_master_id"] == "binary"
    assert read_by_date(spark, str(tmp_path), orders).exceptAll(orders).isEmpty()
    assert read_by_date(spark, str(tmp_path), orders).count() == 20


def test_distinct_sales_are_counted_without_shuffling_every_transaction(spark):
    day, load = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    ddl = "transaction_id string, user_id string, product_id string, category string, purchase_date date, price double, discount_percentage int, final_price double, loaded_at timestamp_ntz"
    rows = [
        ("t0", "u1", "p1", "TOYS"), ("t0", "u1", "p1", "TOYS"), ("t0", "u1", "p1", "BEAUTY"), ("t0", "u2", "p1", "TOYS"),
        ("t1", "u1", "p1", "TOYS"), ("t2", "u2", "p2", "TOYS"), ("t3", None, "p2", "TOYS"), (None, "u3", "p3", "TOYS"), (None, "u3", "p3", "TOYS"),
    ]
    staging = spark.createDataFrame([(*r, day, 2.0, 10, 1.5, load) for r in rows], ddl)
    users, products = user_metrics(staging), product_metrics(staging)
    assert {(r.user_id, r.total_orders, float(r.lifetime_cents)) for r in users.collect()} == {
        ("u1", 2, 6.0), ("u2", 2, 3.0), ("u3", 0, 3.0), (None, 1, 1.5),
    }
    assert {(r.product_id, r.category, r.times_sold, r.unique_customers, r.price_count) for r in products.collect()} == {
        ("p1", "TOYS", 2, 2, 4), ("p1", "BEAUTY", 1, 1, 1), ("p2", "TOYS", 2, 1, 2), ("p3", "TOYS", 0, 1, 2),
    }
    # Rows are picked by the bits of their keys before any whole key is grouped.
    assert "getbit" in optimized(users) and "getbit" in optimized(products)
    assert "Expand" not in optimized(products)


def test_masked_orders_are_counted_by_short_keys(spark):
    md5 = hashlib.md5(b"u1").hexdigest()
    ddl = "user_master_id string, source_user_id string, total_orders long, lifetime_value double, is_deleted boolean, deleted_at timestamp_ntz, deleted_reason string"
    users = spark.createDataFrame([(k, s, 1, 2.0, False, None, None) for k, s in ((md5, "u1"), ("no md5", "u2"), (None, None))], ddl)
    orders = spark.createDataFrame([(md5,), (md5,), (None,)], "user_master_id string")
    report = masked_user_report(users, orders)
    assert {(r.user_master_id, r.source_user_id, r.order_rows) for r in report.collect()} == {(md5, "u1", 2), ("no md5", "u2", 0), (None, None, 0)}
    grouped = next(line for line in optimized(report).splitlines() if "Aggregate [" in line)
    assert "user_master_id" not in grouped.split("]")[0]
