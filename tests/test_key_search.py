"""Rows picked by key and packed keys: exact results, and no shuffle of whole rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.functions.keys import packed, unpacked
from tillroll.operators import key_search
from tillroll.operators.orders import attach_product_keys


@pytest.mark.parametrize("bits", [64, 2**26])
def test_rows_of_repeated_keys(spark, monkeypatch, bits):
    """One bitmap word is full, so every row goes to the join; with the usual size hardly any does."""
    monkeypatch.setattr(key_search, "BITS", bits)
    keys = [k for k in range(600) for _ in range(1 + (k % 3 == 0))] + [None, None]
    df = spark.createDataFrame([(i, None if k is None else f"k{k}") for i, k in enumerate(keys)], "n int, k string")
    got = sorted(r.n for r in key_search.rows_of_repeated_keys(df, F.col("k")).collect())
    assert got == [i for i, k in enumerate(keys) if k is not None and k % 3 == 0]


@pytest.mark.parametrize("bits", [64, 2**26])
def test_rows_without_parent(spark, monkeypatch, bits):
    monkeypatch.setattr(key_search, "BITS", bits)
    df = spark.createDataFrame([(f"k{i % 400}",) for i in range(800)] + [(None,)], "k string")
    parent = spark.createDataFrame([(f"k{i % 300}",) for i in range(600)] + [(None,)], "p string")
    got = sorted(r.k for r in key_search.rows_without_parent(df, "k", parent).collect())
    assert got == sorted(f"k{i}" for i in range(300, 400) for _ in range(2))


def test_looking_for_repeated_keys_moves_only_undecided_rows(spark, tmp_path):
    """The wide column reaches a shuffle only below a look-up in the bitmaps."""
    spark.range(1000).select(F.col("id").cast("string").alias("k"), F.repeat(F.lit("x"), 50).alias("wide")).write.parquet(f"{tmp_path}/t")
    found = key_search.rows_of_repeated_keys(spark.read.parquet(f"{tmp_path}/t"), F.col("k"))
    optimized = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in optimized if "Join" in line]
    assert joins and all("LeftSemi" not in line for line in joins)
    assert sum("strategy=broadcast" in line for line in joins) >= 3


@pytest.mark.parametrize("bits", [64, 2**26])
def test_join_in_place_equals_a_left_join(spark, monkeypatch, bits):
    monkeypatch.setattr(key_search, "BITS", bits)
    df = spark.createDataFrame([(i, f"k{i % 300}") for i in range(600)] + [(600, None)], "n int, k string")
    few = spark.createDataFrame([(f"k{i}", i) for i in range(290, 310)] + [(None, 1)], "k string, w int")
    got = key_search.join_in_place(df, few, "k").select("n", "k", "w")
    want = df.join(few, "k", "left").select("n", "k", "w")
    assert got.count() == 601 and got.exceptAll(want).isEmpty()


def test_orders_without_update_are_not_shuffled(spark, tmp_path):
    """The join that may shuffle meets only orders found in the bitmap."""
    spark.range(50).select(F.col("id").cast("string").alias("k")).write.parquet(f"{tmp_path}/t")
    spark.range(9).select(F.col("id").cast("string").alias("k"), "id").write.parquet(f"{tmp_path}/few")
    found = key_search.join_in_place(spark.read.parquet(f"{tmp_path}/t"), spark.read.parquet(f"{tmp_path}/few"), "k")
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 3 and sum("strategy=broadcast" in line for line in joins) == 2


def test_packed_texts_come_back(spark):
    md5 = hashlib.md5(b"a").hexdigest()
    texts = [md5, md5.upper(), "", "a", "é", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(unpacked(packed("t")).alias("t")).collect()
    assert [r.t for r in rows] == texts


def test_packed_keys_are_equal_only_where_texts_are(spark):
    md5 = hashlib.md5(b"a").hexdigest()
    texts = [md5, md5.upper(), md5 + "\n", bytes.fromhex("61" * 16).decode(), "61" * 16, "", "a", "a\0", "é"]
    rows = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "t string").select(packed("t").alias("p")).collect()
    values = [None if r.p is None else bytes(r.p) for r in rows]
    assert values[:9] == values[9:18] and len(set(values[:9])) == 9 and values[18] is None
    assert len(values[0]) == 16


def test_order_rows_are_not_shuffled_for_their_products(spark):
    """Products with several categories are broadcast whatever the size limit for broadcasts is."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = spark.createDataFrame([("p1", "TOYS"), ("p1", "BOOKS"), ("p2", "TOYS")], "product_id string, category string")
        products = sales.withColumnRenamed("product_id", "source_product_id").distinct()
        keyed = attach_product_keys(sales, products)
        assert "SortMergeJoin" not in keyed._jdf.queryExecution().executedPlan().toString()
        assert keyed.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
