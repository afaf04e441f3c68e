"""Picking the rows of given keys from a table too large to move.

A join that looks for rows by key sends every row of the table through a
shuffle. Here the table's keys are first marked in two bitmaps of fixed size,
one of the keys looked for and one of all others, which each task gets whole. A
row whose key hits only one of them is decided on the spot. Only rows that hit
both, the more the fuller both bitmaps are, go on to the join, so results are
exact however many keys there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmaps are a table of 64-bit words, at most a million of them.
BITS = 2**26


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def _mark(which: Column) -> Column:
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(_place(F.col("_key")), F.lit(64)).cast("int"))
    return F.coalesce(F.bit_or(F.when(which, bit)), F.lit(0))


def _bit() -> Column:
    return F.pmod(_place(F.col("_key")), F.lit(64)).cast("int")


def marked(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``df`` with ``_maybe``, which is false only where ``key`` is no value of the only column of ``keys``.

    The keys are sent as one bitmap of fixed size, so ``df`` is not shuffled.
    """
    words = (
        keys.toDF("_key").where(F.col("_key").isNotNull())
        .groupBy(F.shiftright(_place(F.col("_key")), 6).alias("_word"))
        .agg(_mark(F.lit(True)).alias("_bits"))
    )
    rows = df.withColumn("_key", key)
    looked_up = rows.join(F.broadcast(words), F.shiftright(_place(F.col("_key")), 6) == F.col("_word"), "left")
    hit = F.coalesce(F.col("_key").isNotNull() & (F.getbit("_bits", _bit()) == 1), F.lit(False))
    return looked_up.select(*df.columns, hit.alias("_maybe"))


def narrowed(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` that a join of column ``key`` with ``keys`` can find, and few others."""
    return marked(df, F.col(key), keys).where("_maybe").select(df.columns)


def join_in_place(df: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined with ``few`` on ``key``; only rows that may find a partner are shuffled."""
    rows = marked(df, F.col(key), few.select(key))
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key]
    met = rows.where("_maybe").select(df.columns).join(few, key, "left")
    alone = rows.where(~F.col("_maybe")).select(*df.columns, *added)
    return alone.unionByName(met)


def rows_of_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is wanted.

    ``keys`` has every key of ``df`` but NULL once, as ``_key``, and whether it is ``_wanted``.
    """
    words = keys.groupBy(F.shiftright(_place(F.col("_key")), 6).alias("_word")).agg(
        _mark(F.col("_wanted")).alias("_yes"), _mark(~F.col("_wanted")).alias("_no")
    )

    def looked_up(rows: DataFrame) -> DataFrame:
        bit = _bit()
        joined = rows.join(F.broadcast(words), F.shiftright(_place(F.col("_key")), 6) == F.col("_word"))
        return joined.where(F.getbit("_yes", bit) == 1).withColumn("_unsure", F.getbit("_no", bit) == 1)

    rows = looked_up(df.withColumn("_key", key))
    unsure = looked_up(keys.where("_wanted")).where("_unsure").select("_key")
    # Keys stand once in ``unsure``. A semi-join would be moved below the look-up, where it meets the whole table.
    decided = rows.where("_unsure").join(unsure, "_key")
    return rows.where(~F.col("_unsure")).select(df.columns).unionByName(decided.select(df.columns))


def rows_of_likely_repeats(df: DataFrame, key: str) -> DataFrame:
    """Every row whose ``key``, unless it is NULL, stands in another row too, and few others.

    Only a hash of each key is shuffled. Tasks hold no keys before that, as most keys stand once.
    """
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
    hashes = df.select(hashed.alias("_hash")).where(F.col("_hash").isNotNull()).repartition("_hash")
    repeated = hashes.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash")
    return marked(df, hashed, repeated).where("_maybe").select(df.columns)


def rows_of_repeated_keys(df: DataFrame, key: Column) -> DataFrame:
    """The rows whose key, unless it is NULL, stands in another row too."""
    counted = df.select(key.alias("_key")).where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count("*").alias("_n"))
    return rows_of_keys(df, key, counted.select("_key", (F.col("_n") > 1).alias("_wanted")))


def rows_without_parent(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The rows whose ``column``, unless it is NULL, is no value of the only column of ``parent``."""
    keys = df.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    known = parent.toDF("_parent").distinct()
    found = keys.join(known, F.col("_key") == F.col("_parent"), "left")
    return rows_of_keys(df, F.col(column), found.select("_key", F.col("_parent").isNull().alias("_wanted")))
