"""Jobs that write part of a table: date partitions, backfills, watermark runs, logs.

Each job is safe to repeat: a rerun replaces exactly what the first run wrote
(a date partition, a watermark batch folder, a metric day) and never appends a
second copy.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import path_exists
from tillroll.functions.dates import ntz
from tillroll.functions.keys import packed, unpacked
from tillroll.operators.staging import stage_transactions
from tillroll.sources.sinks import COMPRESSION

PARTITION_COLUMN = "order_date"
ORDER_KEYS = ["order_master_id", "source_transaction_id", "user_master_id", "product_master_id"]


def write_by_date(orders: DataFrame, path: str, replace_all: bool = True) -> None:
    """Write the order fact with one folder per order_date (NULL dates share the default one).

    Rows are rebalanced on order_date first, so each task writes few date
    folders and a big date is split across tasks by adaptive execution instead
    of landing in one. Keys go through that shuffle as bytes, half as long.
    """
    keys = [f.name for f in orders.schema if f.name in ORDER_KEYS and f.dataType.typeName() == "string"]
    moved = orders.withColumns({k: packed(k) for k in keys}).hint("rebalance", PARTITION_COLUMN)
    balanced = moved.withColumns({k: unpacked(k) for k in keys})
    replaced = "static" if replace_all else "dynamic"
    balanced.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy(PARTITION_COLUMN).parquet(path, compression=COMPRESSION)


def read_by_date(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    """Read a date-partitioned fact back with the declared schema (order_date from folders)."""
    return spark.read.schema(schema_of.schema).parquet(path).select(*schema_of.columns)


def partition_by_date(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    write_by_date(orders, path)
    return read_by_date(spark, path, orders)


def backfill_orders(
    spark: SparkSession, rebuilt_orders: DataFrame, path: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Replace the order_date partitions from ``start`` to ``end`` of the table at ``path``.

    ``rebuilt_orders`` is the fact as a full rebuild would give it; only its
    rows in the range are written, with dynamic partition overwrite, so other
    dates (and NULL dates) keep what the table holds. Dates of the range that
    have no rows any more are overwritten with none. Returns the range.
    """
    wanted = F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end))
    in_range = rebuilt_orders.where(wanted)
    write_by_date(in_range, path, replace_all=False)
    stored = read_by_date(spark, path, rebuilt_orders).where(wanted)
    emptied = stored.select(PARTITION_COLUMN).distinct().join(in_range.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_anti")
    for row in emptied.collect():  # at most the days of the range
        nothing = rebuilt_orders.drop(PARTITION_COLUMN).limit(0)
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={row[0]}")
    return read_by_date(spark, path, rebuilt_orders).where(wanted)


# --- watermark-driven staging ---------------------------------------------------


@dataclass
class IncrementalRun:
    rows: DataFrame
    watermark: dt.datetime | None


def _read_watermark(spark: SparkSession, target: str) -> dt.datetime | None:
    path = f"{target.rstrip('/')}/_watermark"
    if not path_exists(spark, path):
        return None
    newest = spark.read.schema("watermark string").json(path).agg(F.max("watermark")).first()[0]
    return dt.datetime.fromisoformat(newest) if newest else None


def stage_since(raw: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Staging rows (without the processing time) of raw rows loaded after ``watermark``.

    The LOADED_AT filter reaches the Parquet scan, so old loads are skipped
    from file statistics rather than read.
    """
    if watermark is not None:
        raw = raw.where(F.col("LOADED_AT") > ntz(watermark))
    return stage_transactions(raw, None)


def incremental_staging(spark: SparkSession, raw: DataFrame, target: str) -> IncrementalRun:
    """Append the raw rows loaded since the stored watermark to the staging table at ``target``.

    The batch is written to a folder named after its new watermark and the
    watermark is added to the earlier ones after it; a run that stopped in between rewrites the
    same folder on restart, so no row is added twice.
    """
    watermark = _read_watermark(spark, target)
    batch = stage_since(raw, watermark)
    loaded = raw if watermark is None else raw.where(F.col("LOADED_AT") > ntz(watermark))
    new_mark = loaded.agg(F.max("LOADED_AT")).first()[0]
    if new_mark is None:
        return IncrementalRun(batch.limit(0), watermark)
    folder = f"{target.rstrip('/')}/batch={new_mark:%Y%m%dT%H%M%S%f}"
    batch.write.mode("overwrite").parquet(folder)
    spark.createDataFrame([{"watermark": new_mark.isoformat()}]).coalesce(1).write.mode("append").json(
        f"{target.rstrip('/')}/_watermark"
    )
    return IncrementalRun(spark.read.parquet(folder), new_mark)


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """Every batch appended so far (the batch folder name is not a column)."""
    return spark.read.option("basePath", target).parquet(f"{target.rstrip('/')}/batch=*").drop("batch")
