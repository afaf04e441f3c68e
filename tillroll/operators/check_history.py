"""The history of data-quality checks: a log that takes each build run once, and its trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import ntz
from tillroll.runtime import path_exists

CHECK = ["relation", "test", "column_name", "rule"]


def run_id(run_ts: dt.datetime) -> int:
    """The id of a run known only by its time: microseconds since 1970."""
    return (run_ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def log_run(spark: SparkSession, report: DataFrame, run_id: int, run_ts: dt.datetime, path: str) -> DataFrame:
    """Append a build's check report to the history at ``path``, unless that run is in it; returns the history.

    A run's results go into one file, which appears whole or not at all, so a
    run that was stopped while logging is simply logged again.
    """
    rows = report.select(F.lit(run_id).cast("long").alias("run_id"), ntz(run_ts).alias("run_ts"), "*")
    if not path_exists(spark, path) or spark.read.schema(rows.schema).parquet(path).where(F.col("run_id") == run_id).isEmpty():
        rows.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def check_trend(results: DataFrame) -> DataFrame:
    """Each finished result beside the one before, and since when its check has been failing.

    Results without a count of failures did not finish and are passed over.
    The windows hold one check's results, one row for each build run.
    """
    finished = results.where(F.col("failures").isNotNull()).dropDuplicates(["run_id", *CHECK])
    order = Window.partitionBy(*CHECK).orderBy("run_ts", "run_id")
    previous = F.lag("failures").over(order)
    compared = finished.withColumn("previous_failures", previous).withColumn(
        "started_failing", (F.col("failures") > 0) & (F.coalesce("previous_failures", F.lit(0)) <= 0)
    )
    started = F.last(F.when(F.col("started_failing"), F.col("run_ts")), ignorenulls=True).over(order)
    return compared.select(
        "run_id",
        F.col("run_ts").cast("timestamp_ntz").alias("run_ts"),
        *CHECK,
        "severity",
        "failures",
        "previous_failures",
        "started_failing",
        F.when(F.col("failures") > 0, started).cast("timestamp_ntz").alias("failing_since"),
    )
