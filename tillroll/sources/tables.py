"""Reading the input tables of one data set folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RATES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transactions")


def read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exchange-rate table with its declared column types."""
    df = read_table(spark, tables_dir, "exchange_rates")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RATES_SCHEMA.fields])


def load_rate_seed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a hand-kept rate CSV (header row) with the declared types, no inference."""
    return spark.read.schema(RATES_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(csv_path)
