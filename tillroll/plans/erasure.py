"""Erase deleted users' ids from the input tables, so that a rebuild can't bring them back.

Masked master tables are built anew from the inputs sooner or later. This job
writes copies of all inputs that name users, in which each deleted user's id is
replaced as :mod:`tillroll.operators.privacy` does in the master tables. An
update names its line item by the user's id among others; since both sides get
the same new id, they still find each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_id
from tillroll.operators.privacy import erased_id, first_requests
from tillroll.sources.landing import replace_field, with_field

#: The column with the user's id in each input table, and what its rows are called in the report.
SOURCES = {
    "raw_transactions": ("USER_ID", "raw_rows"),
    "landing_files": ("value", "landing_lines"),
    "order_status_updates": ("src_user_id", "status_updates"),
    "deletion_requests": ("user_id", "requests"),
}


class IdsLeft(ValueError):
    """Raised when a written copy still holds the id of a deleted user."""


def _with_user(name: str, rows: DataFrame) -> DataFrame:
    """Rows whose user's id is in the column that ``SOURCES`` names; export lines get it from their field."""
    return with_field(rows, "USER_ID") if name == "landing_files" else rows


def without_ids(name: str, rows: DataFrame, masks: DataFrame) -> DataFrame:
    """The rows of input table ``name`` with the ids in ``masks`` replaced; all else stays."""
    user = SOURCES[name][0]
    joined = _with_user(name, rows).join(masks, normalize_id(user) == F.col("_id"), "left")
    new: dict[str, Column] = {user: F.coalesce("erased_id", user)}
    if name == "landing_files":
        replaced = replace_field(F.col("line"), F.col("position"), F.col("erased_id"))
        new = {"line": F.when(F.col("erased_id").isNotNull(), replaced).otherwise(F.col("line"))}
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns])


def erase_from_sources(spark: SparkSession, sources: dict[str, DataFrame], root: str, run_ts: dt.datetime) -> DataFrame:
    """Write the four input tables under ``root`` without the ids of users deleted by ``run_ts``.

    Returns one row per deleted user with the number of rows that name them in
    each copy. Raises :class:`IdsLeft` if a copy still holds a deleted id.
    Erasing the copies again changes nothing.
    """
    requested = first_requests(sources["deletion_requests"], run_ts).where(F.col("source_user_id").isNotNull())
    report = masks = requested.select(F.col("source_user_id").alias("_id"), erased_id(F.col("request_id")).alias("erased_id"))
    for name, (user, count) in SOURCES.items():
        path = f"{root}/{name}"
        without_ids(name, sources[name], masks).write.parquet(path)
        copy = _with_user(name, spark.read.schema(sources[name].schema).parquet(path))
        # An id that was erased before stands for itself.
        gone = masks.where(F.col("_id") != F.col("erased_id")).select("_id")
        named = copy.groupBy(F.col(user).alias("erased_id")).agg(F.count("*").alias(count))
        if not named.join(gone, normalize_id("erased_id") == F.col("_id"), "left_semi").isEmpty():
            raise IdsLeft(f"{path} still holds ids of deleted users")
        report = report.join(named, "erased_id", "left")
    return report.select("erased_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for _, c in SOURCES.values()])
