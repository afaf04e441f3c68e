"""Erasure requests: flag deleted users and hide their orders downstream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import ntz
from tillroll.functions.keys import md5_key, packed, unpacked
from tillroll.functions.text import normalize_id


def first_requests(requests: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per requested user id (cleaned), the earliest request up to ``run_ts``.

    Ties on the request time go to the smallest request_id; repeated
    deliveries of a request count once.
    """
    once = requests.dropDuplicates(["request_id"]).where(F.col("requested_at") <= ntz(run_ts))
    first = F.min(
        F.struct(F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), F.col("request_id"), F.col("reason"))
    )
    return (
        once.groupBy(normalize_id("user_id").alias("source_user_id"))
        .agg(first.alias("r"))
        .select(
            "source_user_id",
            F.col("r.requested_at").alias("deleted_at"),
            F.col("r.reason").alias("deleted_reason"),
            F.col("r.request_id").alias("request_id"),
        )
    )


def flag_deleted_users(users: DataFrame, requests: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The user dimension with is_deleted, deleted_at and deleted_reason from erasure requests.

    Requests are few next to users; the join keeps every user row and adds no
    row for requests that name nobody.
    """
    flags = first_requests(requests, run_ts)
    joined = users.drop("is_deleted", "deleted_at", "deleted_reason").join(flags, "source_user_id", "left")
    out = joined.withColumn("is_deleted", F.col("deleted_at").isNotNull())
    return out.select(*users.columns)


def orders_without_deleted_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose user is not flagged deleted (rows without a user key stay).

    Deleted users are few, so their keys are broadcast and the fact is not shuffled.
    """
    deleted = users.where(F.col("is_deleted")).select("user_master_id")
    return orders.join(F.broadcast(deleted), "user_master_id", "left_anti")


def erased_id(request_id: Column) -> Column:
    """What stands in place of a deleted user's id: it names the request, not the person."""
    return F.concat(F.lit("ERASED-"), request_id.cast("string"))


def mask_users(users: DataFrame, requests: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The user dimension, flagged, with the ids and keys of deleted users replaced.

    The new key is the MD5 of the new id, as for any user, so the same request
    always gives the same key and other tables can be masked on their own.
    """
    flagged = flag_deleted_users(users, requests, run_ts)
    masks = first_requests(requests, run_ts).select("source_user_id", erased_id(F.col("request_id")).alias("_id"))
    joined = flagged.join(masks, "source_user_id", "left")
    new = {
        "source_user_id": F.coalesce("_id", "source_user_id"),
        "user_master_id": F.coalesce(md5_key("_id"), "user_master_id"),
    }
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in users.columns])


def mask_orders(orders: DataFrame, requests: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The order fact with the keys of deleted users replaced like in :func:`mask_users`.

    The keys are derived from the requests alone: the fact meets only that
    small table, never the user dimension.
    """
    masks = first_requests(requests, run_ts).select(
        md5_key("source_user_id").alias("user_master_id"), md5_key(erased_id(F.col("request_id"))).alias("_key")
    )
    joined = orders.join(F.broadcast(masks), "user_master_id", "left")
    new = {"user_master_id": F.coalesce("_key", "user_master_id")}
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in orders.columns])


def masked_user_report(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Each masked user with the number of order rows that lead to them."""
    per_user = orders.groupBy(packed("user_master_id").alias("_key")).agg(F.count("*").alias("order_rows"))
    keyed = users.withColumn("_key", packed("user_master_id")).drop("user_master_id")
    return keyed.join(per_user, "_key", "left").select(
        unpacked("_key").alias("user_master_id"), "source_user_id", "total_orders", "lifetime_value", "is_deleted", "deleted_at", "deleted_reason",
        F.coalesce("order_rows", F.lit(0)).cast("long").alias("order_rows"),
    )


def erasure_reason_check(users: DataFrame, today: dt.date | None = None) -> DataFrame:
    """The warn-level check on deleted users' reasons, as one graded report row."""
    from tillroll.operators.quality import CATALOGUE, check_counts, grade

    checks = [c for c in CATALOGUE if c.relation == "master_users" and c.column == "deleted_reason"]
    return grade(check_counts({"master_users": users}, today or dt.date.today(), checks))
