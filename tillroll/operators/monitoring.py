"""Operational monitoring: freshness, volume and null drift, key health, metric anomalies.

Everything here reduces the large tables to per-day (or single-row) aggregates
first; windows then run over those small daily series, partitioned by metric
or column so no window ever sees raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import CATEGORIES
from tillroll.functions.dates import ntz
from tillroll.functions.money import PERCENT_TYPE, SUM_TYPE, cents

WATCHED_NULL_COLUMNS = ["purchase_date", "payment_method", "discount_percentage"]


def _grade(value: Column, warn: float | None, error: float) -> Column:
    graded = F.when(value > error, F.lit("error"))
    if warn is not None:
        graded = graded.when(value > warn, F.lit("warn"))
    return graded.otherwise(F.lit("pass"))


def freshness(
    staging: DataFrame,
    orders: DataFrame,
    now: dt.datetime,
    load_hours: tuple[float, float] = (2, 6),
    order_days: tuple[float, float] = (1, 2),
) -> DataFrame:
    """Age of the latest load (hours) and of the latest order date (days), graded."""
    now_ts = ntz(now)
    last_load = staging.agg(F.max("loaded_at").alias("last_seen"))
    # Zone-less difference, so a daylight-saving change cannot shift it.
    load_age = F.timestamp_diff("MICROSECOND", F.col("last_seen"), now_ts) / F.lit(3_600_000_000.0)
    loads = last_load.select(
        F.lit("staging_loaded_at").alias("check_name"),
        "last_seen",
        load_age.cast("double").alias("age"),
        F.when(F.col("last_seen").isNull(), F.lit("error"))
        .otherwise(_grade(load_age, load_hours[0], load_hours[1]))
        .alias("status"),
    )
    last_order = orders.agg(F.max("order_date").alias("d"))
    order_age = F.datediff(F.to_date(now_ts), F.col("d")).cast("double")
    order_rows = last_order.select(
        F.lit("orders_order_date").alias("check_name"),
        F.col("d").cast("timestamp_ntz").alias("last_seen"),
        order_age.alias("age"),
        F.when(F.col("d").isNull(), F.lit("error"))
        .otherwise(_grade(order_age, order_days[0], order_days[1]))
        .alias("status"),
    )
    return loads.unionByName(order_rows)


def daily_rows(staging: DataFrame) -> DataFrame:
    return staging.groupBy(F.to_date("loaded_at").alias("load_date")).agg(F.count(F.lit(1)).alias("rows"))


def volume_drift(staging: DataFrame, warn: float = 0.3, error: float = 0.5) -> DataFrame:
    """Each calendar day's staged rows against the mean of the 7 days before, graded."""
    per_day = daily_rows(staging)
    bounds = per_day.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("load_date"))
    days = calendar.join(per_day, "load_date", "left").select(
        "load_date", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
    # The calendar is one row per day of the load range: a small, bounded series.
    w = Window.orderBy("load_date").rowsBetween(-7, -1)
    trailing_n = F.count(F.lit(1)).over(w)
    trailing = F.when(trailing_n == 7, F.avg("rows").over(w))
    with_avg = days.withColumn("trailing_avg", trailing.cast("double"))
    change = F.when(
        F.col("trailing_avg").isNotNull() & (F.col("trailing_avg") != 0),
        (F.col("rows") - F.col("trailing_avg")) / F.col("trailing_avg"),
    )
    return with_avg.select(
        "load_date",
        "rows",
        "trailing_avg",
        change.alias("change"),
        F.when(change.isNull(), F.lit("pass")).otherwise(_grade(F.abs(change), warn, error)).alias("status"),
    )


def key_health(staging: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orphan and duplicate key rates, graded against their thresholds."""
    orphan = orders.agg(
        F.count_if(F.col("user_master_id").isNull()).alias("numerator"), F.count(F.lit(1)).alias("denominator")
    ).select(F.lit("orphan_user_rate").alias("metric"), "numerator", "denominator", F.lit(0.05).alias("warn"), F.lit(0.10).alias("error"))
    dup_users = users.agg(
        (F.count(F.lit(1)) - F.count_distinct("source_user_id")).alias("numerator"),
        F.count(F.lit(1)).alias("denominator"),
    ).select(F.lit("duplicate_user_rate").alias("metric"), "numerator", "denominator", F.lit(None).cast("double").alias("warn"), F.lit(0.0).alias("error"))
    dup_tx = staging.agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("numerator"),
        F.count(F.lit(1)).alias("denominator"),
    ).select(F.lit("duplicate_transaction_rate").alias("metric"), "numerator", "denominator", F.lit(None).cast("double").alias("warn"), F.lit(0.0).alias("error"))
    all_rows = orphan.unionByName(dup_users).unionByName(dup_tx)
    rate = F.when(F.col("denominator") > 0, F.col("numerator") / F.col("denominator"))
    status = (
        F.when(rate.isNull(), F.lit("pass"))
        .when(rate > F.col("error"), F.lit("error"))
        .when(F.col("warn").isNotNull() & (rate > F.col("warn")), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return all_rows.select(
        "metric",
        F.col("numerator").cast("long"),
        F.col("denominator").cast("long"),
        rate.cast("double").alias("rate"),
        status.alias("status"),
    )


def null_drift(staging: DataFrame, warn: float = 0.01, error: float = 0.05) -> DataFrame:
    """Daily null rate per watched column and its change from the previous load day."""
    per_day = staging.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in WATCHED_NULL_COLUMNS],
    )
    stacked = per_day.select(
        "load_date",
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in WATCHED_NULL_COLUMNS])
        ).alias("s"),
    ).select("load_date", "rows", "s.column_name", "s.nulls")
    rate = (F.col("nulls") / F.col("rows")).cast("double")
    w = Window.partitionBy("column_name").orderBy("load_date")
    with_rate = stacked.withColumn("null_rate", rate)
    change = F.col("null_rate") - F.lag("null_rate").over(w)
    out = with_rate.withColumn("change", change)
    return out.select(
        "load_date",
        "column_name",
        F.col("rows").cast("long"),
        "null_rate",
        "change",
        F.when(F.col("change").isNull(), F.lit("pass"))
        .otherwise(_grade(F.abs(F.col("change")), warn, error))
        .alias("status"),
    )


def null_counts_per_load_day(staging: DataFrame) -> DataFrame:
    """Rows and NULLs of watched master columns, for the tables built from each load day alone.

    All days are built in one pass. A day's line items are first counted per
    product and per user, which gives the users and products of that day; an
    order stands once for each category its product has on that day.
    """
    day = F.to_date("loaded_at").alias("load_date")

    def per_day(built: DataFrame, relation: str, nulls: dict[str, Column], rows: Column) -> DataFrame:
        counts = [F.struct(F.lit(c).alias("column_name"), F.coalesce(n, F.lit(0)).cast("long").alias("nulls")) for c, n in nulls.items()]
        grouped = built.groupBy("load_date").agg(rows.cast("long").alias("rows"), F.array(*counts).alias("counts"))
        return grouped.select("load_date", F.lit(relation).alias("relation"), "rows", F.inline("counts"))

    # max(...is not null) is false where every date of the group is missing, as the earliest one then is too.
    dated = F.max(F.col("purchase_date").isNotNull()).alias("dated")
    users = staging.groupBy(day, "user_id").agg(dated)
    # The categories of a product are bits of one number, those with a dated sale once more above them.
    bit = F.call_function("shiftleft", F.lit(1), (F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col("category")) - 1).cast("int"))
    sold = F.bit_or(bit + F.when(F.col("purchase_date").isNotNull(), bit * 2 ** len(CATEGORIES)).otherwise(0))
    missing = {
        "order_date": F.col("purchase_date").isNull(),
        "payment_method": F.col("payment_method").isNull(),
        "discount_percentage": F.expr(f"try_cast(discount_percentage AS {PERCENT_TYPE})").isNull(),
    }
    products = staging.groupBy(day, "product_id").agg(
        sold.alias("sold"), F.count("*").alias("items"), *[F.count_if(c).alias(name) for name, c in missing.items()]
    )
    rows = F.bit_count(F.col("sold").bitwiseAND(2 ** len(CATEGORIES) - 1))
    dated_rows = F.bit_count(F.shiftright("sold", len(CATEGORIES)))
    orders = {name: F.sum(rows * F.col(name)) for name in ("items", *missing)}
    return (
        per_day(users, "master_users", {"first_purchase_date": F.count_if(~F.col("dated"))}, F.count("*"))
        .unionByName(per_day(products, "master_products", {"first_sold_date": F.sum(rows - dated_rows)}, F.sum(rows)))
        .unionByName(per_day(products, "master_orders", {name: orders[name] for name in missing}, orders["items"]))
    )


def master_null_drift(staging: DataFrame, warn_percent: int = 1, error_percent: int = 5) -> DataFrame:
    """Null rates of the master tables per load day, their change from the day before, and its grade.

    Grades compare whole numbers, so a change of exactly the threshold passes it.
    """
    w = Window.partitionBy("relation", "column_name").orderBy("load_date")
    exact = "decimal(38,0)"
    before, before_rows = F.lag("nulls").over(w), F.lag("rows").over(w)
    counts = null_counts_per_load_day(staging).withColumns({"_nulls": before, "_rows": before_rows})
    rate = F.col("nulls") / F.col("rows")
    # a/b - c/d > p/100 without a division: 100 * |a*d - c*b| > p * b*d
    moved = F.abs(F.col("nulls").cast(exact) * F.col("_rows") - F.col("_nulls").cast(exact) * F.col("rows")) * 100
    scale = F.col("rows").cast(exact) * F.col("_rows")
    status = F.when(moved > scale * error_percent, "error").when(moved > scale * warn_percent, "warn").otherwise("pass")
    return counts.select(
        "load_date",
        "relation",
        "column_name",
        "rows",
        rate.alias("null_rate"),
        (rate - F.col("_nulls") / F.col("_rows")).alias("change"),
        status.alias("status"),
    )


METRIC_NAMES = ["row_count", "distinct_users", "revenue_usd", "null_rate_purchase_date", "null_rate_payment_method"]


def daily_metrics(staging: DataFrame) -> DataFrame:
    """Daily load metrics as (metric_date, metric_name, metric_value) rows."""
    per_day = staging.groupBy(F.to_date("loaded_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum(cents("final_price")).cast(SUM_TYPE).alias("revenue_usd"),
        F.avg(F.col("purchase_date").isNull().cast("double")).alias("null_rate_purchase_date"),
        F.avg(F.col("payment_method").isNull().cast("double")).alias("null_rate_payment_method"),
    )
    return per_day.select(
        "metric_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric_name"), F.col(m).cast("double").alias("metric_value"))
                    for m in METRIC_NAMES
                ]
            )
        ).alias("m"),
    ).select("metric_date", "m.metric_name", "m.metric_value")


def metric_anomalies(metrics: DataFrame, days: int = 7, min_points: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Metric values more than ``sigmas`` sample deviations from their trailing ``days``-day history."""
    w = (
        Window.partitionBy("metric_name")
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-days, -1)
    )
    stats = metrics.select(
        "metric_date",
        "metric_name",
        "metric_value",
        F.count("metric_value").over(w).alias("n"),
        F.avg("metric_value").over(w).alias("trailing_mean"),
        F.stddev_samp("metric_value").over(w).alias("trailing_std"),
    )
    diff = F.col("metric_value") - F.col("trailing_mean")
    return stats.where(
        (F.col("n") >= min_points) & (F.col("trailing_std") > 0) & (F.abs(diff) > sigmas * F.col("trailing_std"))
    ).select(
        "metric_date",
        "metric_name",
        "metric_value",
        "trailing_mean",
        "trailing_std",
        (diff / F.col("trailing_std")).alias("z_score"),
    )


class MetricAnomaly(RuntimeError):
    """Raised when a logged metric deviates beyond its threshold."""


def raise_on_anomalies(anomalies: DataFrame) -> None:
    sample = anomalies.limit(5).collect()
    if sample:
        raise MetricAnomaly("metric anomalies: " + "; ".join(f"{r.metric_name} on {r.metric_date}" for r in sample))


def append_metrics(spark: SparkSession, metrics: DataFrame, path: str) -> DataFrame:
    """Append daily metrics to the table at ``path``, replacing the days being rerun.

    The table is partitioned by metric_date and written with dynamic partition
    overwrite, so a rerun of a day replaces that day's partition only.
    """
    # The log is five rows per day at any data size; spread its day folders
    # over all cores instead of letting one coalesced task create them all.
    spread = metrics.repartition(spark.sparkContext.defaultParallelism, "metric_date")
    writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("metric_date").parquet(path)
    return spark.read.parquet(path).select("metric_date", "metric_name", "metric_value")


GUEST_ACCOUNT = "00000000"


def guest_account_share(staging: DataFrame, guest: str = GUEST_ACCOUNT) -> DataFrame:
    """Per load day: the shared guest account's share of staged rows and of USD revenue.

    The guest account is one buyer id carrying a large slice of all rows; this
    watches that hot key. One aggregation per day, no join.
    """
    is_guest = F.col("user_id") == F.lit(guest)
    value = cents("final_price")
    per_day = staging.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_guest).alias("guest_rows"),
        F.sum(value).cast(SUM_TYPE).alias("revenue_usd"),
        F.coalesce(F.sum(F.when(is_guest, value)), F.lit(0)).cast(SUM_TYPE).alias("guest_revenue_usd"),
    )
    return per_day.select(
        "load_date",
        F.col("rows").cast("long"),
        F.col("guest_rows").cast("long"),
        (F.col("guest_rows") / F.col("rows")).cast("double").alias("guest_row_share"),
        "revenue_usd",
        "guest_revenue_usd",
        F.when(F.col("revenue_usd") != 0, F.col("guest_revenue_usd") / F.col("revenue_usd"))
        .cast("double")
        .alias("guest_revenue_share"),
    )


def load_gaps(raw: DataFrame) -> DataFrame:
    """Each load with the time since the previous one and the daily loads it skipped.

    Loads run daily; a failed load shows as a gap of more than a day, after
    which one load carries several days of rows. The window runs over the
    distinct load times, a series bounded by the calendar.
    """
    loads = raw.groupBy(F.col("LOADED_AT").alias("loaded_at")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("loaded_at")
    previous = F.lag("loaded_at").over(w)
    hours = F.timestamp_diff("MINUTE", previous, F.col("loaded_at")) / F.lit(60.0)
    with_gap = loads.select("loaded_at", previous.alias("previous_loaded_at"), hours.alias("gap_hours"), "rows")
    missed = F.when(F.col("gap_hours").isNull(), F.lit(0)).otherwise(
        F.greatest(F.round(F.col("gap_hours") / 24).cast("long") - 1, F.lit(0))
    )
    return with_gap.select(
        "loaded_at",
        "previous_loaded_at",
        F.col("gap_hours").cast("double"),
        missed.cast("long").alias("missed_loads"),
        F.col("rows").cast("long"),
    )
