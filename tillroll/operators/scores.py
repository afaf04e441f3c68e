"""RFM scores: each user's place among all users by recency, frequency and monetary value.

A score has only five levels, so no user's exact place is needed, only the
values at which the levels end. They are found by counting the users in ranges
of values and then looking closer at the few ranges that hold such an end. No
task ever sorts all users, and ties share a level by themselves.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import SUM_TYPE, cents

LEVELS = 5
RANGES = 200


def user_measures(staging: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user: days since the last purchase up to ``as_of``, distinct purchases, and their exact value."""
    bought = staging.where(F.col("purchase_date") <= F.lit(as_of))
    return bought.groupBy("user_id").agg(
        F.date_diff(F.lit(as_of), F.max("purchase_date")).alias("recency_days"),
        F.count_distinct("transaction_id").alias("frequency"),
        F.sum(cents("final_price")).cast(SUM_TYPE).alias("monetary"),
    )


def level_ends(rows: DataFrame, measures: dict[str, Column], levels: int = LEVELS) -> dict[str, list[Decimal]]:
    """Per measure, the greatest value of every level but the last, where a level is an equal share of the rows.

    The ``k``-th value is exact: the ceil(k * n / levels)-th smallest of n.
    """
    values = rows.select(*[m.cast("decimal(38,2)").alias(name) for name, m in measures.items()])
    shares = [i / RANGES for i in range(1, RANGES)]
    # Any bounds give right results; these make the ranges about equally large.
    bounds = values.agg(*[F.percentile_approx(name, shares).alias(name) for name in measures]).first()
    if bounds[0] is None:
        return {name: [] for name in measures}

    def placed(name: str) -> Column:
        value = F.col(name)
        below = F.size(F.filter(F.lit(bounds[name]), lambda bound: bound < value))
        return F.struct(F.lit(name).alias("measure"), value.alias("value"), below.alias("range"))

    listed = values.select(F.inline(F.array(*[placed(name) for name in measures])))
    counts = {(r["measure"], r["range"]): r["count"] for r in listed.groupBy("measure", "range").count().collect()}
    wanted = []  # measure, range, and the place within the range of the value sought
    for name in measures:
        ranges = sorted(r for m, r in counts if m == name)
        n = sum(counts[name, r] for r in ranges)
        for level in range(1, levels):
            place = -(-level * n // levels)
            for r in ranges:
                if place <= counts[name, r]:
                    wanted.append((name, r, place))
                    break
                place -= counts[name, r]
    places = rows.sparkSession.createDataFrame(wanted, "measure string, range int, place bigint")
    near = listed.join(F.broadcast(places.select("measure", "range").distinct()), ["measure", "range"])
    by_value = near.groupBy("measure", "range", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    ends = by_value.withColumn("upto", upto).join(F.broadcast(places), ["measure", "range"])
    found = ends.where((F.col("place") <= F.col("upto")) & (F.col("place") > F.col("upto") - F.col("n"))).collect()
    return {name: sorted(r["value"] for r in found if r["measure"] == name) for name in measures}


def rfm_scores(users: DataFrame) -> DataFrame:
    """Add the three scores and their digits to the users' measures; 5 is best.

    A score is 1 plus the whole part of five times the share of users who do
    strictly worse, which is the number of levels that end below the user's value.
    """
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    ends = level_ends(users, measures)
    scores = {
        name: sum(((value > F.lit(end)).cast("int") for end in ends[name]), F.lit(1)) for name, value in measures.items()
    }
    scored = users.withColumns(scores)
    return scored.withColumn("rfm", F.concat(*[F.col(name).cast("string") for name in measures]))
