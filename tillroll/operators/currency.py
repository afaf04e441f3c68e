"""Currency conversion: latest rates, validity intervals and as-of lookup.

The rate table is small and hand-kept. Conversions never join the large side to
it: the latest rate is a one-value scalar subquery, and line items find their
as-of rate in the pair's list of rates, which is one value too. Reports first
sum up by date and then resolve the rates once per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.codes import BASE_CURRENCY, REPORTING_CURRENCY
from tillroll.functions.money import CENTS_TYPE, convert

RATE_KEY = ["currency_from", "currency_to"]


def usable_rates(rates: DataFrame) -> DataFrame:
    """Rate rows with every code, the rate and the date present (codes compared exactly)."""
    return rates.where(
        F.col("currency_from").isNotNull()
        & F.col("currency_to").isNotNull()
        & F.col("rate").isNotNull()
        & F.col("effective_date").isNotNull()
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """Per currency pair, the rate of the latest effective date (greatest rate on ties)."""
    best = F.max(F.struct("effective_date", "rate")).alias("best")
    return (
        usable_rates(rates)
        .groupBy(*RATE_KEY)
        .agg(best)
        .select(*RATE_KEY, F.col("best.rate").alias("rate"), F.col("best.effective_date").alias("effective_date"))
    )


def latest_rate(rates: DataFrame, currency_from: str = BASE_CURRENCY, currency_to: str = REPORTING_CURRENCY) -> Column:
    """The latest rate of one pair as a scalar subquery column; NULL when the pair is absent."""
    one = latest_rates(
        rates.where((F.col("currency_from") == currency_from) & (F.col("currency_to") == currency_to))
    )
    return one.select("rate").scalar()


def rate_intervals(rates: DataFrame) -> DataFrame:
    """Half-open validity intervals [valid_from, valid_to) per pair; the latest is open."""
    per_day = usable_rates(rates).groupBy(*RATE_KEY, "effective_date").agg(F.max("rate").alias("rate"))
    w = Window.partitionBy(*RATE_KEY).orderBy("effective_date")
    return per_day.select(
        *RATE_KEY,
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(w).alias("valid_to"),
        "rate",
    )


def conversion_probe(spark: SparkSession, rates: DataFrame) -> DataFrame:
    """One row: 100 USD converted at the latest USD→GBP rate."""
    rate = latest_rate(rates)
    amount = F.lit(100).cast(CENTS_TYPE)
    return spark.range(1).select(
        F.lit(BASE_CURRENCY).alias("from_currency"),
        F.lit(REPORTING_CURRENCY).alias("to_currency"),
        amount.alias("amount_usd"),
        convert(amount, rate).alias("amount_gbp"),
        rate.alias("rate_used"),
    )


def rates_by_date(dates: DataFrame, rates: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """As-of rates for a small table of distinct dates.

    ``dates`` has a ``purchase_date`` column. The result has one row per date
    and USD pair (restricted to ``currencies`` when given) whose interval covers
    it: (purchase_date, currency, rate, rate_date). Dates before a pair's first
    rate get no row for that pair.
    """
    iv = rate_intervals(rates).where(F.col("currency_from") == BASE_CURRENCY)
    if currencies is not None:
        iv = iv.where(F.col("currency_to").isin(currencies))
    cond = (F.col("purchase_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("purchase_date") < F.col("valid_to"))
    )
    return dates.join(iv, cond).select(
        "purchase_date",
        F.col("currency_to").alias("currency"),
        "rate",
        F.col("valid_from").alias("rate_date"),
    )


def with_rate_in_force(rows: DataFrame, rates: DataFrame, day: str, currency: str = REPORTING_CURRENCY) -> DataFrame:
    """Add ``in_force``, the USD rate to ``currency`` on each row's ``day`` as (valid_from, rate); NULL before the first."""
    of_pair = rates.where((F.col("currency_from") == BASE_CURRENCY) & (F.col("currency_to") == currency))
    changes = rate_intervals(of_pair).agg(F.sort_array(F.collect_list(F.struct("valid_from", "rate")))).scalar()
    begun = F.filter("_changes", lambda change: change["valid_from"] <= F.col(day))
    return rows.withColumn("_changes", changes).withColumn("in_force", F.try_element_at(begun, F.lit(-1))).drop("_changes")


def asof_conversion(staging: DataFrame, rates: DataFrame, currency: str = REPORTING_CURRENCY) -> DataFrame:
    """Each staging row's final price converted at the rate in force on its purchase date."""
    usd, rate = F.col("final_price").cast(CENTS_TYPE), F.col("in_force.rate")
    return with_rate_in_force(staging, rates, "purchase_date", currency).select(
        "transaction_id",
        "purchase_date",
        F.lit(currency).alias("currency"),
        rate.alias("rate"),
        F.col("in_force.valid_from").alias("rate_date"),
        usd.alias("final_price_usd"),
        convert(usd, rate).alias("final_price_converted"),
    )


def usd_currencies(rates: DataFrame) -> DataFrame:
    """Distinct non-NULL target currencies of rate rows from USD."""
    return (
        rates.where((F.col("currency_from") == BASE_CURRENCY) & F.col("currency_to").isNotNull())
        .select(F.col("currency_to").alias("currency"))
        .distinct()
    )


def _daily_amounts(staging: DataFrame) -> DataFrame:
    """Rows pre-aggregated to (purchase_date, cents amount) with their count.

    Conversion rounds per row, but rows with one date and one amount convert to
    the same value, so converting each distinct pair once and multiplying by
    its count is exact and shrinks the data before any join.
    """
    return (
        staging.where(F.col("purchase_date").isNotNull())
        .select("purchase_date", F.col("final_price").cast(CENTS_TYPE).alias("usd"))
        .groupBy("purchase_date", "usd")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def multi_currency_revenue(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly revenue in every USD target currency at the as-of rate of each purchase date."""
    amounts = _daily_amounts(staging)
    months = amounts.groupBy(F.trunc("purchase_date", "month").alias("order_month")).agg(
        F.sum("n").alias("line_items")
    )
    currencies = usd_currencies(rates)
    dates = amounts.select("purchase_date").distinct()
    lookup = rates_by_date(dates, rates)
    converted = (
        amounts.join(lookup, "purchase_date")
        .groupBy(F.trunc("purchase_date", "month").alias("order_month"), "currency")
        .agg(
            F.sum("n").alias("converted_items"),
            F.sum(convert(F.col("usd"), F.col("rate")) * F.col("n")).cast("decimal(28,2)").alias("revenue"),
        )
    )
    # Every month with rows gets every currency. The currency list comes from the
    # fixed-size rate table as one array value, so no join is needed to spread it.
    currency_list = currencies.agg(F.sort_array(F.collect_set("currency"))).scalar()
    grid = months.select("order_month", "line_items", F.explode(currency_list).alias("currency"))
    return grid.join(converted, ["order_month", "currency"], "left").select(
        "order_month",
        "currency",
        F.col("line_items").cast("long").alias("line_items"),
        F.coalesce(F.col("converted_items"), F.lit(0)).cast("long").alias("converted_items"),
        "revenue",
    )


def fx_restatement(staging: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly GBP revenue at the latest rate beside GBP revenue at as-of rates."""
    amounts = _daily_amounts(staging)
    latest = latest_rate(rates)
    dates = amounts.select("purchase_date").distinct()
    lookup = rates_by_date(dates, rates, [REPORTING_CURRENCY]).drop("currency")
    joined = amounts.join(lookup, "purchase_date", "left")
    latest_value = convert(F.col("usd"), latest) * F.col("n")
    asof_value = F.when(F.col("rate").isNotNull(), convert(F.col("usd"), F.col("rate")) * F.col("n"))
    monthly = joined.groupBy(F.trunc("purchase_date", "month").alias("order_month")).agg(
        F.sum("n").cast("long").alias("line_items"),
        F.sum(latest_value).cast("decimal(28,2)").alias("latest_gbp"),
        F.sum(asof_value).cast("decimal(28,2)").alias("asof_gbp"),
        F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).cast("long").alias("unconverted"),
    )
    return monthly.select(
        "order_month",
        "line_items",
        "latest_gbp",
        "asof_gbp",
        "unconverted",
        (F.col("latest_gbp") - F.col("asof_gbp")).cast("decimal(28,2)").alias("difference"),
    )
