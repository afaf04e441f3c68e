"""Drill-down reports behind the checks: which rows, keys and texts are bad.

Each report is one filter or one grouping of a single relation, so it costs one
scan and at most one shuffle of already-filtered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.codes import DELETION_REASONS, PAYMENT_METHODS, map_category, map_payment_method
from tillroll.functions.dates import parse_day_month_year
from tillroll.operators.key_search import rows_of_repeated_keys
from tillroll.operators.staging import required_present
from tillroll.schemas import RAW_COLUMNS

STAGING_COMPARED = [
    "user_id",
    "product_id",
    "category",
    "purchase_date",
    "payment_method",
    "price",
    "discount_percentage",
    "final_price",
]


def raw_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, exact distinct values, blank and space-padded texts.

    Distinct values are grouped as short (column, value) rows, apart from the
    other counters, so that a task holds little for each value.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    types = {f.name: f.dataType for f in raw.schema.fields}
    text_cols = {c for c, kind in types.items() if isinstance(kind, T.StringType)}
    rows, values = [], []
    for i, c in enumerate(RAW_COLUMNS):
        col, is_text = F.col(c), c in text_cols
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        if is_text:
            aggs.append(F.count_if(F.trim(col) == "").alias(f"b{i}"))
            aggs.append(F.count_if(F.trim(col) != col).alias(f"p{i}"))
        rows.append(
            F.struct(
                F.lit(i).alias("column_no"),
                F.lit(c).alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                (F.col(f"b{i}") if is_text else F.lit(None)).cast("long").alias("blank_values"),
                (F.col(f"p{i}") if is_text else F.lit(None)).cast("long").alias("padded_values"),
            )
        )
        # Adding 0.0 makes the two zeros of a double one value.
        value = col + F.lit(0.0) if isinstance(types[c], T.DoubleType) else col
        values.append(F.struct(F.lit(i).alias("column_no"), value.cast("string").alias("value")))
    stats = raw.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    distinct = raw.select(F.inline(F.array(*values))).where(F.col("value").isNotNull()).distinct()
    counted = distinct.groupBy("column_no").agg(F.count("*").alias("found"))
    return stats.join(counted, "column_no", "left").select(
        "column_name", "rows", "nulls", F.coalesce("found", F.lit(0)).cast("long").alias("distinct_values"),
        "blank_values", "padded_values",
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (all nine columns, NULL equal to NULL) delivered more than once.

    Whole rows are grouped only where another row has the same hash.
    """
    return (
        rows_of_repeated_keys(raw, F.xxhash64(*RAW_COLUMNS))
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_transaction_keys(staging: DataFrame) -> DataFrame:
    """Transaction keys carried by more than one staging row, and whether the copies agree."""
    # A copy agrees when its compared columns equal those of the group's first
    # value; counting distinct structs (NULL equal to NULL) says the same thing.
    signature = F.struct(*[F.col(c) for c in STAGING_COMPARED])
    per_key = staging.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("loaded_at").alias("distinct_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(signature).alias("lo"),
        F.max(signature).alias("hi"),
    )
    return per_key.where(F.col("occurrences") > 1).select(
        "transaction_id",
        F.col("occurrences").cast("long"),
        F.col("distinct_loads").cast("long"),
        "first_loaded_at",
        "last_loaded_at",
        F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
    )


def unparsed_purchase_dates(raw: DataFrame) -> DataFrame:
    """Raw purchase-date texts that reach staging but do not parse as day-month-year."""
    staged = raw.where(required_present())
    bad = staged.where(parse_day_month_year("PURCHASE_DATE").isNull())
    return bad.groupBy(F.col("PURCHASE_DATE").alias("purchase_date_text")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("LOADED_AT").alias("first_loaded_at"),
    )


def unmapped_codes(raw: DataFrame) -> DataFrame:
    """Raw category and payment texts outside the mappings, with what staging made of them."""
    staged = raw.where(required_present())
    cat = map_category("CATEGORY")
    categories = (
        staged.where(cat == "OTHER")
        .groupBy(F.col("CATEGORY").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("category").alias("column_name"), "raw_value", F.lit("OTHER").alias("mapped_value"), "rows")
    )
    pm = map_payment_method("PAYMENT_METHOD")
    methods = (
        staged.where(F.col("PAYMENT_METHOD").isNotNull() & ~pm.isin(PAYMENT_METHODS))
        .groupBy(F.col("PAYMENT_METHOD").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("payment_method").alias("column_name"),
            "raw_value",
            map_payment_method("raw_value").alias("mapped_value"),
            "rows",
        )
    )
    return categories.unionByName(methods)


PRICE_RULES = [
    ("price_positive", "error", "price > 0"),
    ("discount_range", "warn", "discount_percentage between 0 and 100"),
    ("final_nonnegative", "error", "final_price >= 0"),
    ("final_not_above_price", "error", "final_price <= price"),
]


def price_rule_violations(staging: DataFrame) -> DataFrame:
    """One row per staging row and price/discount rule it breaks (NULL passes)."""
    broken = F.array(
        *[
            F.when(~F.expr(sql), F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity")))
            for name, sev, sql in PRICE_RULES
        ]
    )
    return (
        staging.select(
            "transaction_id", "price", "discount_percentage", "final_price", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("b")
        )
        .select("transaction_id", "b.rule", "b.severity", "price", "discount_percentage", "final_price")
    )


def product_category_conflicts(staging: DataFrame) -> DataFrame:
    """Products sold under more than one category, with their categories and volumes."""
    per_product = staging.groupBy("product_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    return per_product.where(F.size("categories") > 1).select(
        "product_id", "categories", F.col("rows").cast("long"), F.col("transactions").cast("long")
    )


def rate_key_duplicates(rates: DataFrame) -> DataFrame:
    """Currency pairs with more than one rate row on one effective date."""
    key = ["currency_from", "currency_to", "effective_date"]
    cond = F.col("currency_from").isNotNull() & F.col("currency_to").isNotNull() & F.col("effective_date").isNotNull()
    return (
        rates.where(cond)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("rate").alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("rows") > 1)
    )


def deletion_reason_violations(requests: DataFrame) -> DataFrame:
    """Erasure requests (once per request_id) whose reason is not an accepted one."""
    once = requests.dropDuplicates(["request_id"])
    return once.where(F.col("reason").isNotNull() & ~F.col("reason").isin(DELETION_REASONS)).select(
        "request_id", "user_id", "reason", F.col("requested_at").cast("timestamp_ntz").alias("requested_at")
    )


def lag_days() -> Column:
    return F.datediff(F.to_date("loaded_at"), F.col("purchase_date"))


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Staged line items loaded more than a day after their purchase date."""
    lag = lag_days()
    return staging.where(F.col("purchase_date").isNotNull() & (lag > 1)).select(
        "transaction_id", "user_id", "purchase_date", "loaded_at", lag.cast("int").alias("lag_days")
    )


def load_audit(raw: DataFrame) -> DataFrame:
    """Per raw load: rows received, rejected, staged, late, unparsed dates and repeats.

    Repeats need distinct rows per load, so rows are first counted per
    (load, full row) and the per-load totals come from that smaller table.
    """
    parsed = parse_day_month_year("PURCHASE_DATE")
    ok = required_present()
    lag = F.datediff(F.to_date("LOADED_AT"), parsed)
    per_row = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(F.col("LOADED_AT").alias("loaded_at")).agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.sum(F.when(~ok, F.col("n")).otherwise(0)).cast("long").alias("rejected_rows"),
        F.sum(F.when(ok, F.col("n")).otherwise(0)).cast("long").alias("staged_rows"),
        F.sum(F.when(ok & parsed.isNotNull() & (lag > 1), F.col("n")).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(ok & parsed.isNull(), F.col("n")).otherwise(0)).cast("long").alias("unparsed_dates"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )



def redelivered_rows(raw: DataFrame) -> DataFrame:
    """Line items identical in every field but LOADED_AT that more than one load delivered."""
    fields = [c for c in RAW_COLUMNS if c != "LOADED_AT"]
    per_row = raw.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("LOADED_AT").alias("loads"),
        F.min("LOADED_AT").alias("first_loaded_at"),
        F.max("LOADED_AT").alias("last_loaded_at"),
    )
    return per_row.where(F.col("loads") > 1).select(
        *fields,
        F.col("copies").cast("long"),
        F.col("loads").cast("long"),
        "first_loaded_at",
        "last_loaded_at",
    )
