"""Staging: clean and key raw line items.

Staging is a narrow transformation (filter + one projection), so it never
shuffles: every raw partition becomes a staging partition. Repeats stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.codes import map_category, map_payment_method
from tillroll.functions.dates import ntz, parse_day_month_year
from tillroll.functions.keys import transaction_key
from tillroll.functions.text import normalize_id
from tillroll.schemas import RAW_COLUMNS, REQUIRED_RAW_COLUMNS

STAGING_VIEW = "stg_ecommerce__transactions"


def required_present() -> Column:
    cond = None
    for c in REQUIRED_RAW_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def staging_columns(processed_at: Column | None) -> list[Column]:
    """The staging projection of raw columns (the row filter is separate)."""
    cols = [
        transaction_key(F.col("USER_ID"), F.col("PRODUCT_ID"), F.col("PURCHASE_DATE"), F.col("FINAL_PRICE_RS")).alias(
            "transaction_id"
        ),
        normalize_id("USER_ID").alias("user_id"),
        normalize_id("PRODUCT_ID").alias("product_id"),
        map_category("CATEGORY").alias("category"),
        parse_day_month_year("PURCHASE_DATE").alias("purchase_date"),
        map_payment_method("PAYMENT_METHOD").alias("payment_method"),
        F.col("PRICE_RS").alias("price"),
        F.col("DISCOUNT").alias("discount_percentage"),
        F.col("FINAL_PRICE_RS").alias("final_price"),
        F.col("LOADED_AT").cast("timestamp_ntz").alias("loaded_at"),
    ]
    if processed_at is not None:
        cols.append(processed_at.alias("dbt_processed_at"))
    return cols


def stage_transactions(raw: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    """Raw rows with every required field present, cleaned and keyed.

    ``run_ts`` stamps ``dbt_processed_at``; pass ``None`` to leave that column out.
    """
    processed = ntz(run_ts) if run_ts is not None else None
    return raw.where(required_present()).select(*staging_columns(processed))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops, with the names of their missing required fields."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_RAW_COLUMNS])
    return raw.where(~required_present()).select(*[F.col(c) for c in RAW_COLUMNS], missing.alias("missing"))


def publish_staging(staging: DataFrame) -> DataFrame:
    """Publish staging as the view ``stg_ecommerce__transactions``."""
    staging.createOrReplaceTempView(STAGING_VIEW)
    return staging
