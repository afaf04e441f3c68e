"""Declared column names and types of every relation the build produces.

The master tables are written only when their schema matches these exactly
(see :func:`tillroll.sources.sinks.enforce_schema`).
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def _type(text: str) -> T.DataType:
    text = text.strip()
    if text.startswith("decimal(") and text.endswith(")"):
        precision, scale = (int(x) for x in text[len("decimal(") : -1].split(","))
        return T.DecimalType(precision, scale)
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(_type(text[len("array<") : -1]))
    return _SIMPLE_TYPES[text]


def _schema(text: str) -> T.StructType:
    """Parse 'name type, ...' (flat columns only) without needing a session."""
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(text):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    for part in parts:
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(dtype), True))
    return T.StructType(fields)


RAW_DDL = (
    "USER_ID string, PRODUCT_ID string, PURCHASE_DATE string, CATEGORY string, PRICE_RS double, "
    "DISCOUNT bigint, FINAL_PRICE_RS double, PAYMENT_METHOD string, LOADED_AT timestamp_ntz"
)
RAW_COLUMNS = [
    "USER_ID", "PRODUCT_ID", "PURCHASE_DATE", "CATEGORY", "PRICE_RS",
    "DISCOUNT", "FINAL_PRICE_RS", "PAYMENT_METHOD", "LOADED_AT",
]
REQUIRED_RAW_COLUMNS = ["USER_ID", "PRODUCT_ID", "PURCHASE_DATE", "PRICE_RS", "FINAL_PRICE_RS"]

RATES_DDL = "currency_from string, currency_to string, rate double, effective_date date"

STAGING_DDL = (
    "transaction_id string, user_id string, product_id string, category string, purchase_date date, "
    "payment_method string, price double, discount_percentage bigint, final_price double, "
    "loaded_at timestamp_ntz, dbt_processed_at timestamp_ntz"
)

USERS_DDL = (
    "user_master_id string, source_user_id string, first_purchase_date date, last_purchase_date date, "
    "total_orders bigint, lifetime_value double, customer_segment string, source_system string, "
    "last_loaded_at timestamp_ntz, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz, "
    "is_current boolean, is_deleted boolean, deleted_at timestamp_ntz, deleted_reason string"
)

PRODUCTS_DDL = (
    "product_master_id string, source_product_id string, category string, times_sold bigint, "
    "unique_customers bigint, avg_price decimal(18,2), avg_discount_pct decimal(38,0), "
    "first_sold_date date, last_sold_date date, source_system string, dbt_valid_from timestamp_ntz, "
    "dbt_valid_to timestamp_ntz, is_current boolean"
)

ORDERS_DDL = (
    "order_master_id string, source_transaction_id string, user_master_id string, "
    "product_master_id string, order_date date, payment_method string, product_category string, "
    "original_price decimal(18,2), original_final_price decimal(18,2), discount_percentage decimal(5,2), "
    "price_gbp decimal(18,2), final_price_gbp decimal(18,2), discount_amount_gbp decimal(18,2), "
    "reporting_currency string, order_status string, source_system string, "
    "source_loaded_at timestamp_ntz, dbt_processed_at timestamp_ntz, dbt_updated_at timestamp_ntz"
)

CHECK_REPORT_DDL = (
    "relation string, test string, column_name string, rule string, severity string, "
    "failures bigint, status string"
)

RAW_SCHEMA = _schema(RAW_DDL)
RATES_SCHEMA = _schema(RATES_DDL)
STAGING_SCHEMA = _schema(STAGING_DDL)
USERS_SCHEMA = _schema(USERS_DDL)
PRODUCTS_SCHEMA = _schema(PRODUCTS_DDL)
ORDERS_SCHEMA = _schema(ORDERS_DDL)

DICTIONARY_DDL = (
    "relation string, position int, column_name string, data_type string, comment string, owner string, "
    "grain string, contains_pii boolean, version int"
)


def _about(grain: str, contains_pii: bool) -> dict[str, str]:
    """Table metadata recorded with each master table ('owner' itself is reserved by Spark)."""
    return {
        "tillroll.owner": "data_engineering",
        "tillroll.grain": grain,
        "tillroll.contains_pii": str(contains_pii).lower(),
        "tillroll.version": "1",
    }


TABLE_METADATA = {
    "master_users": _about("one row per user", contains_pii=True),
    "master_products": _about("one row per product", contains_pii=False),
    "master_orders": _about("one row per transaction", contains_pii=False),
}

_HISTORY_COMMENTS = {
    "source_system": "System that delivered the data",
    "dbt_valid_from": "Start of this version of the row",
    "dbt_valid_to": "End of this version of the row; empty while it is current",
    "is_current": "Whether this is the latest version of the row",
}

COLUMN_COMMENTS = {
    "master_users": _HISTORY_COMMENTS
    | {
        "user_master_id": "Key of the user, the MD5 of source_user_id",
        "source_user_id": "Buyer id as delivered, in upper case and without outer spaces",
        "first_purchase_date": "Day of the user's first purchase",
        "last_purchase_date": "Day of the user's latest purchase",
        "total_orders": "Number of different transactions",
        "lifetime_value": "Final prices of all the user's line items, in USD",
        "customer_segment": "Segment by number of orders: NEW, REPEAT, LOYAL or VIP",
        "last_loaded_at": "Latest load with a purchase of this user",
        "is_deleted": "Whether the user asked to be erased",
        "deleted_at": "Time of the user's first erasure request",
        "deleted_reason": "Reason given in that request",
    },
    "master_products": _HISTORY_COMMENTS
    | {
        "product_master_id": "Key of the product, the MD5 of source_product_id",
        "source_product_id": "Product id as delivered, in upper case and without outer spaces",
        "category": "Product category",
        "times_sold": "Number of different transactions",
        "unique_customers": "Number of different buyers",
        "avg_price": "Mean list price in USD",
        "avg_discount_pct": "Mean discount in percent, as a whole number",
        "first_sold_date": "Day of the first sale",
        "last_sold_date": "Day of the latest sale",
    },
    "master_orders": {
        "order_master_id": "Key of the order row, the MD5 of source_transaction_id",
        "source_transaction_id": "Key of the line item, the MD5 of its raw key fields",
        "user_master_id": "Key of the buyer in master_users",
        "product_master_id": "Key of the product in master_products",
        "order_date": "Day of the purchase; empty if the delivered text is no date",
        "payment_method": "How the buyer paid",
        "product_category": "Category of the product row that this order row belongs to",
        "original_price": "List price in USD",
        "original_final_price": "Price after discount in USD",
        "discount_percentage": "Discount in percent",
        "price_gbp": "List price in GBP at the latest rate",
        "final_price_gbp": "Price after discount in GBP at the latest rate",
        "discount_amount_gbp": "Difference between list price and final price in GBP",
        "reporting_currency": "Currency of the converted amounts",
        "order_status": "Latest known status of the order",
        "source_system": "System that delivered the data",
        "source_loaded_at": "Load that delivered the line item",
        "dbt_processed_at": "When the row was built",
        "dbt_updated_at": "When the row last changed",
    },
}
