"""Code mappings and thresholds that define the cleaned values.

The mappings are exact and case-sensitive: 'toys' is not 'Toys'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw category text -> staged category; anything else, NULL included, is OTHER.
CATEGORY_MAP = {
    "Beauty": "BEAUTY",
    "Books": "BOOKS",
    "Clothing": "CLOTHING",
    "Electronics": "ELECTRONICS",
    "Home & Kitchen": "HOME_AND_KITCHEN",
    "Sports": "SPORTS",
    "Toys": "TOYS",
}
OTHER_CATEGORY = "OTHER"
CATEGORIES = list(CATEGORY_MAP.values()) + [OTHER_CATEGORY]

# Raw payment method text -> staged method; other text is upper-cased and trimmed.
PAYMENT_METHOD_MAP = {
    "Cash on Delivery": "CASH_ON_DELIVERY",
    "Credit Card": "CREDIT_CARD",
    "Debit Card": "DEBIT_CARD",
    "Net Banking": "NET_BANKING",
    "UPI": "UPI",
}
PAYMENT_METHODS = list(PAYMENT_METHOD_MAP.values())

# Customer segment by lifetime order count, highest threshold first.
SEGMENT_THRESHOLDS = [(10, "VIP"), (5, "LOYAL"), (2, "REPEAT")]
DEFAULT_SEGMENT = "NEW"
SEGMENTS = ["NEW", "REPEAT", "LOYAL", "VIP"]

ORDER_STATUSES = ["COMPLETED", "PENDING", "CANCELLED", "REFUNDED"]
DELETION_REASONS = [
    "USER_REQUEST",
    "ACCOUNT_CLOSURE",
    "REGULATORY_REQUIREMENT",
    "DATA_RETENTION_POLICY",
    "LEGAL_OBLIGATION",
]

SOURCE_SYSTEM = "RAW_ECOMMERCE_DATA"
REPORTING_CURRENCY = "GBP"
BASE_CURRENCY = "USD"
DEFAULT_ORDER_STATUS = "COMPLETED"


def _mapped(col: Column, mapping: dict[str, str], otherwise: Column) -> Column:
    expr = None
    for raw, clean in mapping.items():
        expr = F.when(col == raw, F.lit(clean)) if expr is None else expr.when(col == raw, F.lit(clean))
    return expr.otherwise(otherwise)


def map_category(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _mapped(c, CATEGORY_MAP, F.lit(OTHER_CATEGORY))


def map_payment_method(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _mapped(c, PAYMENT_METHOD_MAP, F.trim(F.upper(c)))


def customer_segment(order_count: Column | str) -> Column:
    c = F.col(order_count) if isinstance(order_count, str) else order_count
    expr = None
    for threshold, name in SEGMENT_THRESHOLDS:
        cond = c >= threshold
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def normalize_status(col: Column | str) -> Column:
    """Status text upper-cased and space-trimmed; only known statuses survive."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(F.upper(c))
    return F.when(s.isin(ORDER_STATUSES), s)
