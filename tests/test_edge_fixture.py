"""Seven hand-made line items whose every staged, dimension, fact and check value is known.

The rows are invented for this test: a duplicate, a second spelling of one
buyer, an impossible date, a product under two categories, a free item, a
row without a buyer and a row with NULL optional fields.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans.build import build_models
from tillroll.schemas import RATES_SCHEMA, RAW_SCHEMA

LOADED = dt.datetime(2024, 12, 31)
RUN_TS = dt.datetime(2025, 1, 1)

ROWS = [
    ("u1", "p1", "05-03-2024", "Books", 100.00, 10, 90.00, "UPI"),
    ("u1", "p1", "05-03-2024", "Books", 100.00, 10, 90.00, "UPI"),
    (" U1 ", "p1", "05-03-2024", "Books", 100.00, 10, 90.00, "credit card"),
    ("u2", "p2", "31-02-2024", "Home & Kitchen", 0.30, 0, 0.30, "Credit Card"),
    ("u3", "p2", "01-04-2024", "toys", 50.00, 100, 0.00, None),
    (None, "p3", "01-04-2024", "Sports", 10.00, 0, 10.00, "UPI"),
    ("u4", "p4", "02-04-2024", None, 20.00, None, 20.00, "Net Banking"),
]

RATES = [
    ("USD", "GBP", 0.62, dt.date(1995, 6, 1)),
    ("USD", "GBP", 0.80, dt.date(1998, 1, 1)),
    ("USD", "GBP", 0.66, dt.date(2000, 1, 1)),
    ("USD", "GBP", 0.75, dt.date(2024, 12, 1)),
    ("USD", "EUR", 0.85, dt.date(1999, 1, 1)),
    ("USD", "EUR", 0.96, dt.date(2025, 1, 1)),
]


@pytest.fixture(scope="module")
def models(spark):
    raw = spark.createDataFrame([r + (LOADED,) for r in ROWS], RAW_SCHEMA)
    rates = spark.createDataFrame(RATES, RATES_SCHEMA)
    return build_models(raw, rates, RUN_TS)


def test_staging(models):
    rows = models.staging.collect()
    assert len(rows) == 6
    assert len({r.transaction_id for r in rows}) == 5
    keys = {r.transaction_id for r in rows if r.user_id == "U1"}
    assert "b59660b141f2863934a169e648560148" in keys
    assert "79f362df2a89e504cb917bd29c4b8277" in keys
    bad_date = [r for r in rows if r.user_id == "U2"][0]
    assert bad_date.purchase_date is None
    assert sorted(r.category for r in rows if r.category == "OTHER") == ["OTHER", "OTHER"]
    assert {r.payment_method for r in rows} == {"UPI", "CREDIT CARD", "CREDIT_CARD", None, "NET_BANKING"}


def test_users(models):
    got = {r.source_user_id: (r.total_orders, r.lifetime_value, r.customer_segment) for r in models.users.collect()}
    assert got == {
        "U1": (2, 270.0, "REPEAT"),
        "U2": (1, 0.3, "NEW"),
        "U3": (1, 0.0, "NEW"),
        "U4": (1, 20.0, "NEW"),
    }
    u1 = [r for r in models.users.collect() if r.source_user_id == "U1"][0]
    assert u1.user_master_id == "f89412c11bdc0ab44f99f92d5e9a3c5e"


def test_products(models):
    got = {
        (r.source_product_id, r.category): (r.times_sold, r.unique_customers, r.avg_price, r.avg_discount_pct)
        for r in models.products.collect()
    }
    assert got == {
        ("P1", "BOOKS"): (2, 1, Decimal("100.00"), Decimal("10")),
        ("P2", "HOME_AND_KITCHEN"): (1, 1, Decimal("0.30"), Decimal("0")),
        ("P2", "OTHER"): (1, 1, Decimal("50.00"), Decimal("100")),
        ("P4", "OTHER"): (1, 1, Decimal("20.00"), Decimal("0")),
    }
    p1 = [r for r in models.products.collect() if r.source_product_id == "P1"][0]
    assert p1.product_master_id == "5f2b9323c39ee3c861a7b382d205c3d3"


def test_orders(models):
    rows = models.orders.collect()
    assert len(rows) == 8
    amounts = sorted((r.price_gbp, r.final_price_gbp, r.discount_amount_gbp) for r in rows)
    assert amounts == sorted(
        [(Decimal("75.00"), Decimal("67.50"), Decimal("7.50"))] * 3
        + [(Decimal("0.23"), Decimal("0.23"), Decimal("0.00"))] * 2
        + [(Decimal("37.50"), Decimal("0.00"), Decimal("37.50"))] * 2
        + [(Decimal("15.00"), Decimal("15.00"), Decimal("0.00"))]
    )
    first = [r for r in rows if r.source_transaction_id == "b59660b141f2863934a169e648560148"][0]
    assert first.order_master_id == "88e33af11004879e24a7b1bf67ac8ed0"
