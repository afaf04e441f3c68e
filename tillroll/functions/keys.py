"""Deterministic MD5 keys.

Every key is the lower-case hex MD5 of UTF-8 text. A transaction is keyed on
the raw, uncleaned buyer, product, date and final price joined by '-', so two
spellings of one buyer are one user but two transactions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import cents_text


def md5_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of a string column (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))


def packed(key: Column | str) -> Column:
    """A text as bytes, MD5 keys in half their length: equal where the texts are equal, and only there.

    Groupings by key that only count send this through their shuffles instead of the text.
    """
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    # Other texts are made longer than the 16 bytes of an MD5, so that none can equal one.
    other = F.concat(text.cast("binary"), F.lit(bytes(17)))
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(other)


def unpacked(key: Column | str) -> Column:
    """The text that :func:`packed` was given."""
    k = F.col(key) if isinstance(key, str) else key
    other = F.substring(k, F.lit(1), F.length(k) - 17).cast("string")
    return F.when(F.length(k) == 16, F.lower(F.hex(k))).otherwise(other)


def transaction_key(user: Column, product: Column, purchase_date: Column, final_price: Column) -> Column:
    """Key of a line item from its raw fields; NULL when any field is NULL.

    The price is written rounded to cents with two decimals ('u1-p1-05-03-2024-90.00').
    """
    text = F.concat(user, F.lit("-"), product, F.lit("-"), purchase_date, F.lit("-"), cents_text(final_price))
    return F.md5(text)
