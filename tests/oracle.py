"""Compare a Spark query with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["raw_transactions", "exchange_rates", "landing_files", "order_status_updates", "deletion_requests", "check_results"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    got = normalised(spark_df.collect())
    con = duck(tables_dir)
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    want = normalised(cursor.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
