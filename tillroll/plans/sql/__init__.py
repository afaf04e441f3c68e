"""DuckDB SQL that states what several queries return, used to test them.

Each ``<query>.sql`` file reads the input tables as views of the same names.
Inside a file, ``{staging}``, ``{users}`` and ``{orders}`` stand for the
staging, user and order queries (``staging.sql``, ``_users.sql``,
``_orders.sql``) and ``{run_ts}`` for the run time literal.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "staging" and not p.stem.startswith("_"))


def _fragment(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def oracle_sql(name: str, run_ts: dt.datetime = dt.datetime(2026, 1, 1)) -> str:
    text = _fragment(name)
    for _ in range(4):
        text = (
            text.replace("{merged}", _fragment("_merged"))
            .replace("{history}", _fragment("_history"))
            .replace("{updates}", _fragment("_updates"))
            .replace("{intervals}", _fragment("_intervals"))
            .replace("{scd2_users}", _fragment("scd2_users"))
            .replace("{orders}", _fragment("_orders"))
            .replace("{users}", _fragment("_users"))
            .replace("{staging}", _fragment("staging"))
        )
    ts = f"TIMESTAMP '{run_ts:%Y-%m-%d %H:%M:%S}'"
    return text.replace("{run_ts}", ts).strip()
