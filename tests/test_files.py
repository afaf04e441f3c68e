"""Reading real files: CSV exports from a folder tree and a hand-kept rate seed."""

from __future__ import annotations

import datetime as dt
import os
from tillroll.runtime import run_folder
from tillroll.sources.tables import load_rate_seed


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_rate_seed_has_declared_types(spark):
    root = run_folder(spark, "test_seed").replace("file:", "")
    _write(f"{root}/rates.csv", "currency_from,currency_to,rate,effective_date\nUSD,GBP,0.75,2024-12-01\nUSD,EUR,0.96,2025-01-01\n")
    seed = load_rate_seed(spark, f"{root}/rates.csv")
    assert [f.dataType.simpleString() for f in seed.schema.fields] == ["string", "string", "double", "date"]
    assert sorted((r.currency_to, r.rate, r.effective_date) for r in seed.collect()) == [
        ("EUR", 0.96, dt.date(2025, 1, 1)),
        ("GBP", 0.75, dt.date(2024, 12, 1)),
    ]
