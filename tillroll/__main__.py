"""Command line: ``python -m tillroll <command>``.

  land   --landing DIR --warehouse DIR [--run-ts TS]   land CSV export files as the raw table
  build  --tables DIR --warehouse DIR [--run-ts TS]    staging, masters, orders and checks
  query  NAME --tables DIR [--show N]                  run one named query and print rows

``build`` exits with status 2 when an error-level check fails (the tables and
the check report are written either way).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tillroll.functions.dates import as_timestamp


def _session() -> SparkSession:
    from tillroll.runtime import cluster_conf

    builder = SparkSession.builder.appName("tillroll")
    for key, value in cluster_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land")
    land.add_argument("--landing", required=True, help="folder holding *.csv export files")
    land.add_argument("--warehouse", required=True)
    land.add_argument("--run-ts", default=None)
    build = sub.add_parser("build")
    build.add_argument("--tables", required=True, help="folder with raw_transactions and exchange_rates")
    build.add_argument("--warehouse", required=True)
    build.add_argument("--run-ts", default=None)
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = _session()
    run_ts = as_timestamp(args.run_ts) if getattr(args, "run_ts", None) else dt.datetime.now().replace(microsecond=0)
    if args.command == "land":
        from tillroll.plans.ingest import land_raw
        from tillroll.sources.landing import lines_from_files
        from tillroll.sources.sinks import Warehouse

        result = land_raw(lines_from_files(spark, args.landing), run_ts, Warehouse(spark, args.warehouse))
        print(f"landed {result.row_count} rows; columns {', '.join(result.columns)}")
        return 0
    if args.command == "build":
        from tillroll.plans.build import full_build
        from tillroll.sources.sinks import Warehouse
        from tillroll.sources.tables import read_rates, read_raw

        result = full_build(
            spark, read_raw(spark, args.tables), read_rates(spark, args.tables), run_ts,
            Warehouse(spark, args.warehouse), fail_on_error=False,
        )
        result.summary.show(truncate=False)
        return 2 if result.failed else 0
    from tillroll.plans import queries

    getattr(queries, args.name)(spark, args.tables).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
