"""Command line: run the warehouse jobs or print a query.

    python -m ledgerloom refresh SOURCE_DIR WAREHOUSE_ROOT [--csv]
    python -m ledgerloom release SOURCE_DIR WAREHOUSE_ROOT [--csv]
    python -m ledgerloom load-bronze SOURCE_DIR WAREHOUSE_ROOT [--csv]
    python -m ledgerloom load-silver WAREHOUSE_ROOT
    python -m ledgerloom load-gold WAREHOUSE_ROOT
    python -m ledgerloom quality-reports WAREHOUSE_ROOT
    python -m ledgerloom deliveries SOURCE_DIR WAREHOUSE_ROOT [--max-errors N]
    python -m ledgerloom profile LAYER.TABLE WAREHOUSE_ROOT
    python -m ledgerloom query NAME SOURCE_DIR [--rows N]

Jobs print their run report. ``--as-of`` and ``--loaded-at`` fix the run
parameters (defaults in ``ledgerloom.plans.params``). The session comes from
``spark-submit`` or, when run directly, a local one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from ledgerloom.plans import deliveries, jobs, profiles, runs
from ledgerloom.plans.params import RunParams
from ledgerloom.session import build_session
from ledgerloom.sources.parquet import read_table
from ledgerloom.sources.tables import TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.split("\n\n")[0])
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    p.add_argument("--loaded-at", type=dt.datetime.fromisoformat, default=None)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "release", "load-bronze"):
        s = sub.add_parser(name)
        s.add_argument("source_dir")
        s.add_argument("warehouse")
        s.add_argument("--csv", action="store_true", help="extracts are <table>.csv files")
    for name in ("load-silver", "load-gold", "quality-reports"):
        sub.add_parser(name).add_argument("warehouse")
    d = sub.add_parser("deliveries")
    d.add_argument("source_dir", help="folder holding sales_extract_lines.parquet")
    d.add_argument("warehouse")
    d.add_argument("--max-errors", type=int, default=None)
    c = sub.add_parser("profile")
    c.add_argument("table", help="a stored table, as <layer>.<table>")
    c.add_argument("warehouse")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("source_dir")
    q.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    now = RunParams.now()
    params = RunParams(as_of=args.as_of or now.as_of, loaded_at=args.loaded_at or now.loaded_at)
    fmt = "csv" if getattr(args, "csv", False) else "parquet"
    try:
        if args.command == "query":
            getattr(runs, args.name)(spark, args.source_dir).show(args.rows, truncate=False)
            return 0
        store = TableStore(spark, args.warehouse)
        if args.command == "profile":
            profiles.profile_table(store, *args.table.split(".", 1)).orderBy("column_name").show(1000, truncate=False)
            return 0
        if args.command == "refresh":
            rows = jobs.refresh_warehouse(spark, args.source_dir, store, params, source_format=fmt)
        elif args.command == "release":
            rows = jobs.release_warehouse(spark, args.source_dir, store, params, source_format=fmt)
            released = all(row[-1] for row in rows)
            print("released" if released else "not released: see reports.release_checks")
            return 0 if released else 1
        elif args.command == "load-bronze":
            rows = jobs.load_bronze(spark, args.source_dir, store, source_format=fmt)
        elif args.command == "load-silver":
            rows = jobs.load_silver(spark, store, params)
        elif args.command == "load-gold":
            rows = jobs.load_gold(spark, store)
        elif args.command == "quality-reports":
            jobs.store_quality_reports(spark, store, params)
            for name in ("silver_quality_report", "gold_quality_report"):
                store.read("reports", name).show(truncate=False)
            return 0
        else:
            lines = read_table(spark, args.source_dir, "sales_extract_lines")
            print(f"applied as {deliveries.apply_deliveries(lines, store, args.max_errors)}")
            return 0
    except jobs.LoadFailed as failure:
        jobs.report_frame(spark, failure.report).show(truncate=False)
        print(failure, file=sys.stderr)
        return 1
    jobs.report_frame(spark, rows).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
