"""Command line for the operational jobs, for ``spark-submit``.

    spark-submit --py-files hubtide.zip hubtide/__main__.py load-day \
        --lake L --table T --day 2024-03-05

Commands: ``load-day``, ``reload-day`` (``--day``), ``backfill``
(``--first``/``--last``), ``daily-run`` (``--day``, ``--reports``,
optional ``--as-of``), ``ingest`` (``--checkpoint``, ``--max-files``) and
``audit`` (``--first``/``--last``, ``--out``).  ``python -m hubtide ...``
works the same with a local session.  The
session comes from ``SparkSession.builder.getOrCreate()``, so master,
checkpoint folder and tuning are whatever ``spark-submit`` passes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(
        prog="hubtide", description="Load, reload, backfill, ingest and audit the activity table.")
    sub = p.add_subparsers(dest="command", required=True)
    helps = {
        "load-day": "append one lake day to the activity table",
        "reload-day": "replace one source day idempotently",
        "backfill": "load an inclusive day range in one scan, replacing those days",
        "daily-run": "audit, reload, rebuild summary tables and check freshness for a day",
        "ingest": "stream every new lake file into the table once",
        "audit": "write the completeness report of a day range",
    }

    def job(name, *extra):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("--lake", required=True, help="lake root holding data/YYYY-MM-DD/")
        for e in extra:
            s.add_argument(f"--{e}", required=True)
        return s

    job("load-day", "table", "day")
    job("reload-day", "table", "day")
    job("backfill", "table", "first", "last")
    d = job("daily-run", "table", "day", "reports")
    d.add_argument("--as-of", default=None, help="freshness reference time (default: end of day)")
    i = job("ingest", "table", "checkpoint")
    i.add_argument("--max-files", type=int, default=24)
    job("audit", "first", "last", "out")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from hubtide.plans import jobs, quality
    from hubtide.streaming import lake_stream
    spark = SparkSession.builder.appName(f"hubtide {args.command}").getOrCreate()
    if args.command == "load-day":
        jobs.load_day(spark, args.lake, args.day, args.table)
    elif args.command == "reload-day":
        jobs.reload_day(spark, args.lake, args.day, args.table)
    elif args.command == "backfill":
        loaded = jobs.backfill_range(spark, args.lake, args.first, args.last, args.table)
        print(f"loaded {len(loaded)} days")
    elif args.command == "daily-run":
        as_of = args.as_of or (dt.date.fromisoformat(args.day)
                               + dt.timedelta(days=1)).isoformat() + " 00:00:00"
        listing = None
        result = jobs.daily_run(spark, args.lake, args.day, as_of, args.table, listing,
                                args.reports)
        result.freshness.show(truncate=False)
    elif args.command == "ingest":
        lake_stream.ingest_incremental(spark, args.lake, args.table, args.checkpoint,
                                       args.max_files)
    elif args.command == "audit":
        quality.audit_hours(spark, args.lake, None, args.first, args.last) \
            .write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
