"""Command line: run the daily job or show a named query.

    python -m tallyhouse land --drops /data/drops --landing /data/landing
    python -m tallyhouse catch-up --landing /data/landing --warehouse /shared/warehouse
    python -m tallyhouse apply --landing ... --warehouse ... --date 2024-01-02
    python -m tallyhouse reload --landing ... --warehouse ...
    python -m tallyhouse stream --landing ... --warehouse ... --checkpoint /shared/stream
    python -m tallyhouse query monthly_sales_summary --landing /data/landing [--rows 50]

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings apply), with the
web UI off and the job settings of ``tallyhouse.session.JOB_CONF``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from tallyhouse import queries
from tallyhouse.batch.job import BatchFailed, DailyJob
from tallyhouse.batch.late_masters import take_in_all
from tallyhouse.batch.reject_replay import replay_rejects
from tallyhouse.session import configure
from tallyhouse.sources.csv_drops import land_csv
from tallyhouse.streaming import catch_up as streaming


def _query_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("catch-up", "apply", "reload", "late-masters", "replay-rejects", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="folder of the landing-area tables")
        p.add_argument("--warehouse", required=True, help="shared folder of the warehouse")
        if name == "apply":
            p.add_argument("--date", required=True, type=dt.date.fromisoformat)
        if name == "stream":
            p.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    p = sub.add_parser("land")
    p.add_argument("--drops", required=True, help="folder of delivered CSV files")
    p.add_argument("--landing", required=True, help="folder of the landing-area tables")
    q = sub.add_parser("query")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--landing", required=True)
    q.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("tallyhouse")
                      .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "query":
        getattr(queries, args.name)(spark, args.landing).show(args.rows, truncate=False)
        return 0
    if args.command == "land":
        land_csv(spark, args.drops, args.landing)
        return 0
    if args.command == "stream":
        job = streaming.run(spark, args.landing, args.warehouse, args.checkpoint)
        job.status().show(truncate=False)
        return 0
    job = DailyJob(spark, args.landing, args.warehouse)
    if args.command == "apply":
        try:
            job.apply([args.date])
        except BatchFailed as exc:
            print(f"batch {args.date} failed: {exc}", file=sys.stderr)
            return 1
        job.status().show(truncate=False)
        return 0
    if args.command == "reload":
        print(f"{job.reload_corrected_sales()} corrected sales files reloaded")
        return 0
    if args.command == "late-masters":
        print(f"{take_in_all(job)} late changes of products and customers taken in")
        return 0
    if args.command == "replay-rejects":
        replay_rejects(job).groupBy("outcome", "reject_reason").count().show(truncate=False)
        return 0
    done = job.catch_up()
    job.status().show(truncate=False)
    return 0 if done else 1


if __name__ == "__main__":
    sys.exit(main())
