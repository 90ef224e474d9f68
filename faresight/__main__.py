"""Command line: run a job over a data folder.

    spark-submit --py-files faresight.zip -m faresight refresh /data/taxi
    python -m faresight --out /shared/reports report monthly /data/taxi
    python -m faresight job hourly_tip_stats /data/taxi --show 20

``refresh`` ingests, stages, computes the three default reports, writes their
CSV files and publishes their records.  ``report`` runs one report with its
file and records.  ``job`` runs any job of ``faresight.jobs`` by name and
shows or counts its rows.  ``--out`` names a lasting folder for staged tables,
reports, CSV files and the store: a rerun reuses what is complete there, and
``refresh --force`` rebuilds it.  ``--checkpoint-dir`` names the shared folder for
written tables when the session does not already name one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from faresight.jobs._inputs import RUN_DIR
from faresight.sinks.store import RedisClientFactory
from faresight.jobs import daily, hourly, monthly, planning, quality, serving, streams, trips

REPORTS = {
    "monthly": monthly.monthly_tip_report,
    "monthly_sql": monthly.monthly_tip_report_sql,
    "hourly": hourly.hourly_activity_report,
    "hourly_sql": hourly.hourly_activity_report_sql,
    "daily": daily.daily_destinations_report,
    "daily_sql": daily.daily_destinations_report_sql,
}


def _jobs() -> dict:
    found = {}
    for module in (trips, monthly, hourly, daily, planning, serving, quality, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faresight", description=__doc__.split("\n\n")[0])
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables, if the session names none")
    parser.add_argument("--out", help="lasting folder for everything that is written")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="ingest, build, write and publish the three reports")
    refresh.add_argument("folder")
    refresh.add_argument("--force", action="store_true", help="rebuild and publish again what is complete")
    refresh.add_argument("--redis", metavar="URL", help="also publish to this Redis server (needs the redis package)")
    report = sub.add_parser("report", help="one report with its CSV file and records")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("folder")
    job = sub.add_parser("job", help="any job by name")
    job.add_argument("name")
    job.add_argument("folder")
    job.add_argument("--show", type=int, default=0, help="rows to print instead of a count")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"faresight-{args.command}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.out:
        spark.conf.set(RUN_DIR, args.out)
    if args.command == "refresh":
        serving.refresh_all_reports(spark, args.folder, force=args.force, paths=True,
                                    client_factory=RedisClientFactory(args.redis) if args.redis else None).show(truncate=False)
    elif args.command == "report":
        df = REPORTS[args.name](spark, args.folder)
        print(f"{args.name}: {df.count()} rows")
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}")
        df = jobs[args.name](spark, args.folder)
        if args.show:
            df.show(args.show, truncate=False)
        else:
            print(f"{args.name}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
