"""Command line for the batch jobs, for ``spark-submit`` or ``python -m velocohort``.

    registry   --date P               fold trip day P into a new registry snapshot
    daily      --date P               replace daily partition P
    retention  --date P --horizon N   replace partition P - N of stage N
    increment  --date P               all of the above for P, in order
    run-days   --first A --last B     increment every day, resuming after the last one done
    bootstrap  --through P --seed S   bring every table to the state after day P in one plan
    backfill   --seed S               final retention table for every filed day, in one plan
    land       --date P --lines L     parse, quarantine and file landing day P, then increment
    repair     --seed S --lines L     add landed lines as late data and fix changed days

Common options: ``--root`` (warehouse folder), ``--trips`` (trip log folder, default
``<root>/trips``), ``--format`` (parquet or json), ``--partition-col`` (name of the
day folders, default ``start_date``).
"""

from __future__ import annotations

import argparse
import sys

COMMANDS = ("registry", "daily", "retention", "increment", "run-days", "bootstrap", "backfill", "land", "repair")


def build_parser() -> argparse.ArgumentParser:
    """The argument parser of the command line."""
    p = argparse.ArgumentParser(prog="velocohort", description="Bike-share cohort retention jobs")
    p.add_argument("command", choices=COMMANDS)
    p.add_argument("--root", required=True, help="warehouse folder holding every table")
    p.add_argument("--trips", help="trip log folder partitioned by day (default <root>/trips)")
    p.add_argument("--format", default="parquet", choices=("parquet", "json"))
    p.add_argument("--partition-col", default="start_date", help="name of the day folders")
    p.add_argument("--date", help="process date YYYY-MM-DD")
    p.add_argument("--horizon", type=int, help="retention horizon: 1, 3 or 7")
    p.add_argument("--first", help="first day of a range")
    p.add_argument("--last", help="last day of a range")
    p.add_argument("--through", help="last day already applied")
    p.add_argument("--seed", help="registry export (user_id, first_timestamp as text) before the log starts")
    p.add_argument("--lines", help="landing lines table (start_date, file_name, received_at, line)")
    return p


def _need(args, *names: str) -> None:
    missing = [n for n in names if getattr(args, n) in (None, "")]
    if missing:
        raise SystemExit(f"{args.command} needs --{' --'.join(missing)}")


def run(args, spark) -> None:
    """Run one parsed command against ``spark``."""
    from velocohort.plans import backfill, increment, landing, repair
    from velocohort.plans.layout import Warehouse
    from velocohort.sources import registry, tables
    from velocohort.sources import trips as trip_log
    from velocohort.streaming.sources import LINE_SCHEMA

    wh = Warehouse(args.root, fmt=args.format, trip_log=args.trips, partition_col=args.partition_col)
    seed = (lambda: registry.read_text_table(spark, args.seed, args.format)) if args.seed else None
    lines = (lambda: spark.read.schema(LINE_SCHEMA).format(args.format).load(args.lines)) if args.lines else None
    c = args.command
    if c == "registry":
        _need(args, "date")
        increment.merge_registry_day(spark, wh, trip_log.read_day(spark, wh.trips, args.date, wh.fmt, by=wh.partition_col), args.date)
    elif c == "daily":
        _need(args, "date")
        from velocohort.operators.summary import daily_summary

        day = trip_log.read_day(spark, wh.trips, args.date, wh.fmt, by=wh.partition_col)
        tables.write_day(daily_summary(day), wh.daily, args.date, wh.fmt, by=wh.partition_col)
    elif c == "retention":
        _need(args, "date", "horizon")
        increment.run_stage(spark, wh, args.date, args.horizon)
    elif c == "increment":
        _need(args, "date")
        increment.apply_day(spark, wh, args.date)
    elif c == "run-days":
        _need(args, "first", "last")
        backfill.run_days(spark, wh, backfill.days_between(args.first, args.last))
    elif c == "bootstrap":
        _need(args, "through", "seed")
        backfill.bootstrap(spark, wh, seed(), args.through)
    elif c == "backfill":
        _need(args, "seed")
        trips = trip_log.scan(trip_log.read_log(spark, wh.trips, wh.fmt, by=wh.partition_col))
        backfill.backfill(trips, seed(), wh.final, wh.fmt, by=wh.partition_col)
    elif c == "land":
        _need(args, "date", "lines")
        landing.apply_landing_day(spark, wh, lines(), args.date)
    elif c == "repair":
        _need(args, "seed", "lines")
        repair.repair(spark, wh, seed(), lines())


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv``, start or reuse a Spark session and run the command."""
    args = build_parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"velocohort-{args.command}").getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main(sys.argv[1:])
