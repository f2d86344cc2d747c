"""Corrections of the trip log itself: days delivered by mistake, and trips filed under another day.

Each job changes the log first and then brings the registry, the summaries, the stages and
the final table in line, for the riders concerned only. All steps can be repeated, so a
restart after a stop ends in the same tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocohort.functions.time import parse_instant, utc_date
from velocohort.plans.layout import Warehouse, checkpointed
from velocohort.plans.repair import correct
from velocohort.sources import registry, tables
from velocohort.sources import trips as trip_log
from velocohort.sources.schemas import PARTITION_COL


def _riders(trips: DataFrame) -> DataFrame:
    return checkpointed(trips.where("user_id is not null").select("user_id").distinct())


def _switch(spark: SparkSession, wh: Warehouse, seed_registry: DataFrame, day, out: bool) -> list:
    d = tables.as_date(day)
    riders = _riders(trip_log.read_day(spark, wh.trips, d, wh.fmt, wh.partition_col, withdrawn=True))
    trip_log.mark_day(spark, wh.trips, d, out)
    registry.merge_days(trip_log.read_day(spark, wh.trips, d, wh.fmt, wh.partition_col), wh.registry, wh.fmt, days=[d])
    return correct(spark, wh, seed_registry, riders, [d])


def withdraw_day(spark: SparkSession, wh: Warehouse, seed_registry: DataFrame, day) -> list:
    """Make every table as if ``day`` had never been filed; returns the days rewritten in any table.

    First-seen times that came from the day move later, and riders known only from it leave
    the registry. The day's records stay in their folder, unread, until the deployment
    removes or replaces them.
    """
    return _switch(spark, wh, seed_registry, day, out=True)


def restore_day(spark: SparkSession, wh: Warehouse, seed_registry: DataFrame, day) -> list:
    """File a withdrawn day again, with the records that its folder holds now."""
    return _switch(spark, wh, seed_registry, day, out=False)


def refile_trips(spark: SparkSession, wh: Warehouse, seed_registry: DataFrame, new_log: str) -> Warehouse:
    """Write the trip log to ``new_log`` with every trip under the UTC date on which it started.

    Trips without a readable time keep their day. Returns the warehouse with its new log;
    its other tables then count the moved trips on their new days. The old log is kept.
    """
    log = trip_log.read_log(spark, wh.trips, wh.fmt, wh.partition_col)
    started = F.coalesce(utc_date(parse_instant("start_timestamp")), PARTITION_COL)
    moved = log.where(started != F.col(PARTITION_COL))
    pairs = moved.select(F.explode(F.array(PARTITION_COL, started)).alias("day")).distinct()
    days, riders = sorted(r[0] for r in pairs.collect()), _riders(moved)
    # Most trips stay in their day's folder, so the log is not shuffled.
    tables.write_days(log.withColumn(PARTITION_COL, started), new_log, wh.fmt, by=wh.partition_col, clustered=True)
    wh = replace(wh, trip_log=new_log)
    if days:
        touched = trip_log.read_log(spark, new_log, wh.fmt, wh.partition_col).where(F.col(PARTITION_COL).isin(days))
        registry.merge_days(trip_log.scan(touched), wh.registry, wh.fmt, days=days)
        correct(spark, wh, seed_registry, riders, days)
    return wh
