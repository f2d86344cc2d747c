"""Named reports over a folder that holds the source tables as Parquet files.

Each function takes ``(spark, folder)`` where ``folder`` contains
``trips.parquet``, ``trip_lines.parquet``, ``stations.parquet`` and
``user_registry.parquet``, and returns a DataFrame without collecting it.
Reports that, by definition, write tables (round trips, backfills) write
them under a fresh folder in the session's ``spark.checkpoint.dir`` and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocohort.operators import ages, audit, demand, growth, rates, returns
from velocohort.operators import registry as reg_ops
from velocohort.operators import retention as ret
from velocohort.operators.summary import daily_summary
from velocohort.plans import backfill as backfill_plan
from velocohort.plans.landing import land
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import registry, tables
from velocohort.sources import trips as trip_src
from velocohort.sources.schemas import (
    DAILY,
    LANDED_TRIP,
    LINE_COUNTS,
    RETENTION,
    project_column_set as _project,
)
from velocohort.sources.files import join

LINE_SCHEMA = "start_date date, file_name string, received_at timestamp, line string"


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return join(folder, f"{name}.parquet")


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip records of ``folder`` with the declared record schema."""
    return trip_src.read_records(spark, table_path(folder, "trips"))


def scanned_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of ``folder`` as scanned: seven columns, parsed start time, start_date."""
    return trip_src.scan(trip_records(spark, folder))


def seed_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry snapshot taken before the trip log starts, with parsed times."""
    return registry.read_text_table(spark, table_path(folder, "user_registry"))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw JSON Lines landing rows of ``folder``."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, "trip_lines"))


# --- scans and projections -------------------------------------------------


def project_column_set(spark: SparkSession, folder: str, name: str = "trip") -> DataFrame:
    """The named column list of raw trip rows, in the list's order, values untouched."""
    return _project(trip_records(spark, folder), name)


def scan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station id and name exactly as stored; relocated stations keep both rows."""
    return trip_src.read_stations(spark, table_path(folder, "stations"))


def trip_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Landed JSON lines parsed to typed trip rows; bad lines go to a quarantine table.

    Writes typed rows, quarantine and per-file counts, then reads the typed rows back.
    """
    wh = Warehouse(shared_work_dir(spark, "trip-lines-parse"))
    land(wh, landing_lines(spark, folder))
    return tables.read_all(spark, wh.landed, LANDED_TRIP, wh.fmt)


def landing_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and quarantined line counts per landed file, as written by the landing parser."""
    wh = Warehouse(shared_work_dir(spark, "landing-counts"))
    land(wh, landing_lines(spark, folder))
    return tables.read_all(spark, wh.line_counts, LINE_COUNTS, wh.fmt)


def trip_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per filed day: rows, rows with an unreadable time, rows whose UTC date is another day."""
    return audit.partition_audit(scanned_trips(spark, folder))


# --- registry --------------------------------------------------------------


def users_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each rider's earliest ride start over the whole trip log, ignoring any registry."""
    return reg_ops.first_seen_from_trips(scanned_trips(spark, folder))


def users_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The registry written as a new snapshot version and read back from the newest complete one."""
    root = shared_work_dir(spark, "registry-roundtrip")
    registry.write(seed_registry(spark, folder), root)
    return registry.read(spark, root)


# --- ages, returners, flags -------------------------------------------------


def trip_user_age(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its rider's first-seen time and age in whole elapsed days."""
    return ages.trip_user_age(trip_records(spark, folder), seed_registry(spark, folder))


def returning_users(spark: SparkSession, folder: str) -> DataFrame:
    """(start_date, user_id, horizon) for rides filed at an age of exactly 1, 3 or 7 days."""
    trips = scanned_trips(spark, folder)
    spans = ret.rider_day_spans(trips)
    aged = ret.span_ages(spans, ret.rider_first_seen(seed_registry(spark, folder), spans))
    return ret.returners(aged)


def retention_user_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Strict 1-, 3- and 7-day flags per rider and active day."""
    return ret.user_flags(scanned_trips(spark, folder), seed_registry(spark, folder))


def daily_avg_duration_all(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary of every filed day."""
    return daily_summary(scanned_trips(spark, folder))


def retention_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The final retention table for every filed day, written by day partition and read back."""
    root = shared_work_dir(spark, "retention-backfill")
    backfill_plan.backfill(scanned_trips(spark, folder), seed_registry(spark, folder), root)
    return tables.read_all(spark, root, RETENTION)


def retention_backfill_as_filed(spark: SparkSession, folder: str) -> DataFrame:
    """The final retention table with first-seen as known on each filing day, in one plan.

    This is what a day-by-day run leaves in stage 7, computed without the
    per-day loop (a running minimum per rider replaces the daily registry).
    """
    return ret.retention_table(
        scanned_trips(spark, folder), seed_registry(spark, folder), as_of_filing=True
    )


def daily_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summaries of all days written as day partitions and read back unchanged."""
    wh = Warehouse(shared_work_dir(spark, "daily-roundtrip"))
    tables.write_days(daily_summary(scanned_trips(spark, folder)), wh.daily, wh.fmt)
    return tables.read_all(spark, wh.daily, DAILY, wh.fmt)


def retention_stage_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The final retention table written as stage 7 under its own root and read back."""
    wh = Warehouse(shared_work_dir(spark, "stage-roundtrip"))
    table = ret.retention_table(scanned_trips(spark, folder), seed_registry(spark, folder))
    tables.write_days(table, wh.stage(7), wh.fmt)
    return tables.read_all(spark, wh.stage(7), RETENTION, wh.fmt)


# --- cohorts ----------------------------------------------------------------


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Riders first seen on each UTC date (registry riders who never ride again included)."""
    return rates.cohort_sizes(scanned_trips(spark, folder), seed_registry(spark, folder))


def _rates(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    """Cohort rates under ``rule``, as of the latest filed day."""
    return rates.retention_rates(
        scanned_trips(spark, folder), seed_registry(spark, folder), rule=rule
    )


def retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rates under the strict rule, as of the latest filed day."""
    return _rates(spark, folder, "strict")


def retention_rates_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rates counting a ride at an age of exactly N days, on whatever day it was filed."""
    return _rates(spark, folder, "elapsed")


def retention_rates_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rates counting any ride filed on cohort_date + N, whatever its elapsed age."""
    return _rates(spark, folder, "calendar")


def approx_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort sizes estimated from HLL sketches (well within 5% of the exact size)."""
    return rates.approx_cohort_sizes(scanned_trips(spark, folder), seed_registry(spark, folder))


def approx_retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Strict cohort rates estimated as a ratio of HLL sketch counts; NULL where the exact rate is."""
    return rates.approx_retention_rates(scanned_trips(spark, folder), seed_registry(spark, folder))


# --- growth -----------------------------------------------------------------


def registry_changes(
    spark: SparkSession, folder: str, old: str = "user_registry", new: str = "user_registry_repaired"
) -> DataFrame:
    """Riders whose first-seen time moved between two registry snapshots."""
    snapshots = [registry.read_text_table(spark, table_path(folder, name)) for name in (old, new)]
    return growth.registry_changes(*snapshots)


def retention_rates_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Strict cohort rates of subscribers and walk-up customers, as first seen."""
    return growth.retention_rates_by_type(scanned_trips(spark, folder), seed_registry(spark, folder))


def station_retention(spark: SparkSession, folder: str) -> DataFrame:
    """New riders of each station and the share that came back."""
    stations = spark.read.parquet(table_path(folder, "stations"))
    return growth.station_retention(scanned_trips(spark, folder), seed_registry(spark, folder), stations)


def weekly_rider_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New, kept, returned and lost riders of each week."""
    return growth.weekly_rider_growth(scanned_trips(spark, folder), seed_registry(spark, folder))


def trip_log_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The trip log with one record per trip, written by day apart from the raw log and read back."""
    root = shared_work_dir(spark, "clean-trips")
    trip_src.append(growth.deduplicated(trip_records(spark, folder)), root)
    return trip_src.read_log(spark, root)


def time_to_return(spark: SparkSession, folder: str) -> DataFrame:
    """Share of new riders that has ridden again by each day since their first ride."""
    return returns.time_to_return(scanned_trips(spark, folder), seed_registry(spark, folder))


def station_bike_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight, by day."""
    return demand.station_bike_needs(trip_records(spark, folder))
