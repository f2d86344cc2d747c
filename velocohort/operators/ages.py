"""Per-trip rider age: each trip with its rider's first-seen time and whole elapsed days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.functions.time import AGE_DAYS_SQL, TRIPS_CTE_SQL, age_days, parse_instant
from velocohort.operators.joins import hot_counts, lookup_join
from velocohort.plans.layout import checkpointed
from velocohort.sources.schemas import PARTITION_COL


def trip_user_age(records: DataFrame, registry: DataFrame, hot_share: float = 0.001) -> DataFrame:
    """(trip_id, start_date, user_id, start_time, first_timestamp, user_age_days) per trip row.

    Every trip row is kept, including riders without a first-seen time. One aggregate gives
    each rider's first-seen time and number of trips. The row-level join spreads riders
    holding at least ``hot_share`` of all trips (and the NULL rider) over salted buckets
    sized to an average partition; with 0 it is a plain join.
    """
    trips = records.select(
        "trip_id",
        PARTITION_COL,
        "user_id",
        parse_instant("start_timestamp").alias("start_timestamp"),
    )
    times = trips.select("user_id", F.col("start_timestamp").alias("first_timestamp"), F.lit(1).alias("trips"))
    known = registry.select("user_id", "first_timestamp", F.lit(0).alias("trips"))
    first = (
        times.unionByName(known)
        .groupBy("user_id")
        .agg(F.min("first_timestamp").alias("first_timestamp"), F.sum("trips").alias("trips"))
    )
    if hot_share:
        first = checkpointed(first)
    hot = hot_counts(first, "user_id", "trips", hot_share) if hot_share else None
    joined = lookup_join(trips, first.drop("trips"), "user_id", "left", hot=hot)
    return joined.select(
        "trip_id",
        PARTITION_COL,
        "user_id",
        F.col("start_timestamp").alias("start_time"),
        "first_timestamp",
        age_days("start_timestamp", "first_timestamp").alias("user_age_days"),
    )


# DuckDB reference: every trip row with its rider's first-seen time and age.
TRIP_USER_AGE_SQL = (
    "WITH " + TRIPS_CTE_SQL + " SELECT p.trip_id, p.start_date, p.user_id, p.ts AS start_time, "
    "f.first_seen AS first_timestamp, "
    + AGE_DAYS_SQL.format(ts="p.ts", first="f.first_seen")
    + " AS user_age_days FROM parsed p LEFT JOIN first_seen f ON p.user_id = f.user_id"
)
