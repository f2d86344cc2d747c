"""First-seen times: per-rider earliest ride start, and the incremental registry merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.functions.time import PARSE_INSTANT_SQL
from velocohort.sources.schemas import PARTITION_COL


def first_seen_from_trips(trips: DataFrame) -> DataFrame:
    """Each rider's earliest parsed start over ``trips``; the NULL rider is one row.

    ``first_timestamp`` is NULL when none of the rider's times parse.
    """
    return trips.groupBy("user_id").agg(F.min("start_timestamp").alias("first_timestamp"))


def first_seen_by_day(trips: DataFrame) -> DataFrame:
    """As :func:`first_seen_from_trips` for each filed day (start_date) on its own."""
    return trips.groupBy(PARTITION_COL, "user_id").agg(F.min("start_timestamp").alias("first_timestamp"))


def earliest(*registries: DataFrame) -> DataFrame:
    """One row per rider over all ``registries`` (user_id, first_timestamp): the earliest instant wins."""
    rows = reduce(DataFrame.unionByName, [r.select("user_id", "first_timestamp") for r in registries])
    return rows.groupBy("user_id").agg(F.min("first_timestamp").alias("first_timestamp"))


def merge(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """Fold trips into a registry: one row per rider, the earliest instant wins.

    Idempotent and order-independent (a min over a union), so replaying a
    day, or merging days in any order, gives the same rows; no rider's time
    ever rises and no rider disappears.
    """
    return earliest(registry, trips.select("user_id", F.col("start_timestamp").alias("first_timestamp")))


# DuckDB reference: each rider's earliest parsed start over all trips.
USERS_FIRST_SEEN_SQL = (
    "SELECT user_id, min("
    + PARSE_INSTANT_SQL.format(col="start_timestamp")
    + ") AS first_timestamp FROM trips GROUP BY user_id"
)
