"""Filing audit: how many rows of each day folder have an unreadable or foreign start time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.functions.time import PARSE_INSTANT_SQL, utc_date
from velocohort.sources.schemas import PARTITION_COL


def partition_audit(trips: DataFrame) -> DataFrame:
    """(start_date, trip_rows, bad_time_rows, other_date_rows) per filed day of scanned trips."""
    t = F.col("start_timestamp")
    foreign = t.isNotNull() & (utc_date(t) != F.col(PARTITION_COL))
    return trips.groupBy(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.sum(F.when(t.isNull(), 1).otherwise(0)).cast("long").alias("bad_time_rows"),
        F.sum(F.when(foreign, 1).otherwise(0)).cast("long").alias("other_date_rows"),
    )


# DuckDB reference for the filing audit.
PARTITION_AUDIT_SQL = (
    "WITH p AS (SELECT start_date, " + PARSE_INSTANT_SQL.format(col="start_timestamp") + " AS ts FROM trips) "
    "SELECT start_date, count(*) AS trip_rows, "
    "CAST(sum(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_time_rows, "
    "CAST(sum(CASE WHEN ts IS NOT NULL AND CAST(ts AS DATE) <> start_date THEN 1 ELSE 0 END) AS BIGINT) "
    "AS other_date_rows FROM p GROUP BY start_date"
)
