"""Daily trip summary: mean ride duration per rider and route and filed day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.sources.schemas import DAILY, KEYS, PARTITION_COL


def daily_summary(trips: DataFrame) -> DataFrame:
    """One row per filed day and (rider, route) key; NULL keys group together.

    The mean skips NULL durations and is NULL when a group has none. Repeated
    records count each time. The aggregate is partial-combined before the
    shuffle, so a hot rider or station costs one row per map task.
    """
    return (
        trips.groupBy(PARTITION_COL, *KEYS)
        .agg(F.avg("duration_sec").alias("avg_duration_sec"))
        .select(*DAILY.fieldNames())
    )


# DuckDB reference: the daily summary of every filed day.
DAILY_SUMMARY_SQL = """
SELECT start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
       avg(duration_sec) AS avg_duration_sec
FROM trips
GROUP BY ALL
"""
