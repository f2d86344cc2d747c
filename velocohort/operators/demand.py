"""Bikes and free docks that a station needs at midnight to serve the coming day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocohort.functions.time import PARSE_INSTANT_SQL, parse_instant, utc_date
from velocohort.operators.growth import deduplicated
from velocohort.sources.schemas import PARTITION_COL, TRIP_RECORD


def wall_clock(text: str) -> Column:
    """The local time that a valid time text shows, as an instant of a day without offset."""
    return F.when(parse_instant(text).isNotNull(), parse_instant(F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})$", "")))


def station_bike_needs(records: DataFrame) -> DataFrame:
    """Departures, arrivals and needs of every station and local date, from raw trip ``records``.

    A station needs as many bikes at midnight as departures ever run ahead of arrivals
    during the day, and as many free docks as arrivals run ahead of departures. Each trip
    counts once, its departure and arrival each for itself; those without a station or a
    readable time are left out. Events of one instant count together.
    """
    trips = deduplicated(records)
    departures = trips.select(F.col("start_station_id").alias("station_id"), wall_clock("start_timestamp").alias("at"), F.lit(1).alias("out"))
    arrivals = trips.select(F.col("end_station_id").alias("station_id"), wall_clock("end_timestamp").alias("at"), F.lit(0).alias("out"))
    moments = (
        departures.unionByName(arrivals)
        .where("station_id is not null and at is not null")
        .groupBy("station_id", "at")
        .agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
        .withColumn("service_date", utc_date("at"))
    )
    ahead = F.sum(F.col("departures") - F.col("arrivals")).over(Window.partitionBy("station_id", "service_date").orderBy("at"))
    return moments.withColumn("ahead", ahead).groupBy("station_id", "service_date").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("ahead"), F.lit(0)).alias("bikes_needed"),
        F.greatest(-F.min("ahead"), F.lit(0)).alias("docks_needed"),
    )


# DuckDB reference (view: trips). Of several deliveries of a trip the last one counts.
_REST = [c for c in TRIP_RECORD.fieldNames() if c not in ("trip_id", "ingested_at", PARTITION_COL)]
_LAST = ", ".join(f"{c} DESC NULLS LAST" for c in ["ingested_at", *_REST, PARTITION_COL])


def _local_sql(column: str) -> str:
    shown = PARSE_INSTANT_SQL.format(col=f"regexp_replace({column}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '')")
    return f"CASE WHEN {PARSE_INSTANT_SQL.format(col=column)} IS NOT NULL THEN {shown} END"


STATION_BIKE_NEEDS_SQL = (
    f"WITH kept AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_LAST}) = 1), "
    f"events AS (SELECT start_station_id AS station_id, {_local_sql('start_timestamp')} AS t, 1 AS d, 0 AS a FROM kept "
    f"UNION ALL SELECT end_station_id, {_local_sql('end_timestamp')}, 0, 1 FROM kept), "
    "running AS (SELECT station_id, CAST(t AS DATE) AS service_date, d, a, sum(d - a) OVER (PARTITION BY station_id, CAST(t AS DATE) "
    "ORDER BY t RANGE UNBOUNDED PRECEDING) AS ahead FROM events WHERE station_id IS NOT NULL AND t IS NOT NULL) "
    "SELECT station_id, service_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals, "
    "CAST(greatest(max(ahead), 0) AS BIGINT) AS bikes_needed, CAST(greatest(-min(ahead), 0) AS BIGINT) AS docks_needed "
    "FROM running GROUP BY ALL"
)
