"""Where riders come from and whether they stay: by type, by first station, by week; and registry audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.functions.time import TRIPS_CTE_SQL, utc_date
from velocohort.operators.rates import cohort_status
from velocohort.operators.retention import rider_day_spans, rider_first_seen
from velocohort.sources.schemas import HORIZONS, PARTITION_COL, TRIP_RECORD


def registry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Riders in both registry snapshots whose first-seen instant differs, with both instants.

    A missing time differs from every known one. A repair should only move times
    back, so a later new time shows a fault.
    """
    a = old.select("user_id", F.col("first_timestamp").alias("old_first_timestamp"))
    b = new.select(F.col("user_id").alias("__id"), F.col("first_timestamp").alias("new_first_timestamp"))
    moved = ~F.col("old_first_timestamp").eqNullSafe(F.col("new_first_timestamp"))
    return a.join(b, F.col("user_id").eqNullSafe(F.col("__id"))).where(moved).drop("__id")


def _riders(trips: DataFrame, registry: DataFrame, trait: F.Column) -> DataFrame:
    """Strict return flags of every rider, with the ``trait`` of the trip at which they were first seen.

    Of several known traits at that instant the first by code point counts; riders
    first seen in the registry have none.
    """
    trip = F.struct(F.col("start_timestamp").alias("first_seen"), trait.isNull().alias("unknown"), trait.alias("trait"))
    spans = rider_day_spans(trips, more=[F.min(trip).alias("trip")])
    listed = registry.where("user_id is not null and first_timestamp is not null").select(
        "user_id", F.struct(F.col("first_timestamp").alias("first_seen"), F.lit(True).alias("unknown"), F.lit(None).cast("string").alias("trait")).alias("trip")
    )
    first = spans.select("user_id", "trip").unionByName(listed).groupBy("user_id").agg(F.min("trip").alias("trip"))
    return cohort_status(spans.drop("trip"), first.select("user_id", "trip.first_seen", "trip.trait"))


def _by_horizon(riders: DataFrame) -> DataFrame:
    """One row per rider and horizon, with the last day that counts for it and whether the rider returned."""
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("horizon"), F.col(f"r{n}").alias("back")) for n in HORIZONS]))
    rows = riders.select("cohort_date", "trait", each.alias("h")).select("cohort_date", "trait", "h.*")
    return rows.withColumn("due", F.date_add("cohort_date", F.col("horizon")))


def retention_rates_by_type(trips: DataFrame, registry: DataFrame, as_of=None) -> DataFrame:
    """Strict cohort rates split by the subscriber type at first sight (lower case, trimmed; NULL if unknown).

    ``as_of`` defaults to the latest filed day; rates are NULL while their day has not come.
    """
    as_of = as_of or trips.agg(F.max(PARTITION_COL)).first()[0]
    rows = _by_horizon(_riders(trips, registry, F.trim(F.lower("subscriber_type"))))
    counts = rows.groupBy("cohort_date", F.col("trait").alias("subscriber_type"), "horizon", "due").agg(
        F.count("*").alias("cohort_size"), F.sum("back").alias("retained_users")
    )
    rate = F.when(F.col("due") <= F.lit(as_of).cast("date"), F.col("retained_users") / F.col("cohort_size"))
    return counts.withColumn("retention_rate", rate).drop("due")


def station_retention(trips: DataFrame, registry: DataFrame, stations: DataFrame, as_of=None) -> DataFrame:
    """Riders who took their first ride at each station, and the share that came back after N days.

    Only riders whose horizon has passed by ``as_of`` (default: the latest filed day)
    count. A relocated station has the name of its latest record.
    """
    as_of = as_of or trips.agg(F.max(PARTITION_COL)).first()[0]
    rows = _by_horizon(_riders(trips, registry, F.col("start_station_id")))
    counts = (
        rows.where(F.col("trait").isNotNull() & (F.col("due") <= F.lit(as_of).cast("date")))
        .groupBy(F.col("trait").alias("station_id"), "horizon")
        .agg(F.count("*").alias("new_riders"), F.sum("back").alias("retained_riders"))
        .withColumn("retention_rate", F.col("retained_riders") / F.col("new_riders"))
    )
    age = F.coalesce(-F.unix_date("installed_on"), F.lit(2**31 - 1))
    latest = F.min(F.struct(age.alias("age"), F.col("name").isNull().alias("unnamed"), "name"))
    names = stations.groupBy("station_id").agg(latest.alias("record")).select("station_id", "record.name")
    return counts.join(names, "station_id", "left").select(
        "station_id", "name", "horizon", "new_riders", "retained_riders", "retention_rate"
    )


def weekly_rider_growth(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Active riders of each week: new, kept from the week before, or returned; and those lost since.

    Weeks begin on Monday and run from the first to the last filed day without gaps.
    The week before the first is not in the log, so what compares with it is NULL.
    """
    def week(day) -> F.Column:
        return F.trunc(day, "week")

    active = trips.where("user_id is not null and start_timestamp is not null")
    active = active.select("user_id", week(utc_date("start_timestamp")).alias("week_start"), F.lit(1).alias("now"), F.lit(0).alias("before")).distinct()
    after = active.select("user_id", F.date_add("week_start", 7).alias("week_start"), F.lit(0).alias("now"), F.lit(1).alias("before"))
    rider_weeks = active.unionByName(after).groupBy("user_id", "week_start").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    first = rider_first_seen(registry, rider_day_spans(trips)).select("user_id", week(utc_date("first_seen")).alias("first_week"))
    here, there = F.col("now") == 1, F.col("before") == 1
    new = F.col("first_week") == F.col("week_start")
    counts = rider_weeks.join(first, "user_id").groupBy("week_start").agg(
        F.count_if(here).alias("active_riders"),
        F.count_if(here & new).alias("new_riders"),
        F.count_if(here & there).alias("kept_riders"),
        F.count_if(here & ~there & ~new).alias("returned_riders"),
        F.count_if(~here & there).alias("lost_riders"),
    )
    bounds = trips.agg(week(F.min(PARTITION_COL)).alias("first"), week(F.max(PARTITION_COL)).alias("last")).where("first is not null")
    weeks = bounds.select("first", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    compared = F.col("week_start") > F.col("first")
    filled = {c: F.coalesce(c, F.lit(0).cast("long")) for c in counts.columns[1:]}
    return weeks.join(counts, "week_start", "left").select(
        "week_start",
        *[(v if c in ("active_riders", "new_riders") else F.when(compared, v)).alias(c) for c, v in filled.items()],
    )


def deduplicated(records: DataFrame) -> DataFrame:
    """One raw record per ``trip_id``: the whole delivery that reached the landing area last.

    Of different records that arrived together, the greatest stays, compared column by column.
    """
    rest = [c for c in TRIP_RECORD.fieldNames() if c not in ("trip_id", "ingested_at", PARTITION_COL)]
    last = F.max(F.struct("ingested_at", *rest, PARTITION_COL)).alias("last")
    return records.groupBy("trip_id").agg(last).select("trip_id", "last.*").select("trip_id", *rest, PARTITION_COL, "ingested_at")


# DuckDB: riders by the station of their first ride and the share that came back (views: trips, user_registry, stations).
STATION_RETENTION_SQL = (
    "WITH " + TRIPS_CTE_SQL + ", riders AS (SELECT f.user_id, CAST(f.first_seen AS DATE) AS day, "
    "min(p.start_station_id) AS station_id FROM first_seen f JOIN parsed p ON p.user_id = f.user_id AND p.ts = f.first_seen "
    "WHERE p.start_station_id IS NOT NULL GROUP BY ALL), due AS (SELECT * FROM riders, (VALUES (1), (3), (7)) v(horizon) "
    "WHERE day + horizon <= DATE '{as_of}'), counts AS (SELECT station_id, horizon, count(*) AS new_riders, "
    "count(*) FILTER (WHERE EXISTS (SELECT 1 FROM aged a WHERE a.user_id = due.user_id AND a.age = horizon "
    "AND a.start_date = day + horizon)) AS retained_riders FROM due GROUP BY ALL), "
    "names AS (SELECT station_id, name FROM stations QUALIFY row_number() OVER "
    "(PARTITION BY station_id ORDER BY installed_on DESC NULLS LAST, name NULLS LAST) = 1) "
    "SELECT station_id, name, horizon, new_riders, retained_riders, retained_riders / new_riders AS retention_rate "
    "FROM counts LEFT JOIN names USING (station_id)"
)
