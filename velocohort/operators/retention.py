"""Rider ages, returners and strict retention flags.

The retention rule: a summary row of rider ``u`` on filed day ``D`` has
``retention_N = 1`` exactly when ``u`` has a trip that is filed on ``D + N``
and whose age ``floor((start - first_seen) / 86400 s)`` is exactly ``N``.
Otherwise the flag is 0. Both conditions matter: a return the next calendar
morning can still be age 0, and a return at age 1 filed two days later does
not flag day ``D``.

Scale: trips are first reduced to *rider-day spans*: per rider, filed day
and 24-hour bucket of the start time, the earliest and latest start. Within
one 24-hour bucket a rider's ages can take at most two neighbouring values,
and age grows with time, so the ages of a span's two ends are exactly the
ages of all its trips. Every later join therefore sees a handful of rows per
rider and day, however many trips a shared account logs, and the reduction
is partial-combined before its own shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from velocohort.functions.time import (
    AGE_DAYS_SQL,
    DAY_MICROS,
    PARSE_INSTANT_SQL,
    TRIPS_CTE_SQL,
    age_days,
    floor_div,
)
from velocohort.operators.joins import lookup_join, spread_nulls
from velocohort.operators.summary import daily_summary
from velocohort.sources.schemas import HORIZONS, PARTITION_COL, RETENTION

FLAG = "retention_{}".format


def check_horizons(horizons: Sequence[int], allowed: Sequence[int] = HORIZONS) -> list[int]:
    """The horizons as ints; raises ``ValueError`` for any not in ``allowed``."""
    hs = [int(h) for h in horizons]
    bad = [h for h in hs if h not in allowed]
    if bad or not hs:
        raise ValueError(f"horizons must be drawn from {tuple(allowed)}, got {tuple(horizons)}")
    return hs


def rider_day_spans(trips: DataFrame, keep_bucket: bool = False, more: Sequence[F.Column] = ()) -> DataFrame:
    """(user_id, start_date, min_t, max_t) per rider, filed day and 24-hour start bucket.

    Trips without a rider or without a readable time can never produce an
    age, so they are left out here (they still count in summaries).
    ``keep_bucket`` keeps the 24-hour bucket number (``tb``) so spans computed
    separately (per micro-batch) can later be folded with min/max. ``more`` are
    further aggregates over the trips of each span.
    """
    start = F.col("start_timestamp")
    bucket = floor_div(F.unix_micros(start), DAY_MICROS)
    # Unreadable times fall into a NULL bucket that is dropped after the
    # aggregate, so the time is parsed once per row (a filter on it would be
    # pushed below the parse and evaluate it a second time).
    spans = (
        trips.where(F.col("user_id").isNotNull())
        .groupBy("user_id", PARTITION_COL, bucket.alias("tb"))
        .agg(F.min(start).alias("min_t"), F.max(start).alias("max_t"), *more)
        .where(F.col("tb").isNotNull())
    )
    return spans if keep_bucket else spans.drop("tb")


def rider_first_seen(registry: DataFrame, spans: DataFrame) -> DataFrame:
    """(user_id, first_seen) for riders with an id and a known time: registry and trips together."""
    reg = registry.select("user_id", F.col("first_timestamp").alias("first_seen"))
    seen = spans.select("user_id", F.col("min_t").alias("first_seen"))
    return (
        reg.unionByName(seen)
        .groupBy("user_id")
        .agg(F.min("first_seen").alias("first_seen"))
        .where(F.col("user_id").isNotNull() & F.col("first_seen").isNotNull())
    )


def span_ages(spans: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Spans of riders with a first-seen time, with the ages of both ends (``a_lo``, ``a_hi``)."""
    return spans.join(first_seen, "user_id", "inner").select(
        "user_id",
        PARTITION_COL,
        "first_seen",
        age_days("min_t", "first_seen").alias("a_lo"),
        age_days("max_t", "first_seen").alias("a_hi"),
    )


def _span_ages_by_rider(spans: DataFrame, registry: DataFrame, known: WindowSpec) -> DataFrame:
    """Spans with the ages of both ends; first-seen is the earliest over the registry and the rider's spans in ``known``.

    The spans bring their riders' times along, so the trips behind them are read once.
    """
    reg = registry.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("first_timestamp").alias("reg_first"))
    return (
        spans.withColumn("trip_first", F.min("min_t").over(known))
        .join(reg, "user_id", "left")
        .withColumn("first_seen", F.least("trip_first", "reg_first"))
        .select(
            "user_id",
            PARTITION_COL,
            "first_seen",
            age_days("min_t", "first_seen").alias("a_lo"),
            age_days("max_t", "first_seen").alias("a_hi"),
        )
    )


def span_ages_over_all(spans: DataFrame, registry: DataFrame) -> DataFrame:
    """As :func:`span_ages`, with first-seen over the registry and all ``spans``."""
    return _span_ages_by_rider(spans, registry, Window.partitionBy("user_id"))


def span_ages_as_of(spans: DataFrame, registry: DataFrame) -> DataFrame:
    """As :func:`span_ages`, but first-seen is what was known when each day was filed.

    For a span filed on ``S`` the first-seen time is the earliest over the
    registry and the rider's trips filed on or before ``S`` (a running
    minimum over the rider's days), which is what a day-by-day run sees.
    """
    return _span_ages_by_rider(spans, registry, Window.partitionBy("user_id").orderBy(PARTITION_COL))


def returners(aged: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """(start_date, user_id, horizon): rides filed on start_date at an age of exactly horizon."""
    hs = check_horizons(horizons, allowed=horizons)
    age = F.explode(F.array_distinct(F.array("a_lo", "a_hi"))).alias("horizon")
    return (
        aged.select(PARTITION_COL, "user_id", age)
        .where(F.col("horizon").isin(hs))
        .select(PARTITION_COL, "user_id", F.col("horizon").cast("int").alias("horizon"))
        .distinct()
    )


def flags(returned: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per (user_id, start_date D): one 0/1 column per horizon N, set by a return filed on D + N."""
    day = F.date_sub(F.col(PARTITION_COL), F.col("horizon")).alias(PARTITION_COL)
    return (
        returned.select("user_id", day, "horizon")
        .groupBy("user_id", PARTITION_COL)
        .agg(
            *[
                F.max(F.when(F.col("horizon") == n, 1).otherwise(0)).alias(FLAG(n))
                for n in horizons
            ]
        )
    )


def attach_flags(rows: DataFrame, flag_rows: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Left-join per-rider-day flags onto rows keyed by (user_id, start_date); missing means 0.

    A NULL rider never matches (plain equality), so its rows get zeros.
    """
    out = rows.join(flag_rows, ["user_id", PARTITION_COL], "left")
    for n in horizons:
        out = out.withColumn(FLAG(n), F.coalesce(F.col(FLAG(n)), F.lit(0)).cast("int"))
    return out


def retention_table(trips: DataFrame, registry: DataFrame, as_of_filing: bool = False) -> DataFrame:
    """The final retention table: daily summary rows with strict 1-, 3- and 7-day flags.

    ``as_of_filing`` chooses first-seen as known on each filed day (what a
    day-by-day run computes) instead of over all data; both agree whenever
    every trip is filed on its own UTC start date.
    """
    spans = rider_day_spans(trips)
    aged = (span_ages_as_of if as_of_filing else span_ages_over_all)(spans, registry)
    out = attach_flags(daily_summary(trips), flags(returners(aged)))
    return out.select(*RETENTION.fieldNames())


def user_flags(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (start_date, user_id) the rider was active, with the strict flags."""
    spans = rider_day_spans(trips)
    aged = span_ages_over_all(spans, registry)
    rider_days = trips.where(F.col("user_id").isNotNull()).select(PARTITION_COL, "user_id").distinct()
    out = attach_flags(rider_days, flags(returners(aged)))
    return out.select(PARTITION_COL, "user_id", *[FLAG(n) for n in HORIZONS])


def day_returners(day_trips: DataFrame, registry: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """(start_date, user_id, horizon) for one filed day, against a registry that already includes it.

    The registry job runs before the stages, so each rider's first-seen time
    is read straight from the snapshot: the day's compact spans join it once
    for all horizons (no regrouping of the whole registry).
    """
    known = registry.where(F.col("user_id").isNotNull() & F.col("first_timestamp").isNotNull()).select(
        "user_id", F.col("first_timestamp").alias("first_seen")
    )
    return returners(span_ages(rider_day_spans(day_trips), known), horizons)


def extend_stage(previous: DataFrame, returned: DataFrame, horizon: int) -> DataFrame:
    """Stage ``horizon``: the previous stage's rows of day P - horizon, with its own flag set.

    ``returned`` holds the returners of day P (see :func:`day_returners`).
    Earlier flags are kept; flags of later horizons stay 0. ``previous`` may
    be daily summary rows (no flag columns yet) for the first stage.
    """
    check_horizons([horizon])
    rows = previous
    for n in HORIZONS:
        if FLAG(n) not in rows.columns:
            rows = rows.withColumn(FLAG(n), F.lit(0))
    hit = (
        returned.where(F.col("horizon") == horizon)
        .select("user_id")
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    out = lookup_join(rows, hit, "user_id", hot=spread_nulls(rows.sparkSession)).withColumn(
        FLAG(horizon), F.coalesce(F.col("__hit"), F.lit(0)).cast("int")
    )
    return out.select(*RETENTION.fieldNames())

# DuckDB reference queries (views: trips, user_registry).
RETURNING_USERS_SQL = (
    "WITH " + TRIPS_CTE_SQL + " SELECT DISTINCT start_date, user_id, CAST(age AS INTEGER) AS horizon "
    "FROM aged WHERE age IN (1, 3, 7)"
)

_FLAGS_SQL = ", ".join(
    f"CAST(EXISTS (SELECT 1 FROM aged a WHERE a.user_id = d.user_id AND a.age = {n} "
    f"AND a.start_date = d.start_date + {n}) AS INTEGER) AS retention_{n}"
    for n in HORIZONS
)

RETENTION_BACKFILL_SQL = (
    "WITH " + TRIPS_CTE_SQL + ", daily AS (SELECT start_date, user_id, subscriber_type, "
    "start_station_id, end_station_id, zip_code, avg(duration_sec) AS avg_duration_sec "
    "FROM trips GROUP BY ALL) SELECT d.*, " + _FLAGS_SQL + " FROM daily d"
)

RETENTION_USER_FLAGS_SQL = (
    "WITH " + TRIPS_CTE_SQL + ", d AS (SELECT DISTINCT start_date, user_id FROM trips "
    "WHERE user_id IS NOT NULL) SELECT d.start_date, d.user_id, " + _FLAGS_SQL + " FROM d"
)

# DuckDB: ages with first-seen as known on each filing day: for a trip filed on
# day S, the earliest time over the registry and the rider's trips filed on or
# before S (defines the CTEs parsed, reg, daymin, cum and aged).
_TS_SQL = PARSE_INSTANT_SQL.format(col="start_timestamp")
_REG_TS_SQL = PARSE_INSTANT_SQL.format(col="first_timestamp")
AS_FILED_CTE_SQL = (
    f"parsed AS (SELECT *, {_TS_SQL} AS ts FROM trips), "
    f"reg AS (SELECT user_id, min({_REG_TS_SQL}) AS rts FROM user_registry WHERE user_id IS NOT NULL GROUP BY 1), "
    "daymin AS (SELECT user_id, start_date, min(ts) AS m FROM parsed WHERE user_id IS NOT NULL GROUP BY 1, 2), "
    "cum AS (SELECT user_id, start_date, min(m) OVER (PARTITION BY user_id ORDER BY start_date "
    "ROWS UNBOUNDED PRECEDING) AS cm FROM daymin), "
    "aged AS (SELECT p.user_id, p.start_date, "
    + AGE_DAYS_SQL.format(ts="p.ts", first="coalesce(least(c.cm, r.rts), c.cm, r.rts)")
    + " AS age FROM parsed p JOIN cum c ON p.user_id = c.user_id AND p.start_date = c.start_date "
    "LEFT JOIN reg r ON r.user_id = p.user_id)"
)

RETENTION_AS_FILED_SQL = (
    "WITH " + AS_FILED_CTE_SQL + ", daily AS (SELECT start_date, user_id, subscriber_type, "
    "start_station_id, end_station_id, zip_code, avg(duration_sec) AS avg_duration_sec "
    "FROM trips GROUP BY ALL) SELECT d.*, " + _FLAGS_SQL + " FROM daily d"
)
