"""Cohort sizes and cohort retention rates, exact and sketch-based.

A cohort is the riders (non-NULL id, known first-seen) whose first-seen
instant falls on the same UTC date. Three rules say when a rider counts as
retained at horizon N:

* ``strict``   a trip filed on cohort_date + N at an age of exactly N
               (the flag rule of the retention table, read per cohort);
* ``elapsed``  a trip at an age of exactly N, whatever day it was filed;
* ``calendar`` any trip filed on cohort_date + N, whatever its age.

A rate is NULL until ``as_of`` reaches the last day that could still change
it, so young cohorts do not read as churn.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocohort.functions.time import TRIPS_CTE_SQL, age_days, utc_date
from velocohort.operators.retention import (
    check_horizons,
    rider_day_spans,
    rider_first_seen,
    span_ages,
)
from velocohort.sources.schemas import HORIZONS, PARTITION_COL

RULES = ("strict", "elapsed", "calendar")


def cohort_members(first_seen: DataFrame, *more: str) -> DataFrame:
    """(user_id, first_seen, cohort_date) for riders with a first-seen instant, and the columns ``more``."""
    return first_seen.select("user_id", "first_seen", utc_date("first_seen").alias("cohort_date"), *more)


def cohort_sizes(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """(cohort_date, cohort_size): riders first seen on each UTC date."""
    members = cohort_members(rider_first_seen(registry, rider_day_spans(trips)))
    return members.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))


def _exact_age_returns(
    spans: DataFrame, first_seen: DataFrame, horizons: Sequence[int], on_cohort_day: bool = True
) -> DataFrame:
    """(cohort_date, horizon, user_id) per ride at an age of exactly a horizon; riders may repeat.

    ``on_cohort_day`` keeps only rides filed on cohort_date + horizon. The cohort date follows
    from the first-seen time that the ages need anyway, so riders are joined once.
    """
    age = F.explode(F.array_distinct(F.array("a_lo", "a_hi"))).alias("horizon")
    aged = span_ages(spans, first_seen.select("user_id", "first_seen")).select(
        "user_id", PARTITION_COL, utc_date("first_seen").alias("cohort_date"), age
    )
    hits = aged.where(F.col("horizon").isin(list(horizons))).withColumn("horizon", F.col("horizon").cast("int"))
    if on_cohort_day:
        hits = hits.where(F.col(PARTITION_COL) == F.date_add("cohort_date", F.col("horizon")))
    return hits.select("cohort_date", "horizon", "user_id")


def _retained_members(
    trips: DataFrame, spans: DataFrame, members: DataFrame, horizons: list[int], rule: str
) -> DataFrame:
    """Distinct (cohort_date, horizon, user_id) of retained riders under ``rule``."""
    if rule != "calendar":
        return _exact_age_returns(spans, members, horizons, rule == "strict").distinct()
    rider_days = trips.where(F.col("user_id").isNotNull()).select("user_id", PARTITION_COL).distinct()
    horizon = F.datediff(F.col(PARTITION_COL), F.col("cohort_date")).alias("horizon")
    # Rider-days are distinct, so each rider meets each horizon once.
    return rider_days.join(members, "user_id").select("cohort_date", horizon, "user_id").where(F.col("horizon").isin(horizons))


def _ready(rule: str, as_of) -> F.Column:
    """True once ``as_of`` has reached the last day that can still change the rate."""
    lag = F.col("horizon") + (1 if rule == "elapsed" else 0)
    return F.lit(as_of) >= F.date_add(F.col("cohort_date"), lag)


def _resolve_as_of(trips: DataFrame, as_of):
    if as_of is None:
        as_of = trips.agg(F.max(PARTITION_COL)).first()[0]
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def _cohort_horizons(sizes: DataFrame, horizons: list[int]) -> DataFrame:
    """Each cohort once per horizon: a literal array exploded, no join needed."""
    return sizes.withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons])))


def retention_rates(
    trips: DataFrame,
    registry: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    rule: str = "strict",
    as_of=None,
) -> DataFrame:
    """(cohort_date, horizon, cohort_size, retained_users, retention_rate) per cohort and horizon.

    ``as_of`` defaults to the latest filed day in ``trips``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    hs = check_horizons(horizons, allowed=sorted(set(horizons) | set(HORIZONS)))
    as_of = _resolve_as_of(trips, as_of)
    spans = rider_day_spans(trips)
    return rates_from_spans(spans, rider_first_seen(registry, spans), hs, rule, as_of, trips)


def rates_from_spans(
    spans: DataFrame,
    first_seen: DataFrame,
    horizons: Sequence[int],
    rule: str,
    as_of,
    trips: DataFrame | None = None,
) -> DataFrame:
    """Cohort rates from rider-day spans and first-seen times (``trips`` needed for ``calendar``)."""
    hs = [int(h) for h in horizons]
    members = cohort_members(first_seen)
    sizes = members.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        _retained_members(trips, spans, members, hs, rule)
        .groupBy("cohort_date", "horizon")
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    out = _cohort_horizons(sizes, hs).join(retained, ["cohort_date", "horizon"], "left")
    retained_users = F.coalesce(F.col("retained_users"), F.lit(0)).cast("long")
    return out.select(
        "cohort_date",
        F.col("horizon").cast("int").alias("horizon"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        retained_users.alias("retained_users"),
        F.when(_ready(rule, as_of), retained_users / F.col("cohort_size"))
        .cast("double")
        .alias("retention_rate"),
    )


COHORT_STATUS = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("cohort_date", T.DateType())]
    + [T.StructField(f"r{n}", T.IntegerType()) for n in HORIZONS]
)
COHORT_COUNTS = T.StructType(
    [
        T.StructField("cohort_date", T.DateType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("cohort_size", T.LongType()),
        T.StructField("retained_users", T.LongType()),
    ]
)


def cohort_status(spans: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per rider with a first-seen time: cohort_date and a strict 0/1 return per horizon.

    Further columns of ``first_seen`` are kept. Riders are joined once, and the
    aggregate after the join needs no further shuffle.
    """
    members = cohort_members(first_seen, *[c for c in first_seen.columns if c not in ("user_id", "first_seen")])
    aged = members.join(spans, "user_id", "left")
    low, high = age_days("min_t", "first_seen"), age_days("max_t", "first_seen")

    def returned(n: int) -> F.Column:
        hit = (F.col(PARTITION_COL) == F.date_add("cohort_date", n)) & ((low == n) | (high == n))
        return F.max(F.when(hit, 1).otherwise(0)).cast("int").alias(f"r{n}")

    kept = [c for c in members.columns if c != "first_seen"]
    return aged.groupBy(*kept).agg(*[returned(n) for n in HORIZONS])


def counts_from_status(status: DataFrame) -> DataFrame:
    """(cohort_date, horizon, cohort_size, retained_users) from per-rider cohort status."""
    per_cohort = status.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("cohort_size"), *[F.sum(f"r{n}").alias(f"r{n}") for n in HORIZONS]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("horizon"), F.col(f"r{n}").alias("retained")) for n in HORIZONS]
    )
    return per_cohort.select("cohort_date", "cohort_size", F.explode(pairs).alias("p")).select(
        "cohort_date",
        F.col("p.horizon").cast("int").alias("horizon"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("p.retained").cast("long").alias("retained_users"),
    )


def rates_from_counts(counts: DataFrame, rule: str, as_of) -> DataFrame:
    """Add ``retention_rate`` to stored counts: NULL until ``as_of`` reaches the horizon."""
    return counts.select(
        "cohort_date",
        "horizon",
        "cohort_size",
        "retained_users",
        F.when(_ready(rule, as_of), F.col("retained_users") / F.col("cohort_size"))
        .cast("double")
        .alias("retention_rate"),
    )


# HyperLogLog sketch size (log2 of buckets): 2^16 buckets give ~0.4% relative
# standard error, so a 5% bound holds with a wide margin, and small cohorts
# are counted almost exactly.
SKETCH_LG_K = 16


def approx_cohort_sizes(trips: DataFrame, registry: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(cohort_date, cohort_size_est) from mergeable HLL sketches of each cohort's riders.

    The sketches are bounded in size (2^lg_k registers) whatever the cohort,
    and can be stored and unioned across runs with ``hll_union_agg``.
    """
    members = cohort_members(rider_first_seen(registry, rider_day_spans(trips)))
    return members.groupBy("cohort_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("cohort_size_est")
    )


def approx_retention_rates(
    trips: DataFrame,
    registry: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    as_of=None,
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """(cohort_date, horizon, retention_rate_est): strict rates with estimated returners.

    No distinct step runs over retained riders; each (cohort, horizon) keeps
    one bounded sketch. Cohort sizes are plain counts: their riders are unique already. The rate is NULL exactly where the exact rate is.
    """
    hs = check_horizons(horizons)
    as_of = _resolve_as_of(trips, as_of)
    spans = rider_day_spans(trips)
    members = cohort_members(rider_first_seen(registry, spans))
    sizes = members.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    hits = (
        _exact_age_returns(spans, members, hs)
        .groupBy("cohort_date", "horizon")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("retained_est"))
    )
    out = _cohort_horizons(sizes, hs).join(hits, ["cohort_date", "horizon"], "left")
    est = F.least(F.coalesce(F.col("retained_est"), F.lit(0)) / F.col("cohort_size"), F.lit(1.0))
    return out.select(
        "cohort_date",
        F.col("horizon").cast("int").alias("horizon"),
        F.when(_ready("strict", as_of), est).cast("double").alias("retention_rate_est"),
    )


# DuckDB reference queries (views: trips, user_registry).
COHORT_SIZES_SQL = (
    "WITH " + TRIPS_CTE_SQL + " SELECT CAST(first_seen AS DATE) AS cohort_date, "
    "count(*) AS cohort_size FROM first_seen GROUP BY 1"
)

_RETAINED_SQL = {
    "strict": "a.age = h.horizon AND a.start_date = c.cohort_date + h.horizon",
    "elapsed": "a.age = h.horizon",
    "calendar": "a.start_date = c.cohort_date + h.horizon",
}
# The calendar rule counts any trip filed on the day, even one whose time does not parse.
_RETAINED_FROM_SQL = {
    "strict": "aged",
    "elapsed": "aged",
    "calendar": "(SELECT start_date, user_id, NULL AS age FROM trips)",
}

# DuckDB reference for retention_rates per rule; replace ``{as_of}`` with a
# YYYY-MM-DD date before running.
RETENTION_RATES_SQL = {
    rule: (
        "WITH " + TRIPS_CTE_SQL + ", cohort AS (SELECT user_id, CAST(first_seen AS DATE) AS cohort_date "
        "FROM first_seen), sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohort GROUP BY 1), "
        "h AS (SELECT unnest([1, 3, 7]) AS horizon), "
        "ret AS (SELECT c.cohort_date, h.horizon, count(DISTINCT c.user_id) AS n "
        f"FROM cohort c JOIN {_RETAINED_FROM_SQL[rule]} a ON a.user_id = c.user_id, h "
        f"WHERE {_RETAINED_SQL[rule]} GROUP BY 1, 2) "
        "SELECT s.cohort_date, CAST(h.horizon AS INTEGER) AS horizon, "
        "CAST(s.cohort_size AS BIGINT) AS cohort_size, "
        "CAST(coalesce(r.n, 0) AS BIGINT) AS retained_users, "
        "CASE WHEN DATE '{as_of}' >= s.cohort_date + "
        + ("h.horizon + 1" if rule == "elapsed" else "h.horizon")
        + " THEN coalesce(r.n, 0) / s.cohort_size END AS retention_rate "
        "FROM sizes s, h LEFT JOIN ret r ON r.cohort_date = s.cohort_date AND r.horizon = h.horizon"
    )
    for rule in RULES
}
