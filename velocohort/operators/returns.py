"""How soon new riders come back, with those who joined too recently counted only as far as they can be judged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocohort.functions.time import DAY_MICROS, TRIPS_CTE_SQL, floor_div, utc_date
from velocohort.operators.retention import rider_day_spans, rider_first_seen, span_ages
from velocohort.sources.schemas import PARTITION_COL


def time_to_return(trips: DataFrame, registry: DataFrame, as_of=None) -> DataFrame:
    """(age_days, waiting_riders, returned_riders, returned_share): a survival curve of the first return.

    Riders first seen since the log began wait until their first ride at an age of a day
    or more. At each age only riders whose day of that age is over by the end of ``as_of``
    (default: the last filed day) are compared, so recent riders do not pull the share down.
    """
    first_day, last_day = trips.agg(F.min(PARTITION_COL), F.max(PARTITION_COL)).first()
    spans = rider_day_spans(trips)
    first_seen = rider_first_seen(registry, spans)
    age = F.explode(F.array("a_lo", "a_hi")).alias("age")
    back = span_ages(spans, first_seen).select("user_id", age).where("age >= 1").groupBy("user_id").agg(F.min("age").alias("back"))
    end = (F.unix_date(F.lit(as_of or last_day).cast("date")) + 1).cast("long") * DAY_MICROS
    judged = floor_div(end - F.unix_micros("first_seen"), DAY_MICROS) - 1
    riders = first_seen.where(utc_date("first_seen") >= F.lit(first_day)).join(back, "user_id", "left")
    riders = riders.select(F.least("back", judged).alias("last"), (F.col("back") <= judged).alias("returned")).where("last >= 1")
    # One row for each age from here on, at most as many as the log has days.
    ends = riders.groupBy("last").agg(F.count("*").alias("riders"), F.count_if("returned").alias("returned"))
    ages = ends.agg(F.max("last").alias("most")).where("most is not null").select(F.explode(F.expr("sequence(1L, most)")).alias("last"))
    onwards = Window.orderBy("last").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    until = Window.orderBy("last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ages.join(ends, "last", "left").na.fill(0).withColumn("waiting", F.sum("riders").over(onwards))
    stay = F.product(1 - F.col("returned") / F.col("waiting")).over(until)
    return rows.select(
        F.col("last").cast("int").alias("age_days"),
        F.col("waiting").alias("waiting_riders"),
        F.col("returned").alias("returned_riders"),
        (1 - stay).alias("returned_share"),
    )


# DuckDB reference (views: trips, user_registry); {as_of} is a date.
TIME_TO_RETURN_SQL = (
    "WITH RECURSIVE " + TRIPS_CTE_SQL + ", new_riders AS (SELECT user_id, first_seen FROM first_seen "
    "WHERE CAST(first_seen AS DATE) >= (SELECT min(start_date) FROM trips)), "
    "ages AS (SELECT CAST(unnest(range(1, 400)) AS INTEGER) AS k), "
    "waiting AS (SELECT k, user_id, EXISTS (SELECT 1 FROM aged a WHERE a.user_id = r.user_id AND a.age = k) AS back FROM ages, new_riders r "
    "WHERE first_seen + to_days(k + 1) <= DATE '{as_of}' + INTERVAL 1 DAY "
    "AND NOT EXISTS (SELECT 1 FROM aged a WHERE a.user_id = r.user_id AND a.age BETWEEN 1 AND k - 1)), "
    "counts AS (SELECT k, count(*) AS waiting, count(*) FILTER (back) AS back FROM waiting GROUP BY k) "
    "SELECT k AS age_days, waiting AS waiting_riders, back AS returned_riders, "
    "1 - product(1 - back / waiting) OVER (ORDER BY k) AS returned_share FROM counts"
)
