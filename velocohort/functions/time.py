"""Instants and elapsed-day ages as built-in column expressions.

Trip feeds send wall-clock text in drifting ISO-8601 shapes. Every job reads
them through :func:`parse_instant`, so "what is a valid time" is decided in
one place and stays inside whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, 'T' or space, time, optional fraction, optional
# 'Z' or +hh:mm / -hh:mm offset. Anything else is not a time.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text to a TIMESTAMP instant; junk and impossible dates give NULL.

    Text without an offset is read as UTC whatever the session time zone is:
    a 'Z' is appended before the cast, so the result does not depend on
    ``spark.sql.session.timeZone``.
    """
    c = _col(c)
    # Once the shape matched, an offset is a trailing 'Z' or a sign six from the end.
    has_offset = c.endswith("Z") | (
        F.substring(c, -6, 1).isin("+", "-") & (F.substring(c, -3, 1) == F.lit(":"))
    )
    zoned = F.when(has_offset, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def floor_div(c: Column, divisor: int) -> Column:
    """Exact floor division of a LONG column by a positive constant (rounds toward -inf)."""
    d = F.lit(divisor)
    return ((c - F.pmod(c, d)) / d).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(_col(ts)), DAY_SECONDS).cast("int"))


def age_days(ts: Column | str, first: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``first`` to ``ts``: 86,399 s is 0, 86,400 s is 1, -1 s is -1."""
    return floor_div(F.unix_micros(_col(ts)) - F.unix_micros(_col(first)), DAY_MICROS)


# DuckDB form of parse_instant, for reference SQL over the same tables: the
# same accepted shapes, 'Z' appended when no offset is given, result as a
# UTC TIMESTAMP. ``{col}`` is the text column.
PARSE_INSTANT_SQL = (
    "CAST(CASE WHEN regexp_full_match({col}, "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} "
    "ELSE {col} || 'Z' END AS TIMESTAMPTZ) END AT TIME ZONE 'UTC' AS TIMESTAMP)"
)

# DuckDB: whole elapsed days between two UTC TIMESTAMPs.
AGE_DAYS_SQL = "CAST(floor((epoch_us({ts}) - epoch_us({first})) / 86400000000.0) AS BIGINT)"

# DuckDB reference CTEs shared by the rider-level reference queries: parsed
# trips, and each rider's first-seen time over the registry and all trips.
TRIPS_CTE_SQL = (
    "parsed AS (SELECT *, " + PARSE_INSTANT_SQL.format(col="start_timestamp") + " AS ts FROM trips), "
    "first_seen AS (SELECT user_id, min(ts) AS first_seen FROM ("
    "SELECT user_id, ts FROM parsed UNION ALL SELECT user_id, "
    + PARSE_INSTANT_SQL.format(col="first_timestamp")
    + " FROM user_registry) WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(ts) IS NOT NULL), "
    "aged AS (SELECT p.start_date, p.user_id, "
    + AGE_DAYS_SQL.format(ts="p.ts", first="f.first_seen")
    + " AS age, f.first_seen FROM parsed p JOIN first_seen f USING (user_id))"
)
