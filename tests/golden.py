"""A small hand-built trip log (made up for the tests) that pins the retention rule.

Riders: u1 returns at exactly 86,400 s and on days 3 and 7; u2 returns the
next calendar day at 86,399 s (age 0); u3 returns at age 1 two calendar days
later; u4 is like u3 but also rides on the day between; u5 has a NULL zip
code, a NULL duration and two qualifying trips on day 3; u6 has only a NULL
duration; u7 returns across a month boundary; the NULL rider never matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velocohort.sources.schemas import TRIP_RECORD

# user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id, start_timestamp
ROWS = [
    ("u1", "Subscriber", 600, "1", "02139", "2", "2014-01-30T08:00:00"),
    ("u1", "Subscriber", 900, "1", "02139", "2", "2014-01-30T17:00:00"),
    ("u1", "Subscriber", 300, "2", "02139", "1", "2014-01-30T19:00:00"),
    ("u1", "Subscriber", 500, "1", "02139", "2", "2014-01-31T08:00:00"),
    ("u1", "Subscriber", 400, "1", "02139", "3", "2014-02-02T09:00:00"),
    ("u1", "Subscriber", 700, "1", "02139", "2", "2014-02-06T08:30:00"),
    ("u2", "Customer", 120, "3", "94107", "3", "2014-01-30T18:00:00"),
    ("u2", "Customer", 180, "3", "94107", "3", "2014-01-31T17:59:59"),
    ("u3", "Customer", 240, "2", "94110", "3", "2014-01-30T18:00:00"),
    ("u3", "Customer", 260, "2", "94110", "3", "2014-02-01T09:00:00"),
    ("u4", "Subscriber", 310, "1", "94103", "3", "2014-01-30T18:00:00"),
    ("u4", "Subscriber", 320, "1", "94103", "3", "2014-01-31T07:00:00"),
    ("u4", "Subscriber", 330, "1", "94103", "3", "2014-02-01T09:00:00"),
    ("u5", "Customer", 200, "3", None, "1", "2014-01-30T10:00:00"),
    ("u5", "Customer", None, "3", None, "1", "2014-01-30T11:00:00"),
    ("u5", "Customer", 210, "3", None, "1", "2014-02-02T10:30:00"),
    ("u5", "Customer", 230, "3", None, "1", "2014-02-02T15:00:00"),
    ("u6", "Customer", None, "2", "94105", "2", "2014-01-31T12:00:00"),
    ("u7", "Subscriber", 450, "2", "94102", "1", "2014-01-31T06:00:00"),
    ("u7", "Subscriber", 470, "2", "94102", "1", "2014-02-01T06:30:00"),
    (None, "Customer", 100, "1", None, "1", "2014-01-30T12:00:00"),
    (None, "Customer", 110, "1", None, "1", "2014-01-31T13:00:00"),
]

# start_date, user_id, subscriber_type, start_station_id, end_station_id, zip_code,
# avg_duration_sec, retention_1, retention_3, retention_7
FINAL = [
    ("2014-01-30", "u1", "Subscriber", "1", "2", "02139", 750.0, 1, 1, 1),
    ("2014-01-30", "u1", "Subscriber", "2", "1", "02139", 300.0, 1, 1, 1),
    ("2014-01-30", "u2", "Customer", "3", "3", "94107", 120.0, 0, 0, 0),
    ("2014-01-30", "u3", "Customer", "2", "3", "94110", 240.0, 0, 0, 0),
    ("2014-01-30", "u4", "Subscriber", "1", "3", "94103", 310.0, 0, 0, 0),
    ("2014-01-30", "u5", "Customer", "3", "1", None, 200.0, 0, 1, 0),
    ("2014-01-30", None, "Customer", "1", "1", None, 100.0, 0, 0, 0),
    ("2014-01-31", "u1", "Subscriber", "1", "2", "02139", 500.0, 0, 0, 0),
    ("2014-01-31", "u2", "Customer", "3", "3", "94107", 180.0, 0, 0, 0),
    ("2014-01-31", "u4", "Subscriber", "1", "3", "94103", 320.0, 1, 0, 0),
    ("2014-01-31", "u6", "Customer", "2", "2", "94105", None, 0, 0, 0),
    ("2014-01-31", "u7", "Subscriber", "2", "1", "94102", 450.0, 1, 0, 0),
    ("2014-01-31", None, "Customer", "1", "1", None, 110.0, 0, 0, 0),
    ("2014-02-01", "u3", "Customer", "2", "3", "94110", 260.0, 0, 0, 0),
    ("2014-02-01", "u4", "Subscriber", "1", "3", "94103", 330.0, 0, 0, 0),
    ("2014-02-01", "u7", "Subscriber", "2", "1", "94102", 470.0, 0, 0, 0),
    ("2014-02-02", "u1", "Subscriber", "1", "3", "02139", 400.0, 0, 0, 0),
    ("2014-02-02", "u5", "Customer", "3", "1", None, 220.0, 0, 0, 0),
    ("2014-02-06", "u1", "Subscriber", "1", "2", "02139", 700.0, 0, 0, 0),
]


def records(spark: SparkSession, rows=ROWS) -> DataFrame:
    """The rows as raw trip-log records filed under the date of their start time."""
    out = []
    for i, (u, s, d, a, z, b, ts) in enumerate(rows):
        day = dt.date.fromisoformat(ts[:10]) if ts and ts[:4].isdigit() else dt.date(2014, 1, 30)
        ingested = dt.datetime(2014, 3, 1, 0, 0, i)
        out.append((i + 1, u, s, None if d is None else float(d), a, z, b, ts, None, 7, day, ingested))
    return spark.createDataFrame(out, TRIP_RECORD)
