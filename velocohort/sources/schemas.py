"""Declared schemas and named column sets.

Every read uses one of these schemas: no inference pass over the data, and a
column that happens to be NULL for a whole day keeps its type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, D, B, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

# Grouping key of the daily summary: rider and route.
KEYS = ["user_id", "subscriber_type", "start_station_id", "end_station_id", "zip_code"]

HORIZONS = (1, 3, 7)

PARTITION_COL = "start_date"

# Named column lists (the trip, user and station sets), in output order.
COLUMN_SETS: dict[str, list[str]] = {
    "trip": [
        "user_id",
        "subscriber_type",
        "duration_sec",
        "start_station_id",
        "zip_code",
        "end_station_id",
        "start_timestamp",
    ],
    "user": ["user_id", "start_timestamp"],
    "station": ["station_id", "name"],
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A raw trip record as the feed delivers it (the trip log's stored columns).
TRIP_RECORD = _struct(
    [
        ("trip_id", B),
        ("user_id", S),
        ("subscriber_type", S),
        ("duration_sec", D),
        ("start_station_id", S),
        ("zip_code", S),
        ("end_station_id", S),
        ("start_timestamp", S),
        ("end_timestamp", S),
        ("bike_id", B),
        ("start_date", T.DateType()),
        ("ingested_at", T.TimestampType()),
    ]
)

# The seven trip columns as text, before the start time is parsed.
TRIP_TEXT = _struct([(c, D if c == "duration_sec" else S) for c in COLUMN_SETS["trip"]])

# A scanned trip: the seven columns with a parsed start instant, plus the day folder.
TRIP = _struct(
    [(c, D if c == "duration_sec" else S) for c in COLUMN_SETS["trip"][:-1]]
    + [("start_timestamp", T.TimestampType()), ("start_date", T.DateType())]
)

STATION = _struct([("station_id", S), ("name", S)])

# Stored registry rows keep the time as text; readers parse it.
REGISTRY_TEXT = _struct([("user_id", S), ("first_timestamp", S)])
REGISTRY = _struct([("user_id", S), ("first_timestamp", T.TimestampType())])
REGISTRY_DAY = T.StructType([T.StructField(PARTITION_COL, T.DateType()), *REGISTRY.fields])

DAILY = _struct(
    [("start_date", T.DateType())] + [(k, S) for k in KEYS] + [("avg_duration_sec", D)]
)

RETENTION = T.StructType(
    DAILY.fields + [T.StructField(f"retention_{n}", I, True) for n in HORIZONS]
)

# A trip-log record that landed as a JSON line, with its file.
LANDED_RECORD = T.StructType([*TRIP_RECORD.fields, T.StructField("file_name", S)])

# A parsed landing line.
LANDED_TRIP = _struct(
    [
        ("start_date", T.DateType()),
        ("file_name", S),
        ("trip_id", B),
        ("user_id", S),
        ("subscriber_type", S),
        ("duration_sec", D),
        ("start_station_id", S),
        ("zip_code", S),
        ("end_station_id", S),
        ("start_timestamp", T.TimestampType()),
        ("bike_id", B),
    ]
)

LINE_COUNTS = _struct(
    [
        ("start_date", T.DateType()),
        ("file_name", S),
        ("valid_lines", B),
        ("quarantined_lines", B),
    ]
)

QUARANTINE = _struct(
    [
        ("start_date", T.DateType()),
        ("file_name", S),
        ("received_at", T.TimestampType()),
        ("line", S),
    ]
)


def project_column_set(df: DataFrame, name: str, sets: Mapping[str, Sequence[str]] = COLUMN_SETS) -> DataFrame:
    """Select the list ``name`` of ``sets``, in the list's order. An unknown name raises ``KeyError``."""
    if name not in sets:
        raise KeyError(f"unknown column set {name!r}; known: {sorted(sets)}")
    return df.select(*sets[name])

