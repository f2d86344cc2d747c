"""The first-seen registry: the earliest ride of every rider, as versioned snapshots.

The registry remembers where its times come from. ``days/`` holds each rider's earliest
time in every filed day, as a table by day; a snapshot ``version=K`` is the minimum over
these and the riders known before the first day. So days can be merged in any order, more
than once, or be taken back, and always end in the same registry.

A snapshot is complete once Spark has written its ``_SUCCESS`` marker. Readers take the
highest complete version, a rerun never overwrites what it reads, and every earlier version
stays readable. A small file beside the versions notes which days, and which writes of them,
a snapshot holds; so the usual next day is folded into the newest snapshot alone.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession

from velocohort.functions.time import parse_instant
from velocohort.operators.registry import earliest, first_seen_by_day, first_seen_from_trips
from velocohort.sources import files, tables
from velocohort.sources.schemas import REGISTRY, REGISTRY_DAY, REGISTRY_TEXT

_VERSION = re.compile(r"^version=(\d+)$")
SUCCESS = "_SUCCESS"


def versions(spark: SparkSession, root: str) -> list[int]:
    """All version numbers present under ``root``, complete or not, ascending."""
    return sorted(int(m[1]) for m in map(_VERSION.match, files.child_dirs(spark, root)) if m)


def version_path(root: str, version: int) -> str:
    """Folder of snapshot ``version`` under ``root``."""
    return files.join(root, f"version={version}")


def days_root(root: str) -> str:
    """The table of each rider's earliest time per filed day."""
    return files.join(root, "days")


def latest_complete(spark: SparkSession, root: str) -> int | None:
    """The newest complete version; None when there is none."""
    for v in reversed(versions(spark, root)):
        if files.exists(spark, files.join(version_path(root, v), SUCCESS)):
            return v
    return None


def _contents(spark: SparkSession, root: str, version: int | None) -> tuple[int | None, dict[dt.date, str]]:
    """The version that holds the riders from before the first day, and the days folded into ``version``."""
    path = files.join(root, "_folded", str(version))
    if version is None or not files.exists(spark, path):
        return version, {}
    noted = json.loads(files.read_text(spark, path))
    return noted["base"], {dt.date.fromisoformat(d): f for d, f in noted["days"].items()}


def _snapshot(spark: SparkSession, root: str, version: int | None, fmt: str) -> DataFrame:
    if version is None:
        return tables.empty(spark, REGISTRY)
    return spark.read.schema(REGISTRY).format(fmt).load(version_path(root, version)).select(*REGISTRY.fieldNames())


def read(spark: SparkSession, root: str, fmt: str = "parquet", through: dt.date | None = None) -> DataFrame:
    """The newest complete snapshot; zero typed rows when there is none yet.

    ``through`` gives the registry as it stands without the days after that date.
    """
    newest = latest_complete(spark, root)
    stored = tables.stored_days(spark, days_root(root)) if through is not None else []
    if not stored or stored[-1] <= through:
        return _snapshot(spark, root, newest, fmt)
    base, _ = _contents(spark, root, newest)
    return earliest(_snapshot(spark, root, base, fmt), tables.read_days(spark, days_root(root), [d for d in stored if d <= through], REGISTRY_DAY, fmt))


def _next_version(spark: SparkSession, root: str) -> int:
    noted = map(int, files.child_names(spark, files.join(root, "_folded")))
    return max([0, *versions(spark, root), *noted]) + 1


def _write(df: DataFrame, root: str, fmt: str, version: int, base: int | None, days: dict[dt.date, str]) -> int:
    """Note what snapshot ``version`` will hold, then write it; so a complete one always has its note."""
    noted = {"base": base, "days": {d.isoformat(): f for d, f in days.items()}}
    files.write_text(df.sparkSession, files.join(root, "_folded", str(version)), json.dumps(noted))
    df.select(*REGISTRY.fieldNames()).write.mode("errorifexists").format(fmt).save(version_path(root, version))
    return version


def write(df: DataFrame, root: str, fmt: str = "parquet") -> int:
    """Start the registry from the riders ``df``, known before any day is merged; returns the version."""
    v = _next_version(df.sparkSession, root)
    return _write(df, root, fmt, v, v, {})


def fold(spark: SparkSession, root: str, fmt: str = "parquet", grown: bool = False) -> int:
    """Write the snapshot that holds all stored days; returns its version.

    Days that the newest snapshot lacks are added to it. If a day in it was written anew
    since, times may have risen, so all days are folded again; ``grown`` says that such
    days have only gained trips, which can lower times but never raise them.
    """
    stored = tables.valid_folders(spark, days_root(root)) or {}
    newest = latest_complete(spark, root)
    base, held = _contents(spark, root, newest)
    usable = all(d in stored and (grown or stored[d] == f) for d, f in held.items())
    start, days = (newest, [d for d in stored if held.get(d) != stored[d]]) if usable else (base, list(stored))
    rows = earliest(_snapshot(spark, root, start, fmt), tables.read_days(spark, days_root(root), days, REGISTRY_DAY, fmt))
    return _write(rows, root, fmt, _next_version(spark, root), base, stored)


def merge_days(trips: DataFrame, root: str, fmt: str = "parquet", days: list | None = None, grown: bool = False) -> int:
    """Put the filed days of scanned ``trips`` in place of what the registry held of them; returns the new version.

    ``days`` lists all days meant, so one that has no trips left is emptied; a single one
    must be the day of all ``trips``.
    """
    if days and len(days) == 1:
        tables.write_day(first_seen_from_trips(trips), days_root(root), days[0], fmt)
    else:
        tables.write_days(first_seen_by_day(trips), days_root(root), fmt, days=days)
    return fold(trips.sparkSession, root, fmt, grown)


def from_text(df: DataFrame) -> DataFrame:
    """A registry whose ``first_timestamp`` is still feed text -> parsed instants."""
    return df.select("user_id", parse_instant("first_timestamp").alias("first_timestamp"))


def read_text_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A registry export that stores times as text (the snapshot taken before the trip log)."""
    return from_text(spark.read.schema(REGISTRY_TEXT).format(fmt).load(path))
