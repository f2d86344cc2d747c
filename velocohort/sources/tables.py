"""Day-partitioned tables: the trip log, the daily summary and the retention stages.

A table that this library writes keeps a day in ``<root>/start_date=YYYY-MM-DD/commit=<id>``.
New days are written beside the old ones. Then one small file in ``<root>/_commits`` names
the valid folder of every day, and so switches all days of the write at once. A job that
stops at any point leaves the table as it was before or as it is after, and readers never
see half a write. Replaced folders stay until the deployment removes them (see :func:`replaced`).

A table without commits, such as a trip log filed by other systems, holds its files
directly in the day folders. A day that was never written reads as zero rows with the
declared types; any other read error propagates.

``by`` names the day folders where a deployment calls them something else than
``start_date``. It concerns the folders only: rows always carry ``start_date``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocohort.sources import files
from velocohort.sources.schemas import PARTITION_COL

DateLike = dt.date | str
COMMIT, COMMITS = "commit", "_commits"
#: The files of a day written before the table had commits.
PLAIN = "part-*"


def as_date(d: DateLike) -> dt.date:
    """A date from a ``date`` or a YYYY-MM-DD string."""
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def day_folder(root: str, day: DateLike, by: str = PARTITION_COL) -> str:
    """The leaf folder of one day under a partitioned table."""
    return files.join(root, f"{by}={as_date(day).isoformat()}")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Zero rows with the given types (used when a partition or table is missing)."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(0).select(*columns).limit(0)  # Known to be empty before it runs, so it costs no task.


def valid_folders(spark: SparkSession, root: str) -> dict[dt.date, str] | None:
    """The valid folder of each day by the newest commit ("" for an empty day); None for a table without commits.

    A commit file that was cut off while it was written does not count.
    """
    for name in sorted(files.child_names(spark, files.join(root, COMMITS)), reverse=True):
        try:
            return {as_date(d): f for d, f in json.loads(files.read_text(spark, files.join(root, COMMITS, name))).items()}
        except json.JSONDecodeError:
            continue
    return None


def commit(spark: SparkSession, root: str, changes: dict[dt.date, str | None]) -> None:
    """Switch days to new folders in one step; a day given as None leaves the table."""
    folders = {**(valid_folders(spark, root) or {}), **changes}
    names = files.child_names(spark, files.join(root, COMMITS))
    number = max((int(n) for n in names if n.isdigit()), default=0) + 1
    text = json.dumps({d.isoformat(): f for d, f in sorted(folders.items()) if f is not None})
    files.write_text(spark, files.join(root, COMMITS, f"{number:010d}"), text)


def _open(spark: SparkSession, root: str, by: str) -> None:
    """Make ``root`` a table with commits, before anything new is written to it."""
    if valid_folders(spark, root) is None:
        commit(spark, root, dict.fromkeys(_day_folders(spark, root, by), PLAIN))


def _new_id() -> str:
    return f"c{uuid.uuid4().hex[:12]}"


def replaced(spark: SparkSession, root: str, by: str = PARTITION_COL) -> list[str]:
    """Folders of ``root`` that no day uses any more, for the deployment's own clean-up while no job runs."""
    valid = valid_folders(spark, root) or {}
    days = _day_folders(spark, root, by) if valid else []
    return [
        files.join(day_folder(root, d, by), name)
        for d in days
        for name in files.child_dirs(spark, day_folder(root, d, by))
        if name.startswith(f"{COMMIT}=") and valid.get(d) != name
    ]


def _load(spark: SparkSession, root: str, paths: str | list[str], schema: T.StructType, fmt: str, by: str) -> DataFrame:
    """Rows of ``paths``, parts of the table ``root``, with the day from the folder names as ``start_date``."""
    stored = T.StructType([T.StructField(by, f.dataType) if f.name == PARTITION_COL else f for f in schema.fields])
    df = spark.read.schema(stored).format(fmt).option("basePath", root).load(paths)
    return df.select(*[F.col(by if c == PARTITION_COL else c).alias(c) for c in schema.fieldNames()])


def _read(spark: SparkSession, root: str, schema: T.StructType, fmt: str, by: str, days: Iterable[dt.date] | None) -> DataFrame:
    """Rows of ``days`` (None: of all days)."""
    valid = valid_folders(spark, root)
    if valid is not None:
        chosen = valid if days is None else [d for d in days if d in valid]
        paths = [files.join(day_folder(root, d, by), valid[d]) for d in chosen if valid[d]]
    else:
        paths = [p for p in ([root] if days is None else [day_folder(root, d, by) for d in days]) if files.exists(spark, p)]
    # Days from before the first commit lie one level higher, which one scan cannot mix.
    older = [p for p in paths if p.endswith(PLAIN)]
    parts = [_load(spark, root, p, schema, fmt, by) for p in (older, [p for p in paths if p not in set(older)]) if p]
    return reduce(DataFrame.unionByName, parts) if parts else empty(spark, schema)


def read_day(
    spark: SparkSession, root: str, day: DateLike, schema: T.StructType, fmt: str = "parquet", by: str = PARTITION_COL
) -> DataFrame:
    """One day of a partitioned table, from its own folder; ``schema`` includes ``start_date``."""
    return _read(spark, root, schema, fmt, by, [as_date(day)])


def read_all(
    spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet", by: str = PARTITION_COL
) -> DataFrame:
    """Every day of a partitioned table; a missing root gives zero typed rows."""
    return _read(spark, root, schema, fmt, by, None)


def read_days(
    spark: SparkSession, root: str, days: Iterable[dt.date], schema: T.StructType, fmt: str = "parquet", by: str = PARTITION_COL
) -> DataFrame:
    """Some days of a partitioned table; no other folder is listed."""
    return _read(spark, root, schema, fmt, by, days)


def read_range(
    spark: SparkSession,
    root: str,
    first: DateLike,
    last: DateLike,
    schema: T.StructType,
    fmt: str = "parquet",
    by: str = PARTITION_COL,
) -> DataFrame:
    """Days ``first`` to ``last`` inclusive, pruned to those folders by the partition filter."""
    return read_all(spark, root, schema, fmt, by).where(
        F.col(PARTITION_COL).between(F.lit(as_date(first)), F.lit(as_date(last)))
    )


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Adaptive execution splits a partition larger than the advisory size and
    merges small ones, so each task writes a few day folders of sensible
    size instead of every task writing a small file into every day.
    """
    return df.hint("rebalance", *cols)


def write_day(df: DataFrame, root: str, day: DateLike, fmt: str = "parquet", by: str = PARTITION_COL) -> None:
    """Replace one day with ``df`` (which may be empty: the day then ends empty)."""
    spark, d = df.sparkSession, as_date(day)
    _open(spark, root, by)
    folder = f"{COMMIT}={_new_id()}"
    df.drop(PARTITION_COL).write.format(fmt).save(files.join(day_folder(root, d, by), folder))
    commit(spark, root, {d: folder})


def date_range(first: DateLike, last: DateLike) -> list[dt.date]:
    """Every date from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _day_folders(spark: SparkSession, root: str, by: str) -> list[dt.date]:
    prefix = f"{by}="
    names = (n.removeprefix(prefix) for n in files.child_dirs(spark, root) if n.startswith(prefix))
    return sorted(as_date(n) for n in names if re.fullmatch(r"\d{4}-\d\d-\d\d", n))


def stored_days(spark: SparkSession, root: str, by: str = PARTITION_COL) -> list[dt.date]:
    """Days that have been written to ``root``, empty ones included."""
    valid = valid_folders(spark, root)
    return _day_folders(spark, root, by) if valid is None else sorted(valid)


def write_days(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    days: Iterable[DateLike] | None = None,
    by: str = PARTITION_COL,
    span: bool = False,
    clustered: bool = False,
) -> None:
    """Replace the days present in ``df``, all in one step; other days stay as they are.

    ``days`` lists the days the caller recomputed: those without rows in ``df`` end
    empty. ``span`` does the same for stored days between the first and last written.
    ``clustered`` says that rows of a day lie together already, so they are written where they are.
    """
    write_tables(df, {None: root}, None, root, fmt, days, by, span, clustered)


def write_tables(
    df: DataFrame,
    roots: dict,
    column: str | None,
    parent: str,
    fmt: str = "parquet",
    days: Iterable[DateLike] | None = None,
    by: str = PARTITION_COL,
    span: bool = False,
    clustered: bool = False,
) -> None:
    """As :func:`write_days` for several tables in one job: rows with value v of ``column`` go to ``roots[v]``.

    These must be the folders ``column=v`` of ``parent``. The days written are noted
    during the write itself, so ``df`` is computed once.
    """
    spark, written, new_id = df.sparkSession, Observation(), _new_id()
    for root in roots.values():
        _open(spark, root, by)
    outer = [column] if column else []
    noted = df.observe(written, F.collect_set(F.struct(*[F.col(c) for c in [*outer, PARTITION_COL]])).alias("days"))
    named = noted.withColumnRenamed(PARTITION_COL, by)
    (
        (named if clustered else rebalanced(named, *outer, by))
        .withColumn(COMMIT, F.lit(new_id))
        .write.mode("append")
        .partitionBy(*outer, by, COMMIT)
        .format(fmt)
        .save(parent)
    )
    try:
        found = [tuple(r) for r in written.get["days"]]
    except Py4JJavaError:  # Spark keeps no notes of a plan that it finds to be empty while it runs.
        every = [(v, root, d) for v, root in roots.items() for d in _day_folders(spark, root, by)]
        found = [(v, d) for v, root, d in every if files.exists(spark, files.join(day_folder(root, d, by), f"{COMMIT}={new_id}"))]
    if any(r[-1] is None for r in found):
        raise ValueError(f"rows without a {PARTITION_COL} belong to no day")
    for value, root in roots.items():
        new = {r[-1]: f"{COMMIT}={new_id}" for r in found if not column or r[0] == value}
        stale = {as_date(d) for d in days or []}
        if span and new:
            stale |= {d for d in stored_days(spark, root, by) if min(new) < d < max(new)}
        commit(spark, root, {**dict.fromkeys(stale, ""), **new})


def replace_files(
    df: DataFrame, root: str, landed: DataFrame, days: list[dt.date], fmt: str = "parquet", by: str = PARTITION_COL
) -> None:
    """Replace what ``root`` holds of the ``landed`` files (start_date, file_name) with the rows of ``df``.

    Rows that other files brought for the same ``days`` stay.
    """
    if set(days) & set(stored_days(df.sparkSession, root, by)):
        stored = read_days(df.sparkSession, root, days, df.schema, fmt, by)
        df = df.unionByName(stored.join(landed, [PARTITION_COL, "file_name"], "left_anti").select(df.columns))
    write_days(df, root, fmt, days=days, by=by)
