"""Trip log scans and appends, and the station scan.

The trip log is the raw feed partitioned by the day folder it was filed in.
A scan keeps the declared seven trip columns, parses the start time to an
instant (junk becomes NULL, the row stays) and carries ``start_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocohort.functions.time import parse_instant
from velocohort.sources import files, tables
from velocohort.sources.schemas import (
    COLUMN_SETS,
    LANDED_RECORD,
    PARTITION_COL,
    STATION,
    TRIP,
    TRIP_RECORD,
)


def scan(records: DataFrame) -> DataFrame:
    """Raw trip records -> scanned trips (seven columns, parsed start time, start_date)."""
    cols = [
        parse_instant("start_timestamp").alias(c) if c == "start_timestamp" else F.col(c)
        for c in COLUMN_SETS["trip"]
    ]
    return records.select(*cols, F.col(PARTITION_COL))


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A flat table of raw trip records read with the declared record schema."""
    return spark.read.schema(TRIP_RECORD).format(fmt).load(path)


def late_root(root: str) -> str:
    """Records that landed as JSON lines, beside the trip log ``root`` and part of it for every reader.

    They keep the name of their file, so landing a file again replaces its own records and
    no others, and filed trips are never touched.
    """
    return root.rstrip("/") + "-late"


def read_landed(spark: SparkSession, root: str, fmt: str = "parquet", by: str = PARTITION_COL) -> DataFrame:
    """Raw records that landed as JSON lines, with their ``file_name``."""
    return tables.read_all(spark, late_root(root), LANDED_RECORD, fmt, by)


def add_landed(
    records: DataFrame, root: str, landed: DataFrame, days: list, fmt: str = "parquet", by: str = PARTITION_COL
) -> None:
    """Put raw ``records`` (with ``file_name``) of the ``landed`` files into the trip log ``root``."""
    tables.replace_files(records.select(*LANDED_RECORD.fieldNames()), late_root(root), landed, days, fmt, by)


def _marks(root: str) -> str:
    return root.rstrip("/") + "-withdrawn"


def withdrawn_days(spark: SparkSession, root: str) -> set:
    """Filed days that readers of the trip log ``root`` leave out for now; the newest mark of a day counts."""
    marks = (name.split("@") for name in sorted(files.child_names(spark, _marks(root))))
    state = {tables.as_date(day): kind for _, day, kind in marks}
    return {day for day, kind in state.items() if kind == "out"}


def mark_day(spark: SparkSession, root: str, day, out: bool) -> None:
    """Take a filed day out of the trip log, or put it back; its records stay where they are."""
    number = len(files.child_names(spark, _marks(root))) + 1
    files.touch(spark, files.join(_marks(root), f"{number:010d}@{tables.as_date(day).isoformat()}@{'out' if out else 'in'}"))


def read_log(spark: SparkSession, root: str, fmt: str = "parquet", by: str = PARTITION_COL) -> DataFrame:
    """Every raw record of a day-partitioned trip log, landed ones included and withdrawn days left out."""
    log = tables.read_all(spark, root, TRIP_RECORD, fmt, by)
    if files.exists(spark, late_root(root)):
        log = log.unionByName(read_landed(spark, root, fmt, by).drop("file_name"))
    gone = withdrawn_days(spark, root)
    return log.where(~F.col(PARTITION_COL).isin(gone)) if gone else log


def read_day(
    spark: SparkSession, root: str, day, fmt: str = "parquet", by: str = PARTITION_COL, withdrawn: bool = False
) -> DataFrame:
    """Scanned trips filed under one day; a missing or withdrawn day gives zero typed rows.

    ``withdrawn`` reads the day even then.
    """
    if not withdrawn and tables.as_date(day) in withdrawn_days(spark, root):
        return empty_scan(spark)
    records = tables.read_day(spark, root, day, TRIP_RECORD, fmt, by)
    if files.exists(spark, late_root(root)):
        records = records.unionByName(tables.read_day(spark, late_root(root), day, TRIP_RECORD, fmt, by))
    return scan(records)


def read_range(spark: SparkSession, root: str, first, last, fmt: str = "parquet", by: str = PARTITION_COL) -> DataFrame:
    """Scanned trips filed under ``first``..``last``; only those day folders are read."""
    days = F.col(PARTITION_COL).between(F.lit(tables.as_date(first)), F.lit(tables.as_date(last)))
    return scan(read_log(spark, root, fmt, by).where(days))


def append(records: DataFrame, root: str, fmt: str = "parquet", by: str = PARTITION_COL, clustered: bool = False) -> None:
    """Append raw records to the trip log under each row's ``start_date`` folder.

    ``clustered`` says that records of a day lie mostly together, as in a feed kept in order of
    arrival: they are then written without a shuffle. Other orders give the same log in more files.
    """
    records, spark = records.select(*TRIP_RECORD.fieldNames()), records.sparkSession
    if tables.valid_folders(spark, root) is not None:  # A log with commits takes whole days.
        days = [r[0] for r in records.select(PARTITION_COL).distinct().collect()]
        tables.write_days(records.unionByName(tables.read_days(spark, root, days, TRIP_RECORD, fmt, by)), root, fmt, by=by)
        return
    named = records.withColumnRenamed(PARTITION_COL, by)
    (
        (named if clustered else tables.rebalanced(named, by))
        .write.mode("append")
        .partitionBy(by)
        .format(fmt)
        .save(root)
    )


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Station id and name exactly as stored. A missing path raises (stations have no fallback)."""
    return spark.read.schema(STATION).format(fmt).load(path).select(*STATION.fieldNames())


def empty_scan(spark: SparkSession) -> DataFrame:
    """Zero scanned trips with the declared types."""
    return tables.empty(spark, TRIP)
