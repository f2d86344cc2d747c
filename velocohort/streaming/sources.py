"""File-stream sources for trip records and landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocohort.sources.schemas import TRIP_RECORD

LINE_SCHEMA = "start_date date, file_name string, received_at timestamp, line string"


def _stream(spark: SparkSession, path: str, schema, fmt: str, max_files: int | None, max_bytes: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader.load(path)


def trip_records(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Raw trip records as they land (files are taken in arrival order).

    A micro-batch takes at most ``max_files`` files or ``max_bytes`` (give one of them). Each batch
    has fixed costs and reads stored state, so bytes suit a landing that brings many small files.
    """
    return _stream(spark, path, TRIP_RECORD, fmt, max_files, max_bytes)


def landing_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Landing rows (start_date, file_name, received_at, line) as they land; limits as for :func:`trip_records`."""
    return _stream(spark, path, LINE_SCHEMA, fmt, max_files, max_bytes)
