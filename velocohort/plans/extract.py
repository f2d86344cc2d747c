"""Publishing the trip log with a chosen list of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocohort.plans.layout import Warehouse
from velocohort.sources import tables, trips
from velocohort.sources.schemas import COLUMN_SETS, PARTITION_COL, TRIP_RECORD, project_column_set


def publish_trips(
    spark: SparkSession, wh: Warehouse, out_root: str, name: str, sets: Mapping[str, Sequence[str]] = COLUMN_SETS
) -> DataFrame:
    """Write the columns of list ``name`` for every trip record to ``out_root``, and return them as read back.

    The extract lies in day folders named like the warehouse's own. Values stay as
    stored and repeated records stay repeated. Columns come in the list's order,
    followed by the filed day under the folders' name. Days that have left the log
    end up empty. An unknown list name raises ``KeyError``.
    """
    log = trips.read_log(spark, wh.trips, wh.fmt, by=wh.partition_col)
    columns = [c for c in project_column_set(log, name, sets).columns if c != PARTITION_COL]
    stale = tables.stored_days(spark, out_root, wh.partition_col)
    rows = log.select(*columns, PARTITION_COL)
    tables.write_days(rows, out_root, wh.fmt, days=stale, by=wh.partition_col)
    schema = T.StructType([TRIP_RECORD[c] for c in [*columns, PARTITION_COL]])
    found = tables.read_all(spark, out_root, schema, wh.fmt, by=wh.partition_col)
    return found.select(*columns, F.col(PARTITION_COL).alias(wh.partition_col))
