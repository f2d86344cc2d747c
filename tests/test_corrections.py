"""Days withdrawn and filed again, and trips moved to the day on which they started."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import golden
from tests.conftest import frames_equal, to_pandas
from velocohort.operators.audit import partition_audit
from velocohort.operators.retention import retention_table
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import registry, tables
from velocohort.sources import trips as trip_src
from velocohort.sources.schemas import DAILY, REGISTRY, RETENTION


def check(spark, wh: Warehouse, records) -> None:
    """Every table must be as if ``records`` had been the whole log from the start."""
    want = to_pandas(retention_table(trip_src.scan(records), tables.empty(spark, REGISTRY)))
    frames_equal(to_pandas(tables.read_all(spark, wh.final, RETENTION)), want)
    frames_equal(to_pandas(tables.read_all(spark, wh.stage(7), RETENTION)), want)
    frames_equal(to_pandas(tables.read_all(spark, wh.daily, DAILY)), want[DAILY.fieldNames()])
    riders = {r[0] for r in registry.read(spark, wh.registry).select("user_id").collect()}
    assert riders == {r[0] for r in records.select("user_id").distinct().collect()}


def test_a_log_in_order_of_arrival_is_filed_without_a_shuffle(spark):
    root, records = shared_work_dir(spark, "in-order"), golden.records(spark).orderBy("start_date").coalesce(1)
    trip_src.append(records, root, clustered=True)
    assert sorted(map(str, trip_src.read_log(spark, root).collect())) == sorted(map(str, records.select(trip_src.TRIP_RECORD.fieldNames()).collect()))


def test_the_retention_table_reads_the_trips_once_for_ages_and_once_for_summaries(spark):
    root = shared_work_dir(spark, "read-twice")
    trip_src.append(golden.records(spark), root)
    table = retention_table(trip_src.scan(trip_src.read_log(spark, root)), tables.empty(spark, REGISTRY))
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
