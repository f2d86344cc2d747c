"""Physical plans: pruning and pushdown reach the scans, and no plan falls back to slow operators."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests import golden
from tests.conftest import data_dir
from velocohort import reports
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import trips as trip_src

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
)


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_range_scan_prunes_day_folders(spark):
    wh = Warehouse(shared_work_dir(spark, "plans"))
    trip_src.append(golden.records(spark), wh.trips)
    text = plan(trip_src.read_range(spark, wh.trips, "2014-01-31", "2014-02-01"))
    assert "PartitionFilters" in text and "2014-01-31" in text
    assert trip_src.read_range(spark, wh.trips, "2014-01-31", "2014-02-01").count() == 9


@pytest.mark.parametrize(
    "name",
    [
        "retention_user_flags",
        "returning_users",
        "users_first_seen",
        "cohort_sizes",
        "retention_rates",
        "retention_rates_elapsed",
        "retention_rates_calendar",
        "approx_retention_rates",
        "trip_partition_audit",
        "retention_backfill_as_filed",
    ],
)
def test_report_plans_stay_in_the_jvm_without_cross_joins(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for op in SLOW_OPERATORS:
        assert op not in text, op


def test_trip_scans_read_only_needed_columns(spark):
    text = plan(reports.returning_users(spark, data_dir("sf0.001")))
    assert "IsNotNull(user_id)" in text
    assert "bike_id" not in text and "end_timestamp" not in text


@pytest.mark.parametrize("name", ["retention_rates", "retention_rates_elapsed", "retention_rates_calendar", "approx_retention_rates"])
def test_rates_join_riders_once(spark, name):
    """One join of riders to their first-seen times and one of cohorts to their counts."""
    tree = plan(getattr(reports, name)(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert len(re.findall(r"(SortMerge|BroadcastHash|ShuffledHash)Join", tree)) == 2
    assert tree.count("Scan parquet") <= 5
