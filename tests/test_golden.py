"""The retention rule on the hand-built fixture: one-plan backfill, stages and day-by-day runs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests import golden
from tests.conftest import frames_equal, to_pandas
from velocohort.operators import rates
from velocohort.operators.retention import retention_table
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import registry, tables
from velocohort.sources import trips as trip_src
from velocohort.sources.schemas import REGISTRY, RETENTION

COLS = RETENTION.fieldNames()


def expected_final() -> pd.DataFrame:
    df = pd.DataFrame(golden.FINAL, columns=COLS)
    df["start_date"] = pd.to_datetime(df["start_date"]).dt.date
    return df


@pytest.fixture()
def wh(spark):
    w = Warehouse(shared_work_dir(spark, "golden"))
    trip_src.append(golden.records(spark), w.trips)
    return w


def test_backfill_matches_the_worked_example(spark):
    trips = trip_src.scan(golden.records(spark))
    empty = tables.empty(spark, REGISTRY)
    frames_equal(to_pandas(retention_table(trips, empty)), expected_final())


@pytest.mark.parametrize(
    "rule,expected",
    [
        ("strict", {(1, 1), (3, 2), (7, 1)}),
        ("elapsed", {(1, 3), (3, 2), (7, 1)}),
        ("calendar", {(1, 3), (3, 2), (7, 1)}),
    ],
)
def test_cohort_rates_of_the_first_cohort(spark, rule, expected):
    trips = trip_src.scan(golden.records(spark))
    out = rates.retention_rates(trips, tables.empty(spark, REGISTRY), rule=rule, as_of="2014-02-06")
    rows = out.where("cohort_date = '2014-01-30'").collect()
    assert {r.cohort_size for r in rows} == {5}
    assert {(r.horizon, r.retained_users) for r in rows} == expected
    second = {r.horizon: r.retention_rate for r in out.where("cohort_date = '2014-01-31'").collect()}
    assert second[1] == 0.5 and second[3] == 0.0 and second[7] is None


def test_strict_never_exceeds_the_other_rules(spark):
    trips = trip_src.scan(golden.records(spark))
    empty = tables.empty(spark, REGISTRY)
    got = {
        rule: {(r.cohort_date, r.horizon): r.retained_users for r in rates.retention_rates(trips, empty, rule=rule).collect()}
        for rule in rates.RULES
    }
    for key, n in got["strict"].items():
        assert n <= got["elapsed"][key] and n <= got["calendar"][key]


def test_missing_station_path_raises(spark, wh):
    with pytest.raises(Exception):
        trip_src.read_stations(spark, wh.root + "/no-stations").count()
