"""Growth reports: laws that must hold on whole tables, and a pandas recount."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests.conftest import data_dir, duck, frames_equal, to_pandas
from velocohort import reports
from velocohort.operators.growth import STATION_RETENTION_SQL


def test_types_add_up_to_the_cohort_rates(spark):
    folder = data_dir("sf0.001")
    by_type = to_pandas(reports.retention_rates_by_type(spark, folder))
    summed = by_type.groupby(["cohort_date", "horizon"], as_index=False)[["cohort_size", "retained_users"]].sum()
    frames_equal(summed, to_pandas(reports.retention_rates(spark, folder)).drop(columns="retention_rate"))
    assert set(by_type.subscriber_type.dropna()) == {"subscriber", "customer"}


def test_registry_changes_swap_with_the_snapshots(spark):
    folder = data_dir("sf0.001")
    there = to_pandas(reports.registry_changes(spark, folder))
    back = to_pandas(reports.registry_changes(spark, folder, "user_registry_repaired", "user_registry"))
    back.columns = ["user_id", "new_first_timestamp", "old_first_timestamp"]
    frames_equal(back[there.columns], there)
    assert len(there) and reports.registry_changes(spark, folder, "user_registry", "user_registry").isEmpty()


def test_weeks_equal_a_recount(spark):
    folder = data_dir("sf0.001")
    found = to_pandas(reports.weekly_rider_growth(spark, folder)).sort_values("week_start", ignore_index=True)
    trips = to_pandas(reports.scanned_trips(spark, folder).select("user_id", "start_timestamp")).dropna()
    monday = trips.start_timestamp.dt.normalize() - pd.to_timedelta(trips.start_timestamp.dt.weekday, "D")
    riders = trips.groupby(monday.dt.date).user_id.agg(set)
    sets = [riders.get(w, set()) for w in found.week_start]
    assert found.active_riders.tolist() == [len(s) for s in sets]
    assert found.kept_riders.tolist()[1:] == [len(a & b) for a, b in zip(sets, sets[1:], strict=False)]
    assert found.lost_riders.tolist()[1:] == [len(a - b) for a, b in zip(sets, sets[1:], strict=False)]
    rest = found.iloc[1:]
    assert (rest.new_riders + rest.kept_riders + rest.returned_riders == rest.active_riders).all()
    assert found.kept_riders.isna().tolist() == [True] + [False] * (len(found) - 1)


@pytest.mark.parametrize("scale", [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))])
def test_stations_equal_the_reference_sql(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    last = str(con.execute("SELECT max(start_date) FROM trips").fetchone()[0])
    want = con.execute(STATION_RETENTION_SQL.replace("{as_of}", last)).fetchdf()
    frames_equal(to_pandas(reports.station_retention(spark, folder)), want)


def test_clean_log_keeps_the_last_delivery(spark):
    folder = data_dir("sf0.001")
    raw = to_pandas(reports.trip_records(spark, folder))
    clean = to_pandas(reports.trip_log_dedupe(spark, folder)).set_index("trip_id")
    assert len(clean) == raw.trip_id.nunique()
    assert (clean.ingested_at == raw.groupby("trip_id").ingested_at.max().reindex(clean.index)).all()
