"""Streaming maintenance on the golden fixture: replayed batches change nothing."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.conftest import frames_equal, to_pandas
from tests.test_golden import expected_final
from velocohort.operators import rates
from velocohort.plans.layout import shared_work_dir
from velocohort.sources import files, tables
from velocohort.sources import trips as trip_src
from velocohort.sources.schemas import REGISTRY
from velocohort.streaming import jobs as sj
from velocohort.streaming import state


@pytest.mark.parametrize("compact_every", [0, 1])
def test_replayed_batches_are_idempotent(spark, compact_every):
    st = sj.StreamTables(shared_work_dir(spark, "stream-golden"), buckets=4)
    empty = tables.empty(spark, REGISTRY)
    sj.seed_registry(st, empty)
    records = golden.records(spark)
    first = records.where("start_date <= '2014-01-31'")
    rest = records.where("start_date > '2014-01-31'")
    maintain = sj.TripBatchMaintainer(st, compact_every=compact_every)
    maintain(first, 0)
    maintain(first, 0)  # Spark replays a batch whose commit did not finish
    maintain(rest, 1)
    maintain(rest, 1)

    frames_equal(to_pandas(sj.read_retention(spark, st)), expected_final())
    daily = expected_final().drop(columns=["retention_1", "retention_3", "retention_7"])
    frames_equal(to_pandas(sj.read_daily(spark, st)), daily)

    trips = trip_src.scan(records)
    want = rates.retention_rates(trips, empty, as_of="2014-02-06")
    frames_equal(to_pandas(sj.read_rates(spark, st)), to_pandas(want))
    reg = to_pandas(sj.read_registry(spark, st))
    assert len(reg) == 8 and reg["user_id"].isna().sum() == 1


def test_late_trip_moves_a_rider_to_an_earlier_cohort(spark):
    st = sj.StreamTables(shared_work_dir(spark, "stream-late"), buckets=4)
    empty = tables.empty(spark, REGISTRY)
    sj.seed_registry(st, empty)
    maintain = sj.TripBatchMaintainer(st, ("retention", "rates"))
    records = golden.records(spark)
    maintain(records.where("user_id = 'u7'"), 0)
    # A late record for u7 (made up for the test), filed on 2014-01-30, one day before its first ride.
    late = golden.records(spark, [("u7", "Subscriber", 400, "2", "94102", "1", "2014-01-30T06:00:00")])
    maintain(late, 1)
    got = to_pandas(sj.read_rates(spark, st))
    cohorts = set(pd.to_datetime(got["cohort_date"]).dt.strftime("%Y-%m-%d"))
    assert cohorts == {"2014-01-30"}
    flags = to_pandas(sj.read_retention(spark, st)).set_index("start_date")
    assert int(flags["retention_1"].max()) == 1


def test_a_batch_writes_only_changed_rows_and_old_copies_go(spark):
    st = sj.StreamTables(shared_work_dir(spark, "stream-changes"), buckets=4)
    sj.seed_registry(st, tables.empty(spark, REGISTRY))
    maintain = sj.TripBatchMaintainer(st, ("retention",), compact_every=2)
    # Made up for the test: a shared account and trips without a rider, once a day for four days.
    days = [f"2014-03-0{d}" for d in range(1, 5)]
    for batch, day in enumerate(days):
        rides = [(who, "Customer", 60, "1", None, "2", f"{day}T08:00:00") for who in ("shared", None)]
        maintain(golden.records(spark, rides), batch)
        written = spark.read.parquet(files.join(st.output("retention"), f"batch={batch}"))
        # The rider returns after 1 and 3 days, which changes one earlier row each time.
        changed = {day} | ({days[0]} if batch in (1, 3) else set())
        assert sorted(str(r[0]) for r in written.where("user_id = 'shared'").select("start_date").collect()) == sorted(changed)
        assert written.where("user_id is null").count() == 1
    for root in (st.output("retention"), st.span_partials, st.daily_partials):
        assert state.compacted_versions(spark, root) == [1, 3]
        assert sorted(files.child_dirs(spark, root)) == ["batch=2", "batch=3"]
    rows = to_pandas(sj.read_retention(spark, st))
    assert len(rows) == 8 and rows.retention_1.sum() == 1 and rows.retention_3.sum() == 1
    # A later run leaves the folders of earlier runs alone.
    later = sj.TripBatchMaintainer(st, ("retention",), compact_every=1)
    later(golden.records(spark, [("u9", "Customer", 60, "1", None, "2", "2014-03-09T08:00:00")]), 4)
    assert state.compacted_versions(spark, st.span_partials) == [1, 3, 4]
    assert sorted(files.child_dirs(spark, st.span_partials)) == ["batch=2", "batch=3", "batch=4"]


@pytest.mark.parametrize(
    ("output", "unread"),
    [
        ("registry", ["span_partials", "daily_partials", "cohort_status"]),
        ("daily", ["first_partials", "span_partials", "cohort_status"]),
        ("retention", ["cohort_status"]),
        ("rates", ["daily_partials"]),
    ],
)
def test_a_stream_keeps_only_the_state_that_its_output_reads(spark, output, unread):
    st = sj.StreamTables(shared_work_dir(spark, "stream-one"), buckets=2)
    sj.seed_registry(st, tables.empty(spark, REGISTRY), (output,))
    sj.TripBatchMaintainer(st, (output,))(golden.records(spark), 0)
    assert not [name for name in unread if files.exists(spark, getattr(st, name))]


def test_a_batch_reads_only_the_summary_rows_of_its_days(spark, monkeypatch):
    st, asked, read = sj.StreamTables(shared_work_dir(spark, "stream-days"), buckets=2), [], state.read_partials
    maintain = sj.TripBatchMaintainer(st, ("daily",))
    # Made up for the test: a second trip of the same group arrives late, after another day's trips.
    ride = ("u1", "Customer", 100, "1", None, "2", "2014-03-01T08:00:00")
    maintain(golden.records(spark, [ride, ("u1", "Customer", 60, "1", None, "2", "2014-03-02T08:00:00")]), 0)
    monkeypatch.setattr(state, "read_partials", lambda *a, **k: asked.append(read(*a, **k)) or asked[-1])
    maintain(golden.records(spark, [(*ride[:2], 200, *ride[3:])]), 1)
    assert {str(r[0]) for r in asked[0].select("start_date").collect()} == {"2014-03-01"}
    monkeypatch.undo()
    assert sorted(r[0] for r in sj.read_daily(spark, st).select("avg_duration_sec").collect()) == [60, 150]


@pytest.mark.parametrize("output", ["retention", "rates"])
def test_rides_too_late_for_every_flag_are_not_stored_as_spans(spark, output):
    st = sj.StreamTables(shared_work_dir(spark, "stream-young"), buckets=2)
    sj.seed_registry(st, tables.empty(spark, REGISTRY), (output,))
    # Made up for the test: a rider's first ride, a return after seven days and one after eight.
    days = ["2014-03-01", "2014-03-08", "2014-03-09"]
    for batch, day in enumerate(days):
        sj.TripBatchMaintainer(st, (output,))(golden.records(spark, [("u1", "Customer", 60, "1", None, "2", f"{day}T08:00:00")]), batch)
    stored = state.read_partials(spark, st.span_partials, sj.SPAN_PARTIAL)
    assert sorted(str(r[0]) for r in stored.select("start_date").collect()) == days[:2]
    if output == "retention":
        assert [r[0] for r in sj.read_retention(spark, st).orderBy("start_date").select("retention_7").collect()] == [1, 0, 0]
    else:
        assert [r[0] for r in sj.read_rates(spark, st).orderBy("horizon").select("retained_users").collect()] == [0, 0, 1]


def test_the_files_of_a_batch_do_not_grow_with_its_days(spark):
    st = sj.StreamTables(shared_work_dir(spark, "stream-files"), buckets=16)
    sj.seed_registry(st, tables.empty(spark, REGISTRY), ("retention",))
    # Made up for the test: one batch with a new rider on each of 28 days; the first one returns a day later.
    rides = [(f"n{d}", "Customer", 60, "1", None, "2", f"2014-03-{d:02d}T08:00:00") for d in range(1, 29)]
    rides.append(("n1", "Customer", 60, "1", None, "2", "2014-03-02T09:00:00"))
    sj.TripBatchMaintainer(st, ("retention",))(golden.records(spark, rides), 0)
    for root in (st.output("retention"), st.daily_partials, st.span_partials):
        names = files.child_names(spark, files.join(root, "batch=0"))
        assert len([n for n in names if not n.startswith(("_", "."))]) <= spark.sparkContext.defaultParallelism
    rows = sj.read_retention(spark, st)
    assert rows.count() == 29
    assert [(r.user_id, r.start_date.day) for r in rows.where("retention_1 = 1").collect()] == [("n1", 1)]


def test_a_late_trip_without_a_readable_time_gets_the_flags_of_its_day(spark):
    st = sj.StreamTables(shared_work_dir(spark, "stream-unread"), buckets=2)
    sj.seed_registry(st, tables.empty(spark, REGISTRY), ("retention",))
    maintain = sj.TripBatchMaintainer(st, ("retention",))
    # Made up for the test: a rider returns after a day; a record of the first day on another route arrives late, with no time.
    ride = ("u1", "Customer", 60, "1", None, "2", "2014-03-01T08:00:00")
    maintain(golden.records(spark, [ride, (*ride[:6], "2014-03-02T08:00:00")]), 0)
    late = golden.records(spark, [("u1", "Customer", 60, "5", None, "2", "2014-03-01T09:00:00")])
    maintain(late.withColumn("start_timestamp", F.lit("unknown")), 1)
    rows = sj.read_retention(spark, st).where("start_date = '2014-03-01'")
    assert [r.retention_1 for r in rows.collect()] == [1, 1]


def test_rates_need_no_record_of_first_rides_beside_the_spans(spark):
    st = sj.StreamTables(shared_work_dir(spark, "stream-first"), buckets=2)
    sj.seed_registry(st, tables.empty(spark, REGISTRY), ("rates",))
    maintain = sj.TripBatchMaintainer(st, ("rates",))
    # Made up for the test: a rider's second ride arrives in a later batch than the first.
    for batch, day in enumerate(["2014-03-01", "2014-03-04"]):
        maintain(golden.records(spark, [("u1", "Customer", 60, "1", None, "2", f"{day}T08:00:00")]), batch)
    assert files.child_dirs(spark, st.first_partials) == ["batch=-1"]
    rates_now = sj.read_rates(spark, st).orderBy("horizon").collect()
    assert [(str(r.cohort_date), r.retained_users, r.retention_rate) for r in rates_now] == [
        ("2014-03-01", 0, 0.0), ("2014-03-01", 1, 1.0), ("2014-03-01", 0, None)
    ]
