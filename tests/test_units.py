"""Column expressions, projections, the landing parser and the skew-safe join on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import golden
from velocohort.functions.time import age_days, parse_instant, utc_date
from velocohort.operators.joins import hot_keys, lookup_join
from velocohort.operators.registry import merge
from velocohort.operators.summary import daily_summary
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import registry, tables
from velocohort.sources import trips as trip_src
from velocohort.sources.schemas import DAILY, REGISTRY, project_column_set

UTC = dt.timezone.utc


def _instant(spark, text):
    row = spark.createDataFrame([(text,)], "s string").select(F.unix_micros(parse_instant("s")).alias("us")).first()
    return row.us


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-04-03T08:15:42", dt.datetime(2021, 4, 3, 8, 15, 42, tzinfo=UTC)),
        ("2021-04-03 08:15:42", dt.datetime(2021, 4, 3, 8, 15, 42, tzinfo=UTC)),
        ("2021-04-03T08:15:42.123", dt.datetime(2021, 4, 3, 8, 15, 42, 123000, tzinfo=UTC)),
        ("2021-04-03T08:15:42Z", dt.datetime(2021, 4, 3, 8, 15, 42, tzinfo=UTC)),
        ("2021-04-03T08:00:00-07:00", dt.datetime(2021, 4, 3, 15, 0, 0, tzinfo=UTC)),
        ("2019-06-01T10:00:00+02:00", dt.datetime(2019, 6, 1, 8, 0, 0, tzinfo=UTC)),
        ("", None),
        ("N/A", None),
        ("yesterday", None),
        ("0000-00-00T00:00:00", None),
        ("2021-13-45T25:61:00", None),
        ("2021-04-03", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    got = _instant(spark, text)
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert got == want


def test_parse_instant_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _instant(spark, "2021-04-03T08:15:42") == int(
            dt.datetime(2021, 4, 3, 8, 15, 42, tzinfo=UTC).timestamp() * 1_000_000
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_age_boundaries_and_utc_date(spark):
    rows = [
        ("2014-01-30T18:00:00", "2014-01-31T17:59:59", 0),
        ("2014-01-30T08:00:00", "2014-01-31T08:00:00", 1),
        ("2014-01-30T08:00:00", "2014-01-30T07:59:59", -1),
        ("2014-01-30T08:00:00", "2014-02-06T08:30:00", 7),
    ]
    df = spark.createDataFrame(rows, "f string, t string, want int")
    out = df.select(age_days(parse_instant("t"), parse_instant("f")).alias("age"), "want").collect()
    assert all(r.age == r.want for r in out)
    d = spark.createDataFrame([("2021-04-03T22:00:00-07:00",)], "s string").select(utc_date(parse_instant("s"))).first()[0]
    assert d == dt.date(2021, 4, 4)


def test_column_sets(spark):
    recs = golden.records(spark)
    assert project_column_set(recs, "trip").columns == [
        "user_id", "subscriber_type", "duration_sec", "start_station_id", "zip_code", "end_station_id", "start_timestamp",
    ]
    assert project_column_set(recs, "user").columns == ["user_id", "start_timestamp"]
    with pytest.raises(KeyError):
        project_column_set(recs, "select-columns")


def test_junk_time_counts_in_mean_but_has_no_age(spark):
    rows = golden.ROWS + [("u9", "Customer", 1000, "1", None, "1", "junk")]
    trips = trip_src.scan(golden.records(spark, rows))
    day = daily_summary(trips).where("user_id = 'u9'").collect()
    assert len(day) == 1 and day[0].avg_duration_sec == 1000.0


def test_merge_is_order_free_and_keeps_earliest_instant(spark):
    reg = spark.createDataFrame(
        [("a", dt.datetime(2021, 4, 1, 20, tzinfo=UTC)), (None, None)], REGISTRY
    )
    # Column order reversed on purpose: merging goes by name.
    reversed_reg = reg.select("first_timestamp", "user_id")
    trips = trip_src.scan(
        golden.records(spark, [("a", "Customer", 1, "1", None, "1", "2021-04-01T08:00:00-07:00"),
                               ("a", "Customer", 1, "1", None, "1", "2021-04-01T14:00:00"),
                               ("b", "Customer", 1, "1", None, "1", "N/A")])
    )
    one = sorted(map(tuple, merge(reg, trips).collect()), key=str)
    two = sorted(map(tuple, merge(reversed_reg, trips).collect()), key=str)
    again = sorted(map(tuple, merge(merge(reg, trips), trips).collect()), key=str)
    assert one == two == again
    got = {r[0]: r[1] for r in one}
    assert got["a"].replace(tzinfo=None) == dt.datetime(2021, 4, 1, 14, 0)
    assert got["b"] is None and None in got


def test_lookup_join_with_hot_keys_equals_plain_join(spark):
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 5 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 50, 2)], "k string, w int")
    hot = hot_keys(big, "k", 0.05, partitions=8)
    assert set(hot.salts) == {"hot"} and hot.salts["hot"] > 1 and hot.null_salts > 1
    for how in ("left", "inner"):
        plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
        salted = sorted(map(tuple, lookup_join(big, small, "k", how, hot=hot).collect()), key=str)
        assert plain == salted


def test_json_round_trip_keeps_an_all_null_column(spark):
    wh = Warehouse(shared_work_dir(spark, "json-nulls"), fmt="json")
    rows = [("u1", "Customer", 10, "1", None, "2", "2014-01-30T08:00:00")]
    summary = daily_summary(trip_src.scan(golden.records(spark, rows)))
    tables.write_day(summary, wh.daily, "2014-01-30", "json")
    back = tables.read_day(spark, wh.daily, "2014-01-30", DAILY, "json")
    assert back.schema == DAILY and back.first().zip_code is None


def test_unregistered_rider_keeps_id_with_null_age(spark):
    from velocohort.operators.ages import trip_user_age

    rows = [("ghost", "Customer", 10, "1", None, "2", "junk"), ("u1", "Customer", 10, "1", None, "2", "2014-01-30T08:00:00")]
    out = {r.user_id: r for r in trip_user_age(golden.records(spark, rows), tables.empty(spark, REGISTRY)).collect()}
    assert out["ghost"].user_age_days is None and out["ghost"].first_timestamp is None
    assert out["u1"].user_age_days == 0


def test_registry_read_parses_text_exports(spark):
    df = spark.createDataFrame([("a", "2020-10-18T09:44:44Z"), ("b", None), (None, "2021-01-01T00:00:00+02:00")],
                               "user_id string, first_timestamp string")
    got = {r.user_id: r.first_timestamp for r in registry.from_text(df).collect()}
    assert got["b"] is None and got["a"] is not None and got[None] is not None


def test_json_day_with_extra_fields_reads_the_declared_columns(spark):
    import json
    import os

    from velocohort.sources.files import join

    root = shared_work_dir(spark, "json-extra")
    leaf = join(root, "start_date=2014-01-30")
    os.makedirs(leaf.removeprefix("file:"), exist_ok=True)
    # A made-up feed record with fields the scan does not declare.
    rec = {"app": {"os": "kiosk"}, "user_id": "u1", "subscriber_type": "Customer", "duration_sec": 60,
           "start_station_id": "1", "zip_code": "02139", "end_station_id": "2",
           "start_timestamp": "2014-01-30T08:00:00", "note": "x"}
    with open(os.path.join(leaf.removeprefix("file:"), "part-0.json"), "w") as fh:
        fh.write(json.dumps(rec) + "\n")
    day = trip_src.read_day(spark, root, "2014-01-30", fmt="json")
    assert day.columns == [
        "user_id", "subscriber_type", "duration_sec", "start_station_id", "zip_code",
        "end_station_id", "start_timestamp", "start_date",
    ]
    row = day.first()
    assert row.zip_code == "02139" and row.duration_sec == 60.0 and str(row.start_date) == "2014-01-30"


def test_command_line_runs_the_daily_jobs(spark):
    from velocohort.__main__ import build_parser, run
    from velocohort.sources.schemas import RETENTION

    wh = Warehouse(shared_work_dir(spark, "cli"))
    trip_src.append(golden.records(spark), wh.trips)
    for day in ["2014-01-30", "2014-01-31"]:
        run(build_parser().parse_args(["increment", "--root", wh.root, "--date", day]), spark)
    stage1 = tables.read_day(spark, wh.stage(1), "2014-01-30", RETENTION)
    assert {r.user_id for r in stage1.where("retention_1 = 1").collect()} == {"u1"}
    with pytest.raises(SystemExit):
        run(build_parser().parse_args(["retention", "--root", wh.root, "--date", "2014-01-31"]), spark)
