"""Day tables and the registry when jobs stop halfway, run again or come in another order."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import threading

import pytest

from tests import golden
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import files, registry, tables
from velocohort.sources import trips as trip_src

NUMBERS = "n int, start_date date"
A, B = dt.date(2021, 4, 1), dt.date(2021, 4, 2)


@pytest.fixture()
def wh(spark):
    w = Warehouse(shared_work_dir(spark, "commits"))
    trip_src.append(golden.records(spark), w.trips)
    return w


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def numbers(spark, root: str, *pairs) -> None:
    tables.write_days(spark.createDataFrame(list(pairs), NUMBERS), root)


def stored(spark, root: str) -> list:
    return rows(tables.read_all(spark, root, spark.createDataFrame([], NUMBERS).schema))


def test_a_write_that_stops_before_its_commit_changes_nothing(spark, monkeypatch):
    root = shared_work_dir(spark, "stopped")
    numbers(spark, root, (1, A), (2, B))
    with monkeypatch.context() as m:
        m.setattr(tables, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            numbers(spark, root, (3, A), (4, B))
    assert stored(spark, root) == [(1, A), (2, B)]
    assert len(tables.replaced(spark, root)) == 2  # Left by the stopped write.
    numbers(spark, root, (3, A))
    assert stored(spark, root) == [(2, B), (3, A)]


def test_a_commit_file_cut_off_does_not_count(spark):
    root = shared_work_dir(spark, "cut")
    numbers(spark, root, (1, A))
    files.write_text(spark, files.join(root, tables.COMMITS, "0000000099"), '{"2021-04-01": "comm')
    assert stored(spark, root) == [(1, A)]
    numbers(spark, root, (2, B))
    assert stored(spark, root) == [(1, A), (2, B)]


def test_a_plain_table_is_taken_over(spark):
    root = shared_work_dir(spark, "plain")
    spark.createDataFrame([(1, A), (2, B)], NUMBERS).write.partitionBy("start_date").parquet(root)
    assert tables.stored_days(spark, root) == [A, B]
    tables.write_day(spark.createDataFrame([(5, B)], NUMBERS), root, B)
    assert stored(spark, root) == [(1, A), (5, B)]
