"""Day folders under a deployment's own name, and extracts with its own column lists."""

from __future__ import annotations

import pytest

from tests import golden
from velocohort.plans.extract import publish_trips
from velocohort.plans.layout import Warehouse, shared_work_dir
from velocohort.sources import trips as trip_src


def test_extract_keeps_rows_and_takes_own_lists(spark):
    wh = Warehouse(shared_work_dir(spark, "extract-log"), partition_col="trip_day")
    records = golden.records(spark)
    trip_src.append(records.union(records), wh.trips, by="trip_day")
    out, lists = shared_work_dir(spark, "extract"), {"short": ["start_timestamp", "user_id"]}
    for _ in range(2):  # Publishing again replaces the extract.
        found = publish_trips(spark, wh, out, "short", lists)
        assert found.columns == ["start_timestamp", "user_id", "trip_day"]
        expected = records.union(records).select("start_timestamp", "user_id", "start_date")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    with pytest.raises(KeyError):
        publish_trips(spark, wh, out, "long", lists)
