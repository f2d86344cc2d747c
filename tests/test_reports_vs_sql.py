"""Each report equals its DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, duck, frames_equal, to_pandas
from velocohort import reports
from velocohort.operators.rates import RETENTION_RATES_SQL

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("rule", ["strict", "elapsed", "calendar"])
def test_rates_match_reference_sql(spark, scale, rule):
    folder = data_dir(scale)
    con = duck(folder)
    as_of = str(con.execute("SELECT max(start_date) FROM trips").fetchone()[0])
    fn = {"strict": reports.retention_rates, "elapsed": reports.retention_rates_elapsed,
          "calendar": reports.retention_rates_calendar}[rule]
    actual = to_pandas(fn(spark, folder))
    expected = con.execute(RETENTION_RATES_SQL[rule].replace("{as_of}", as_of)).fetchdf()
    frames_equal(actual, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_within_stated_error(spark, scale):
    folder = data_dir(scale)
    exact = to_pandas(reports.cohort_sizes(spark, folder)).set_index("cohort_date")
    est = to_pandas(reports.approx_cohort_sizes(spark, folder)).set_index("cohort_date")
    assert set(exact.index) == set(est.index)
    rel = (est["cohort_size_est"] - exact["cohort_size"]).abs() / exact["cohort_size"]
    assert (rel <= 0.05).all()

    rates = to_pandas(reports.retention_rates(spark, folder)).set_index(["cohort_date", "horizon"])
    approx = to_pandas(reports.approx_retention_rates(spark, folder)).set_index(["cohort_date", "horizon"])
    assert set(rates.index) == set(approx.index)
    joined = rates.join(approx)
    assert (joined["retention_rate"].isna() == joined["retention_rate_est"].isna()).all()
    both = joined.dropna(subset=["retention_rate"])
    tol = (both["retention_rate"] * 0.05).clip(lower=0.01)
    assert ((both["retention_rate_est"] - both["retention_rate"]).abs() <= tol).all()
