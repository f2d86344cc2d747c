"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("trips", "trip_lines", "stations", "user_registry")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("velocohort-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # spark.checkpoint.dir is fixed at start-up; when it is missing, give the
    # context a checkpoint folder of its own instead.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velocohort-ckpt-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v))
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype) in ("Int64", "Int32", "Int16", "Int8"):
            out[c] = s.astype("Int64").astype(object).where(s.notna(), None)
    return out


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Order-insensitive equality of two result tables (floats compared with ``rtol``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalize(actual), _normalize(expected)
    keys = list(a.columns)
    def order(df):
        tmp = df.copy()
        for k in keys:
            tmp[k + "__s"] = tmp[k].map(lambda v: (v is None or (isinstance(v, float) and pd.isna(v)), "" if v is None else str(v)))
        return tmp.sort_values([k + "__s" for k in keys]).drop(columns=[k + "__s" for k in keys]).reset_index(drop=True)
    pd.testing.assert_frame_equal(order(a), order(e), check_dtype=False, rtol=rtol)


def to_pandas(df) -> pd.DataFrame:
    """A Spark result as pandas, integer columns kept as nullable integers."""
    from pyspark.sql import types as T

    pdf = df.toPandas()
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            pdf[f.name] = pdf[f.name].astype("Int64")
    return pdf
