"""Shared fixtures: one local Spark session, the test table folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from parley.session import build_session

TABLES = ("chat_messages", "delivery_orders", "landing_records", "city_codes", "order_stages")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="parley-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parley-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder_of(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "None"
    if isinstance(v, float) and math.isnan(v):
        return "None"
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return str(pd.Timestamp(v))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts)
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, np.floating)):
        return str(int(v)) if float(v).is_integer() else f"{float(v):.9g}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_cell(x) for x in v])
    return str(v)


def canonical(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """Rows as comparable text, sorted, so two engines' results compare as multisets."""
    out = df[cols].astype(object).map(_cell)
    return out.sort_values(cols).reset_index(drop=True)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    a, b = canonical(got, cols), canonical(duck_df, cols)
    if not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing:\n"
                             f"{diff[diff._merge != 'both'].head(10).to_string()}")
