import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from calltrail.session import build_session

TABLES = ["call_events", "api_responses", "landed_files", "published_dictionary"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="calltrail-tests-")
    session = build_session(
        master="local[4]", app_name="calltrail-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/shared", "spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str, tables: list[str] = TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        path = f"{data_dir}/{t}.parquet"
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols].astype(object)
    pdf = pdf.where(pdf.notna(), None)
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame):
    cols = list(got.columns)
    assert list(expected.columns) == cols, (cols, list(expected.columns))
    g, e = rows_of(got, cols), rows_of(expected, cols)
    if g != e:
        only_g = [r for r in g if r not in set(e)][:3]
        only_e = [r for r in e if r not in set(g)][:3]
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only ours {only_g}; only expected {only_e}")
