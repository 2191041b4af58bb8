"""Shared fixtures: a local Spark session, the test-data folders and a comparison
of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import DateType

from larder.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larder-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("larder-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    """The largest sample: the only one with several sites."""
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v, is_date=False):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if is_date and hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return float(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(pdf, columns, date_cols):
    flags = [c in date_cols for c in columns]
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, f) for v, f in zip(rec, flags)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(actual_df, expected_pdf, key, tol=2e-4, columns=None):
    """Spark rows must equal the DuckDB rows: same keys, same values within ``tol``."""
    columns = columns or actual_df.columns
    got = actual_df.toPandas()
    assert list(got.columns) == list(actual_df.columns)
    missing = [c for c in columns if c not in expected_pdf.columns]
    assert not missing, f"oracle lacks columns {missing}"
    key_idx = [columns.index(k) for k in key]
    date_cols = {f.name for f in actual_df.schema.fields if isinstance(f.dataType, DateType)}
    a_rows = _rows(got, columns, date_cols)
    b_rows = _rows(expected_pdf, columns, date_cols)
    assert len(a_rows) == len(b_rows), f"row count {len(a_rows)} != oracle {len(b_rows)}"

    def index(rows):
        d = {}
        for r in rows:
            k = tuple(r[i] for i in key_idx)
            assert k not in d, f"duplicate key {k}"
            d[k] = r
        return d

    a, b = index(a_rows), index(b_rows)
    only_spark, only_oracle = list(set(a) - set(b))[:5], list(set(b) - set(a))[:5]
    assert set(a) == set(b), f"keys differ: only spark {only_spark}, only oracle {only_oracle}"
    bad = []
    for k, ra in a.items():
        rb = b[k]
        for c, x, y in zip(columns, ra, rb):
            if not _close(x, y, tol):
                bad.append((k, c, x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


@pytest.fixture(scope="session")
def oracle():
    return duck_query


@pytest.fixture(scope="session")
def same_rows():
    return assert_same_rows


def assert_same_multiset(actual_df, expected_pdf):
    """Spark rows must equal the DuckDB rows as a multiset (for results without a key)."""
    columns = actual_df.columns
    date_cols = {f.name for f in actual_df.schema.fields if isinstance(f.dataType, DateType)}
    a_rows = sorted(_rows(actual_df.toPandas(), columns, date_cols), key=repr)
    b_rows = sorted(_rows(expected_pdf, columns, date_cols), key=repr)
    assert len(a_rows) == len(b_rows), f"row count {len(a_rows)} != oracle {len(b_rows)}"
    bad = [(x, y) for x, y in zip(a_rows, b_rows) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


@pytest.fixture(scope="session")
def same_multiset():
    return assert_same_multiset
