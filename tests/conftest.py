"""Shared fixtures: one local Spark session, the sample folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from salesmart.session import local_session
from salesmart.sources.schemas import SOURCE_TABLES


def data_dir(scale: str) -> str:
    """A sample folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="salesmart-tests-")
    s = local_session("salesmart-tests", shuffle_partitions=8, checkpoint_dir=root)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(location: str):
    """A DuckDB connection with every source table of ``location`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6) if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def assert_same_bag(spark_df, con, sql: str):
    """The Spark result and the SQL result hold the same rows, as multisets."""
    cols = spark_df.columns
    got = bag(spark_rows(spark_df), cols)
    want = bag(duck_rows(con, sql), cols)
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
