"""Jobs against their reference SQL, run in DuckDB over the same input table."""

import datetime as dt
import math

import duckdb
import pytest

from tillpoint.plans import jobs
from tillpoint.plans.sql import reference_queries

SQL = reference_queries()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "shape") and getattr(v, "ndim", 0) > 0):
        return tuple(str(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df_pandas):
    cols = list(df_pandas.columns)
    out = []
    for rec in df_pandas.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return cols, out


def _key(row):
    return tuple((0, "") if v is None else
                 (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return str(a) == str(b)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for table in ("retail_raw", "retail_feed", "retail_export_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/sf0.01/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    want_cols, want = _rows(duck.execute(SQL[name]).df())
    got_df = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.01")
    got_cols, got = _rows(got_df.toPandas())
    assert got_cols == want_cols
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
