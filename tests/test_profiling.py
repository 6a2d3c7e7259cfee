"""Profiles of the raw export checked against pandas on the same table."""

import numpy as np
import pandas as pd
import pytest

from tillpoint.plans import profiling
from tillpoint.schema import DATA_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from tillpoint.sources.tables import read_retail_raw


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_retail_raw(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def raw_pd(raw):
    return raw.toPandas()


def test_nulls_and_schema(spark, raw, raw_pd):
    got = {r["column"]: r["nulls"] for r in profiling.profile_nulls(spark, raw, ["record_no"]).collect()}
    want = {c: int(n) for c, n in raw_pd[DATA_COLUMNS].isna().sum().items() if n > 0}
    assert got == want
    schema = profiling.profile_schema(spark, raw, ["record_no"]).collect()
    assert [r["column"] for r in schema] == DATA_COLUMNS
    assert [r["position"] for r in schema] == list(range(1, 31))


def test_duplicates(raw, raw_pd):
    got = profiling.profile_duplicates(raw, ["record_no"]).first()["duplicates"]
    want = len(raw_pd) - len(raw_pd[DATA_COLUMNS].drop_duplicates())
    assert got == want


def test_cardinality(raw, raw_pd):
    got = {r["column"]: r["n_distinct"] for r in profiling.profile_cardinality(raw, ["record_no"]).collect()}
    assert got == {c: int(raw_pd[c].nunique(dropna=True)) for c in TEXT_COLUMNS}


def test_value_counts(raw, raw_pd):
    got = [(r["column"], r["value"], r["n"]) for r in
           profiling.profile_value_counts(raw, ["record_no"], 20).collect()]
    want = []
    for c in sorted(TEXT_COLUMNS):
        if raw_pd[c].nunique(dropna=True) > 20:
            continue
        vc = raw_pd[c].value_counts(dropna=False)
        rows = [(c, None if pd.isna(v) else v, int(n)) for v, n in vc.items()]
        rows.sort(key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        want += rows
    assert got == want


def test_numeric(spark, raw, raw_pd):
    got = {r["column"]: r for r in profiling.profile_numeric(spark, raw, ["record_no"]).collect()}
    for c in NUMERIC_COLUMNS:
        v = raw_pd[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(v)
        if len(v):
            q = np.quantile(v, [0.25, 0.5, 0.75])
            assert np.allclose([r["p25"], r["p50"], r["p75"]], q)
            assert np.isclose(r["mean"], v.mean()) and r["min"] == v.min() and r["max"] == v.max()
            if len(v) > 1:
                assert np.isclose(r["std"], v.std(ddof=1))
