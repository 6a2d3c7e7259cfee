"""CSV parsing and brand grouping against plain Python on the same inputs."""

import csv
import io
import re

import duckdb

from tillpoint.plans import jobs
from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.csv_export import NULL_TOKENS

DECIMAL = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_csv_ingest_matches_python_csv(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    files = duckdb.sql(f"SELECT file_name, content FROM '{folder}/retail_export_files.parquet'").fetchall()
    want = {}
    for name, content in files:
        records = [r for r in csv.reader(io.StringIO(content.lstrip("﻿"), newline="")) if r]
        header = records[0]
        for i, rec in enumerate(records[1:], start=1):
            if len(rec) != len(header):
                continue
            vals = dict(zip(header, [None if v in NULL_TOKENS else v for v in rec]))
            row, ok = [], True
            for col, typ in RAW_COLUMNS:
                v = vals.get(col)
                if typ.simpleString() == "double" and v is not None:
                    if not DECIMAL.match(v):
                        ok = False
                        break
                    v = float(v)
                row.append(v)
            if ok:
                want[(name, i)] = tuple(row)
    got = {(r["file_name"], r["record_in_file"]): tuple(r[c] for c, _ in RAW_COLUMNS)
           for r in jobs.retail_csv_ingest_job(spark, folder).collect()}
    assert got == want


def test_brand_groups_match_pairwise_check(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = dict(duckdb.sql(
        f"SELECT Product_Brand, count(*) FROM '{folder}/retail_raw.parquet' "
        "WHERE Product_Brand IS NOT NULL GROUP BY 1").fetchall())
    values = sorted(counts)
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in values:
        for b in values:
            if a < b and _lev(a.strip().lower(), b.strip().lower()) <= 2:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in values:
        groups.setdefault(find(v), []).append(v)
    want = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        canonical = min(members, key=lambda m: (-counts[m], m))
        for m in members:
            want[m] = (canonical, counts[m])
    got = {r["brand_value"]: (r["canonical"], r["n"])
           for r in jobs.brand_spelling_variants_job(spark, folder).collect()}
    assert got == want
