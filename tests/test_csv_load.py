"""From CSV files to the published tables, and files that are sent again.  All texts are made up."""

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tillpoint.plans.load import load_from_csv, load_warehouse, staging_clean
from tillpoint.schema import DATA_COLUMNS, NUMERIC_COLUMNS, PUBLISH_ORDER
from tillpoint.sources.csv_export import typed_records
from tillpoint.sources.tables import read_retail_raw
from tillpoint.sources.warehouse import read_published

HEADER = ",".join(DATA_COLUMNS)


def _line(**values):
    row = {c: "1.0" if c in NUMERIC_COLUMNS else "x" for c in DATA_COLUMNS} | values
    return ",".join(row[c] for c in DATA_COLUMNS)


def test_quote_inside_a_field_is_text(spark):
    text = "\n".join([HEADER, _line(Address='Apt 5" wide'), _line(Address='"a, ""b"""'), _line(Address='"open')])
    files = spark.createDataFrame([("a.csv", text)], "file_name string, content string")
    rows = typed_records(files).orderBy("record_in_file").collect()
    assert [(r["reason"], r["Address"]) for r in rows] == [(None, 'Apt 5" wide'), (None, 'a, "b"'), (None, '"open')]


def test_csv_load_equals_typed_load(spark, data_dir, scratch):
    raw = read_retail_raw(spark, f"{data_dir}/sf0.001").orderBy("record_no")
    # written as CSV in files of 300 records, the later ones first
    def field(c):
        text = F.regexp_replace(F.col(c).cast("string"), '"', '""')
        return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))
    lines = raw.select("record_no", F.concat_ws(",", *map(field, DATA_COLUMNS)).alias("line")).collect()
    parts = [lines[i:i + 300] for i in range(0, len(lines), 300)]
    files = [(f"day/{i:04}.csv", "\n".join([HEADER, *(r["line"] for r in part)])) for i, part in enumerate(parts)]
    files[0] = (files[0][0], files[0][1] + "\ncut,short")
    table = spark.createDataFrame(files[::-1], "file_name string, content string")

    target = f"{scratch}/from-csv"
    stages = {r["stage"]: r for r in load_from_csv(spark, table, target).collect()}
    load_warehouse(spark, raw, f"{scratch}/from-table")
    assert stages["quarantine"]["rows"] == 1 and stages["extract"]["rows"] == len(lines)
    assert stages["clean"]["revenue"] == pytest.approx(stages["fact_transactions"]["revenue"])
    ours, theirs = read_published(spark, target), read_published(spark, f"{scratch}/from-table")
    for name in PUBLISH_ORDER:
        a, b = (sorted(map(tuple, x[name].collect()), key=lambda r: str(r[0])) for x in (ours, theirs))
        assert len(a) == len(b)
        if name == "fact_transactions":  # its first column repeats
            a, b = (sorted(x, key=str) for x in (a, b))
        for one, other in zip(a, b):
            assert [v if isinstance(v, float) else (v,) for v in one] == [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else (v,) for v in other], name
    load_from_csv(spark, table, target)
    assert len([v for v in os.listdir(target) if v.startswith("v=")]) == len(os.listdir(f"{target}/staging")) == 1
    assert len(os.listdir(f"{target}/staging/{os.listdir(f'{target}/staging')[0]}")) == 1
    with pytest.raises(FileNotFoundError):
        load_from_csv(spark, table.limit(0), target)
    assert staging_clean(spark, target).count() == stages["clean"]["rows"]
