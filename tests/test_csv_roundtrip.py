"""Typed rows written as CSV files by Spark and read back by the export parser."""

import os
import tempfile

from tillpoint.schema import DATA_COLUMNS, RAW_SCHEMA
from tillpoint.sources.csv_export import read_export_folder


def test_round_trip(spark, scratch):
    # made-up records with commas, quotes, line breaks, non-ASCII letters and missing values
    rows = []
    for i in range(1, 41):
        d = {f.name: None for f in RAW_SCHEMA.fields}
        for c, t in ((f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields):
            if c == "record_no":
                d[c] = i
                continue
            d[c] = (i * 1.25 + 1e9 if c == "Transaction_ID" else float(i) / 3) \
                if t == "double" else f"v{i} {c}"
        d["Address"] = f'{i} "Main" St, Apt {i}\nrear' if i % 3 == 0 else f"{i} Elm Rd"
        d["Name"] = "Zoë Ångström" if i % 5 == 0 else None if i % 7 == 0 else f"N{i}"
        d["Age"] = None if i % 4 == 0 else float(i)
        rows.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    df = spark.createDataFrame(rows, RAW_SCHEMA).drop("record_no")
    out = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    path = os.path.join(out, "files")
    (df.repartition(3).write.option("header", "true").option("escape", '"')
       .option("quoteAll", "false").csv(path))
    good, bad = read_export_folder(spark, path)
    assert bad.count() == 0
    got = sorted(tuple(r[c] for c in DATA_COLUMNS) for r in good.collect())
    want = sorted(tuple(r[c] for c in DATA_COLUMNS) for r in df.collect())
    assert got == want
