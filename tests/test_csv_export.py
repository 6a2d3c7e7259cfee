from tillpoint.schema import DATA_COLUMNS
from tillpoint.sources.csv_export import typed_records

HEADER = ",".join(DATA_COLUMNS)


def _line(**over):
    vals = {c: "x" for c in DATA_COLUMNS}
    for c in ("Transaction_ID", "Customer_ID", "Phone", "Zipcode", "Age", "Year",
              "Total_Purchases", "Amount", "Total_Amount", "Ratings"):
        vals[c] = "1.0"
    vals.update(over)
    return ",".join(vals[c] for c in DATA_COLUMNS)


def test_parse_quotes_tokens_and_bad_records(spark):
    # Made-up export text exercising the quirks of the format.
    good_quoted = _line(Address='"12 Main St, ""Back"" door\nUnit B"', Name="NA", Email="")
    bad_number = _line(Age="abc")
    short = ",".join(_line().split(",")[:-1])
    long = _line() + ",extra"
    text = "﻿" + HEADER + "\r\n" + _line(Amount="NaN") + "\r\n\r\n" + good_quoted + "\n" + \
        bad_number + "\n" + short + "\n" + long + "\n"
    files = spark.createDataFrame([("f1.csv", text)], "file_name string, content string")
    rows = {r["record_in_file"]: r for r in typed_records(files).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["reason"] is None and rows[1]["Amount"] is None
    assert rows[2]["reason"] is None
    assert rows[2]["Address"] == '12 Main St, "Back" door\nUnit B'
    assert rows[2]["Name"] is None and rows[2]["Email"] is None
    assert rows[3]["reason"] == "unparsable_number:Age"
    assert rows[4]["reason"] == "field_count" and rows[5]["reason"] == "field_count"


def test_header_order_decides_columns(spark):
    cols = list(reversed(DATA_COLUMNS))
    values = {c: ("2.5" if c == "Age" else "7.0") for c in DATA_COLUMNS}
    values["Name"] = "Ann"
    text = ",".join(cols) + "\n" + ",".join(values[c] for c in cols) + "\n"
    files = spark.createDataFrame([("g.csv", text)], "file_name string, content string")
    r = typed_records(files).first()
    assert r["reason"] is None and r["Age"] == 2.5 and r["Name"] == "Ann"
