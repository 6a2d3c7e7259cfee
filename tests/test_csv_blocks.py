"""CSV files read in blocks of any size give what whole files give.  The texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tillpoint.schema import DATA_COLUMNS, NUMERIC_COLUMNS
from tillpoint.sources.csv_blocks import read_export_blocks
from tillpoint.sources.csv_export import read_export_folder
from tillpoint.sources.tables import read_table

HEADER = ",".join(DATA_COLUMNS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def in_blocks(spark, folder, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        return [rows(df) for df in read_export_blocks(spark, folder)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.fixture(scope="module")
def odd_files(scratch):
    """Quotes and line ends in any place, closed or not."""
    from pathlib import Path
    folder = Path(scratch) / "odd-csv"
    folder.mkdir()
    rng = random.Random(11)
    texts = ['"a, ""b"""', '"two\nlines"', '"three\r\nlong\nlines, with commas"', 'Apt 5" wide', '"open', '"x"y', '""', "plain", '"\n"', '",\n,"', "é"]
    for name in range(6):
        lines = []
        for _ in range(30):
            row = {c: "1.0" if c in NUMERIC_COLUMNS else "x" for c in DATA_COLUMNS}
            for c in rng.sample(["Address", "Name", "City", "products"], 2):
                row[c] = rng.choice(texts if name < 4 else texts[:4])
            lines.append(",".join(row[c] for c in DATA_COLUMNS) + rng.choice(["", "", "", ",more", "\n"]))
        text = rng.choice(["", "\ufeff"]) + HEADER + "\n" + rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", '\n"never closed'])
        (folder / f"{name}.csv").write_text(text, newline="")
    (folder / "empty.csv").write_text("")
    (folder / "header.csv").write_text(HEADER)
    return str(folder)


@pytest.mark.parametrize("size", [150, 1_000, 10_000_000])
def test_any_block_size_gives_the_same_records(spark, odd_files, size):
    whole = [rows(df) for df in read_export_folder(spark, odd_files)]
    assert in_blocks(spark, odd_files, size) == whole and len(whole[0]) > 100


def test_export_files_in_blocks(spark, data_dir, scratch):
    from pathlib import Path
    folder = Path(scratch) / "export-csv"
    folder.mkdir()
    for i, r in enumerate(read_table(spark, f"{data_dir}/sf0.001", "retail_export_files").select(F.col("content")).collect()):
        (folder / f"{i}.csv").write_text(r["content"], newline="")
    assert in_blocks(spark, str(folder), 5_000) == [rows(df) for df in read_export_folder(spark, str(folder))]
