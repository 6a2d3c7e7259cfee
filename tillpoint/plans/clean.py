"""The retail cleaning job, in its fixed order.

1. deduplicate rows equal in all 30 data columns, keeping the first in file order;
2. drop rows without a transaction or customer number;
3. fix the two known brand misspellings (whole value, exact);
4. parse ``Date`` as M/d/yyyy into ``Date_Key``; fill invalid dates with the median date and
   copy ``Date_Key`` back into ``Date``;
5. fill numeric gaps with exact column medians;
6. fill text gaps with each column's most frequent value ('Unknown' when it has none);
7. clamp Age to [18, 100] and the two amounts to at least 0;
8. truncate both ids and Ratings to integers; Zipcode becomes integer text.

Medians and modes are taken over the rows after step 3, before any filling or clipping.
All statistics come from one materialised copy of those rows (released afterwards); the result
is a lazy projection with the statistics as literals.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.expressions import parse_mdy
from tillpoint.operators.cleaning import (
    clip_values,
    column_modes,
    dedup_rows,
    drop_missing_keys,
    impute_median,
    impute_mode,
    integer_text,
    standardize_values,
    truncate_to_integers,
)
from tillpoint.operators.quantiles import exact_medians
from tillpoint.schema import DATA_COLUMNS, ORDER_COLUMN

# Known brand misspellings and their corrections (whole value, case-sensitive).
BRAND_FIXES = {"Whirepool": "Whirlpool", "Mitsubhisi": "Mitsubishi"}

KEY_COLUMNS = ["Transaction_ID", "Customer_ID"]
MEDIAN_FILL_COLUMNS = ["Age", "Amount", "Total_Amount", "Total_Purchases", "Zipcode", "Ratings"]
CLIP_BOUNDS = {"Age": (18.0, 100.0), "Total_Amount": (0.0, None), "Amount": (0.0, None)}
INTEGER_COLUMNS = ["Transaction_ID", "Customer_ID", "Ratings"]
DATE_SOURCE = "Date"
DATE_KEY = "Date_Key"
MISSING_TEXT = "Unknown"

CLEAN_COLUMNS = [ORDER_COLUMN] + DATA_COLUMNS + [DATE_KEY]


@dataclass
class CleaningStats:
    """The statistics that cleaning fills gaps with; computed once per input."""
    median_date: str | None
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)


def prepare(raw: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Steps 1-3 plus the date parse: the rows every statistic is taken over.  ``shared`` spares
    rows without an equal the shuffle (see ``operators.cleaning.dedup_rows``)."""
    df = dedup_rows(raw, DATA_COLUMNS, ORDER_COLUMN, shared)
    df = drop_missing_keys(df, KEY_COLUMNS)
    df = standardize_values(df, "Product_Brand", BRAND_FIXES)
    return df.withColumn(DATE_KEY, parse_mdy(DATE_SOURCE))


def text_fill_columns(df: DataFrame) -> list[str]:
    """Every text column except the raw date, which is replaced by the parsed one."""
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in (DATE_SOURCE,)]


def compute_stats(prepared: DataFrame, *, materialize: bool = True) -> CleaningStats:
    """Median date, numeric medians and text modes of the prepared rows.

    The medians need a few passes over the data (see ``operators.quantiles``).  Unless the
    prepared rows are already a written table (``materialize=False``), the columns the
    statistics need are kept in memory and on disk for the duration and released afterwards."""
    seconds = "__date_seconds"
    d = F.col(DATE_KEY)
    num_cols = [c for c in MEDIAN_FILL_COLUMNS if c in prepared.columns]
    stats_input = prepared.select(
        *num_cols,
        (F.unix_date(F.to_date(d)).cast("double") * 86400.0).alias(seconds),
        *[F.col(c) for c in text_fill_columns(prepared)],
    )
    if materialize:
        stats_input = stats_input.persist(StorageLevel.MEMORY_AND_DISK)
        stats_input.count()  # fill the cache once, before the concurrent jobs read it
    try:
        # The median passes and the mode job are independent: submit them concurrently.
        with ThreadPoolExecutor(max_workers=2) as pool:
            meds_f = pool.submit(exact_medians, stats_input.select(*num_cols, seconds),
                                 num_cols + [seconds])
            modes_f = pool.submit(column_modes, stats_input, text_fill_columns(prepared))
            meds, modes = meds_f.result(), modes_f.result()
    finally:
        if materialize:
            stats_input.unpersist()
    med_seconds = meds.pop(seconds)
    median_date = None
    if med_seconds is not None:
        whole = int(med_seconds // 1)
        median_date = (_dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=whole)).isoformat(sep=" ")
    return CleaningStats(median_date=median_date, medians=meds, modes=modes)


def apply_stats(prepared: DataFrame, stats: CleaningStats) -> DataFrame:
    """Steps 4-8 as one projection over the prepared rows."""
    df = prepared
    fill_date = F.lit(stats.median_date).cast("timestamp_ntz")
    df = df.withColumn(DATE_KEY, F.coalesce(F.col(DATE_KEY), fill_date))
    df = df.withColumn(DATE_SOURCE, F.col(DATE_KEY))
    df = impute_median(df, MEDIAN_FILL_COLUMNS, stats.medians)
    df = impute_mode(df, text_fill_columns(prepared), MISSING_TEXT, stats.modes)
    df = clip_values(df, CLIP_BOUNDS)
    df = truncate_to_integers(df, INTEGER_COLUMNS)
    df = integer_text(df, "Zipcode")
    return df.select(*CLEAN_COLUMNS)


def clean_transactions(raw: DataFrame, stats: CleaningStats | None = None) -> DataFrame:
    """Clean raw transactions (``record_no`` + 30 data columns, NaN already NULL)."""
    prepared = prepare(raw)
    stats = stats if stats is not None else compute_stats(prepared)
    return apply_stats(prepared, stats)
