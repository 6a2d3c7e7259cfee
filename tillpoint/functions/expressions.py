"""Column expressions shared by the jobs. All are built-in Spark functions (JVM side, codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that a missing number is missing however it was written."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def first_instant_of_month(ts: str | Column) -> Column:
    """Midnight of day 1 of the timestamp's month, as TIMESTAMP_NTZ."""
    ts = col_of(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


# A date written month/day/year with 1-2 digit month and day and a 4-digit year.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_mdy(text: str | Column) -> Column:
    """Parse M/d/yyyy text into a TIMESTAMP_NTZ at midnight; anything else, or a day that
    does not exist (2/30/2024), gives NULL."""
    text = col_of(text)
    ok = text.rlike(MDY_PATTERN)
    month = F.regexp_extract(text, MDY_PATTERN, 1).cast("int")
    day = F.regexp_extract(text, MDY_PATTERN, 2).cast("int")
    year = F.regexp_extract(text, MDY_PATTERN, 3).cast("int")
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts)


def guarded_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """scale * numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator * F.lit(float(scale)), denominator.cast("double"))


def band(value: Column, rules: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """A `when` chain: the first rule whose condition holds gives the label."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


# ---- the retail banding rules -------------------------------------------------------------

def nps_category(rating: str | Column) -> Column:
    """Rating 4 and up Promoter, 2 and below Detractor, otherwise Passive."""
    r = col_of(rating)
    return band(r, [(r >= 4, "Promoter"), (r <= 2, "Detractor")], "Passive")


def order_size_bucket(quantity: str | Column) -> Column:
    """1 Single Item; up to 3 Small Cart (zero and negatives too); up to 10 Medium Cart;
    otherwise Large Cart."""
    q = col_of(quantity)
    return band(q, [(q == 1, "Single Item"), (q <= 3, "Small Cart"), (q <= 10, "Medium Cart")],
                "Large Cart")


def rating_tier(avg_rating: str | Column) -> Column:
    r = col_of(avg_rating)
    return band(r, [(r >= 4.5, "Excellent"), (r >= 4.0, "Good"), (r >= 3.0, "Average")], "Poor")


def value_segment(revenue: str | Column) -> Column:
    v = col_of(revenue)
    return band(v, [(v >= 5000, "Platinum"), (v >= 2000, "Gold"), (v >= 500, "Silver")], "Bronze")


# Age bands: right-closed intervals on these edges, labelled in order.
AGE_EDGES = [-1, 24, 34, 49, 64, 100]
AGE_LABELS = ["<25", "25-34", "35-49", "50-64", "65+"]


def age_group(age: str | Column) -> Column:
    """Right-closed bands (-1,24] (24,34] (34,49] (49,64] (64,100]; NULL outside."""
    a = col_of(age)
    rules = [((a > lo) & (a <= hi), label)
             for lo, hi, label in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS)]
    return band(a, rules, None)


def age_group_position(label: str | Column) -> Column:
    """Sort position of an age band; NULL sorts after all bands."""
    lab = col_of(label)
    expr = None
    for i, name in enumerate(AGE_LABELS):
        expr = F.when(lab == name, F.lit(i)) if expr is None else expr.when(lab == name, F.lit(i))
    return expr.otherwise(F.lit(len(AGE_LABELS)))


PRICE_TIERS = ["Budget", "Mid-Range", "Premium", "Luxury"]


def quartile_tier(rank: str | Column, n: str | Column, labels: Sequence[str] = PRICE_TIERS) -> Column:
    """Tier of ordinal rank r (1..n) cut into len(labels) equal spans of the rank range:
    tier k holds ranks above 1+(k-1)(n-1)/K up to 1+k(n-1)/K, rank 1 is the first tier.
    Integer arithmetic, so the cut points are exact."""
    r = col_of(rank).cast("long")
    n = col_of(n).cast("long")
    k = len(labels)
    # ceil(K (r-1) / (n-1)) computed on integers; rank 1 (and n = 1) go to the first tier
    tier = F.when((n <= 1) | (r <= 1), F.lit(1)).otherwise(
        F.floor((F.lit(k) * (r - 1) + n - 2) / (n - 1)).cast("int"))
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(tier == i, F.lit(label)) if expr is None else expr.when(tier == i, F.lit(label))
    return expr


def day_name(ts: str | Column) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(col_of(ts), "EEEE")


def trunc_to_long(c: str | Column) -> Column:
    """Truncate a double toward zero into a bigint (3.9 -> 3, -3.9 -> -3)."""
    return col_of(c).try_cast("long")
