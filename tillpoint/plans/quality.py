"""Data-quality jobs: validation with reasons, known defects, attribute conflicts, segment
history and the post-load consistency check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.expressions import parse_mdy

# Validation rules of the load and their reason codes.
REASON_RULES = {
    "missing_transaction_id": lambda: F.col("Transaction_ID").isNull(),
    "missing_customer_id": lambda: F.col("Customer_ID").isNull(),
    "bad_date": lambda: parse_mdy("Date").isNull(),
    "age_out_of_range": lambda: F.col("Age").isNotNull()
    & ((F.col("Age") < 18) | (F.col("Age") > 100)),
    "negative_amount": lambda: F.coalesce(F.col("Amount") < 0, F.lit(False))
    | F.coalesce(F.col("Total_Amount") < 0, F.lit(False)),
    "bad_quantity": lambda: F.col("Total_Purchases").isNotNull() & (F.col("Total_Purchases") <= 0),
    "bad_rating": lambda: F.col("Ratings").isNotNull()
    & ((F.col("Ratings") != F.floor("Ratings")) | (F.col("Ratings") < 1) | (F.col("Ratings") > 5)),
}


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the codes of every failed rule, sorted ascending (empty when valid)."""
    codes = sorted(REASON_RULES)
    arr = F.array(*[F.when(REASON_RULES[c](), F.lit(c)) for c in codes])
    return raw.withColumn("reasons", F.filter(arr, lambda x: x.isNotNull()))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantine rows with ``record_no`` and ``reasons``)."""
    tagged = with_reasons(raw)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = tagged.where(F.size("reasons") > 0).select("record_no", "reasons")
    return valid, quarantine


def quarantine_invalid_rows(raw: DataFrame) -> DataFrame:
    return split_valid(raw)[1]


def amount_total_mismatch(raw: DataFrame, above: float = 10.0) -> DataFrame:
    """Records whose total is more than ``above`` times unit amount x quantity.  Records without
    a positive amount and quantity have no such ratio and are left out."""
    priced = raw.where("Amount > 0 and Total_Purchases > 0")
    priced = priced.withColumn("expected_total", F.col("Amount") * F.col("Total_Purchases"))
    ratio = F.try_divide("Total_Amount", "expected_total")
    return (priced.select("record_no", "Transaction_ID", "expected_total", "Total_Amount", ratio.alias("ratio"))
                  .where(F.col("ratio") > above))


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def month_label_disagreement(raw: DataFrame) -> DataFrame:
    """How often the month's name is another than that of the parsed date, per pair of months.  A
    label that names no month counts under its own text."""
    names = F.array(*map(F.lit, MONTHS))
    place = F.array_position(F.transform(names, F.lower), F.lower(F.btrim("Month")))
    label = F.when(place > 0, F.get(names, (place - 1).cast("int"))).otherwise(F.col("Month"))
    named = F.get(names, F.month(parse_mdy("Date")) - 1)
    return (raw.select(label.alias("month_label"), named.alias("date_month"))
               .where("month_label <> date_month")
               .groupBy("month_label", "date_month").agg(F.count("*").alias("records")))


def repeat_transaction_ids(clean: DataFrame) -> DataFrame:
    """Transaction numbers found on two or more clean rows."""
    return (clean.groupBy(F.col("Transaction_ID").alias("transaction_id"))
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("Customer_ID").alias("customers"),
                      F.sum("Total_Amount").alias("total_amount"))
                 .where(F.col("rows") >= 2))


CONFLICT_ATTRIBUTES = {"n_names": "Name", "n_emails": "Email", "n_ages": "Age",
                       "n_genders": "Gender", "n_incomes": "Income",
                       "n_segments": "Customer_Segment"}


def customer_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose attributes take more than one value across their rows."""
    out = clean.groupBy(F.col("Customer_ID").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(src).alias(name) for name, src in CONFLICT_ATTRIBUTES.items()])
    any_conflict = None
    for name in CONFLICT_ATTRIBUTES:
        cond = F.col(name) > 1
        any_conflict = cond if any_conflict is None else any_conflict | cond
    return out.where(any_conflict)


def customer_segment_history(clean: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Each customer's segment as versions: maximal runs of equal segment in (Date_Key,
    record_no) order, with validity from the run's first date to the next run's first date.

    Rows are ordered within chunks -- one per (customer, day, block of ``chunk_rows`` record
    numbers).  Chunks are stitched within their day, and days within their customer, so the
    window of a customer with very many rows holds one row per day."""
    rows = clean.select(F.col("Customer_ID").alias("customer_id"),
                        F.col("Date_Key").alias("d"), F.col("record_no").alias("rn"),
                        F.col("Customer_Segment").alias("seg"))
    rows = rows.withColumn("b", F.floor(F.col("rn") / F.lit(chunk_rows)).cast("long"))
    day, chunk = ["customer_id", "d"], ["customer_id", "d", "b"]
    over_days = Window.partitionBy("customer_id").orderBy("d")
    over_chunks = Window.partitionBy(*day).orderBy("b")
    in_chunk = Window.partitionBy(*chunk).orderBy("rn")
    earlier = (Window.unboundedPreceding, -1)

    # a segment in a struct: NULL then means that there is no row before, not an unknown segment
    rows = rows.withColumn("seg", F.struct("seg")).withColumn("before", F.lag("seg").over(in_chunk))
    chunks = rows.groupBy(*chunk).agg(F.max_by("seg", "rn").alias("last"))
    days = (chunks.groupBy(*day).agg(F.max_by("last", "b").alias("last"))
                  .select(*day, F.lag("last").over(over_days).alias("day_before")))
    chunks = chunks.select(*chunk, F.lag("last").over(over_chunks).alias("chunk_before"))
    starts = (rows.join(chunks.join(days, day), chunk)
                  .where(~F.col("seg").eqNullSafe(F.coalesce("before", "chunk_before", "day_before")))
                  .select(*chunk, "rn", "seg.seg"))

    chunks = starts.groupBy(*chunk).agg(F.count(F.lit(1)).alias("k"))
    days = (chunks.groupBy(*day).agg(F.sum("k").alias("k"))
                  .select(*day, F.sum("k").over(over_days.rowsBetween(*earlier)).alias("day_offset"),
                          F.lead("d").over(over_days).alias("next_day")))
    chunks = chunks.select(*chunk, F.sum("k").over(over_chunks.rowsBetween(*earlier)).alias("chunk_offset"),
                           F.lead("d").over(over_chunks).alias("same_day"))
    starts = starts.join(chunks.join(days, day), chunk)
    version = (F.coalesce("day_offset", F.lit(0)) + F.coalesce("chunk_offset", F.lit(0))
               + F.row_number().over(in_chunk))
    valid_to = F.coalesce(F.lead("d").over(in_chunk), "same_day", "next_day")
    return starts.select("customer_id", version.cast("int").alias("version"),
                         F.col("seg").alias("customer_segment"), F.col("d").alias("valid_from"),
                         valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("actual", T.DoubleType(), True),
    T.StructField("expected", T.DoubleType(), True),
    T.StructField("passed", T.BooleanType(), False),
])


def consistency_checks(spark: SparkSession, clean: DataFrame, tables: dict[str, DataFrame],
                       rel_tol: float = 1e-9) -> DataFrame:
    """One row per check of the published star schema against the clean rows."""
    fact = tables["fact_transactions"]
    dims = {"product_id": tables["dim_products"], "location_id": tables["dim_geography"],
            "logistics_id": tables["dim_logistics"], "customer_id": tables["dim_customers"]}
    fact_stats = fact.agg(F.count(F.lit(1)).alias("rows"),
                          F.sum("total_amount").alias("revenue")).first()
    # Orphans are looked for among the fact's distinct keys (reduced on the map side), not by
    # joining every fact row to every dimension; rows are counted only if an orphan key exists.
    orphan_keys = None
    for key, dim in dims.items():
        missing = (fact.select(F.col(key).alias("k")).distinct()
                       .join(dim.select(F.col(key).alias("k")), "k", "left_anti")
                       .select(F.lit(key).alias("key"), "k"))
        orphan_keys = missing if orphan_keys is None else orphan_keys.unionByName(missing)
    found = orphan_keys.count()
    orphans = 0
    if found:
        keyed = fact
        flag_any = F.lit(False)
        for key, dim in dims.items():
            flag = f"__has_{key}"
            keyed = keyed.join(dim.select(key).distinct().withColumn(flag, F.lit(True)), key,
                               "left")
            flag_any = flag_any | F.col(flag).isNull()
        orphans = keyed.where(flag_any).count()
    clean_rows = clean.count()
    prod = tables["dim_products"].agg(F.max("product_id"), F.count(F.lit(1)),
                                      F.sum("total_revenue")).first()
    geo = tables["dim_geography"].agg(F.max("location_id"), F.count(F.lit(1))).first()
    log = tables["dim_logistics"].agg(F.max("logistics_id"), F.count(F.lit(1))).first()
    cust = tables["dim_customers"].agg(F.sum("lifetime_revenue")).first()

    def check(name, actual, expected):
        a = None if actual is None else float(actual)
        e = None if expected is None else float(expected)
        ok = (a is not None and e is not None
              and abs(a - e) <= rel_tol * max(abs(a), abs(e), 1e-300)) or (a == e)
        return (name, a, e, bool(ok))

    rows = [
        check("fact_rows", fact_stats["rows"], clean_rows),
        check("orphan_keys", orphans, 0),
        check("dense_product_ids", prod[0] or 0, prod[1]),
        check("dense_location_ids", geo[0] or 0, geo[1]),
        check("dense_logistics_ids", log[0] or 0, log[1]),
        check("fact_vs_product_revenue", fact_stats["revenue"], prod[2]),
        check("fact_vs_customer_revenue", fact_stats["revenue"], cust[0]),
    ]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


class ConsistencyError(RuntimeError):
    pass


def require_consistent(checks: DataFrame) -> DataFrame:
    """Raise when any check failed; return the checks otherwise."""
    failed = [r["check"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise ConsistencyError(f"warehouse checks failed: {', '.join(failed)}")
    return checks
