"""Table layouts of the retail export and the published star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 data columns of the export, in export order, with their declared types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Transaction_ID", T.DoubleType()),
    ("Customer_ID", T.DoubleType()),
    ("Name", T.StringType()),
    ("Email", T.StringType()),
    ("Phone", T.DoubleType()),
    ("Address", T.StringType()),
    ("City", T.StringType()),
    ("State", T.StringType()),
    ("Zipcode", T.DoubleType()),
    ("Country", T.StringType()),
    ("Age", T.DoubleType()),
    ("Gender", T.StringType()),
    ("Income", T.StringType()),
    ("Customer_Segment", T.StringType()),
    ("Date", T.StringType()),
    ("Year", T.DoubleType()),
    ("Month", T.StringType()),
    ("Time", T.StringType()),
    ("Total_Purchases", T.DoubleType()),
    ("Amount", T.DoubleType()),
    ("Total_Amount", T.DoubleType()),
    ("Product_Category", T.StringType()),
    ("Product_Brand", T.StringType()),
    ("Product_Type", T.StringType()),
    ("Feedback", T.StringType()),
    ("Shipping_Method", T.StringType()),
    ("Payment_Method", T.StringType()),
    ("Order_Status", T.StringType()),
    ("Ratings", T.DoubleType()),
    ("products", T.StringType()),
]

DATA_COLUMNS: list[str] = [name for name, _ in RAW_COLUMNS]
NUMERIC_COLUMNS: list[str] = [n for n, t in RAW_COLUMNS if isinstance(t, T.DoubleType)]
TEXT_COLUMNS: list[str] = [n for n, t in RAW_COLUMNS if isinstance(t, T.StringType)]

# File order of the export; it decides "first seen" everywhere.
ORDER_COLUMN = "record_no"

RAW_SCHEMA = T.StructType(
    [T.StructField(ORDER_COLUMN, T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in RAW_COLUMNS]
)

# Published star schema: table name -> ordered (column, Spark SQL type).
STAR_TABLES: dict[str, list[tuple[str, str]]] = {
    "dim_customers": [
        ("customer_id", "bigint"), ("customer_name", "string"), ("email", "string"),
        ("age", "double"), ("customer_gender", "string"), ("customer_income_level", "string"),
        ("customer_segment", "string"), ("lifetime_revenue", "double"),
        ("lifetime_transactions", "bigint"), ("first_purchase_date", "timestamp_ntz"),
        ("last_purchase_date", "timestamp_ntz"), ("avg_order_value", "double"),
        ("value_segment", "string"), ("age_group", "string"),
    ],
    "dim_products": [
        ("product_id", "bigint"), ("product_category", "string"), ("product_brand", "string"),
        ("product_type", "string"), ("avg_unit_price", "double"), ("total_units_sold", "double"),
        ("avg_rating", "double"), ("total_revenue", "double"), ("rating_tier", "string"),
        ("revenue_rank_in_category", "bigint"), ("price_tier", "string"),
    ],
    "dim_geography": [
        ("location_id", "bigint"), ("City", "string"), ("State", "string"),
        ("Country", "string"), ("Zipcode", "string"),
    ],
    "dim_logistics": [
        ("logistics_id", "bigint"), ("shipping_method", "string"), ("payment_method", "string"),
        ("order_status", "string"), ("feedback_sentiment", "string"),
    ],
    "fact_transactions": [
        ("transaction_id", "bigint"), ("transaction_date", "timestamp_ntz"),
        ("customer_id", "bigint"), ("product_id", "bigint"), ("location_id", "bigint"),
        ("logistics_id", "bigint"), ("quantity", "double"), ("unit_price", "double"),
        ("total_amount", "double"), ("rating", "bigint"), ("nps_category", "string"),
        ("order_size_bucket", "string"), ("is_delivered", "bigint"), ("is_cancelled", "bigint"),
        ("is_same_day_shipping", "bigint"), ("day_of_week", "string"), ("quarter", "int"),
    ],
}

# Dimensions are written before the fact, and removed after it.
PUBLISH_ORDER = ["dim_customers", "dim_products", "dim_geography", "dim_logistics",
                 "fact_transactions"]
