"""The warehouse's business rules as SQL functions, which the optimizer puts into a query as if they had
been written there.

``register_rules`` adds them to a session; then ``SELECT value_segment(lifetime_revenue) FROM
dim_customers`` works over the published tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name: the rule for x, a DOUBLE
RULES = {
    "nps_category": "CASE WHEN x >= 4 THEN 'Promoter' WHEN x <= 2 THEN 'Detractor' ELSE 'Passive' END",
    "order_size_bucket": "CASE WHEN x = 1 THEN 'Single Item' WHEN x <= 3 THEN 'Small Cart' WHEN x <= 10 THEN 'Medium Cart' "
                         "ELSE 'Large Cart' END",
    "age_group": "CASE WHEN x <= 24 THEN '<25' WHEN x <= 34 THEN '25-34' WHEN x <= 49 THEN '35-49' WHEN x <= 64 THEN '50-64' "
                 "WHEN x IS NOT NULL THEN '65+' END",
    "value_segment": "CASE WHEN x >= 5000 THEN 'Platinum' WHEN x >= 2000 THEN 'Gold' WHEN x >= 500 THEN 'Silver' ELSE 'Bronze' END",
}


def register_rules(spark: SparkSession) -> list[str]:
    """Make the rules callable by name in the session's SQL; returns their names."""
    for name, rule in RULES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x DOUBLE) RETURNS STRING RETURN {rule}")
    return list(RULES)
