"""tillpoint: turn messy retail transactions into a star schema and business reports on Spark.

Layers:

* ``sources``   -- reading the raw export (Parquet or CSV text), the warehouse tables, publishing.
* ``functions`` -- Column expressions: date parsing, banding rules, null handling.
* ``operators`` -- general DataFrame operators: cleaning, exact quantiles, dense keys,
  connected components, similarity joins, statistics.
* ``plans``     -- the retail jobs: cleaning, star schema, reports, profiling, load, checks.
* ``streaming`` -- the transaction feed and landing export files as Structured Streaming jobs.
"""

__version__ = "0.1.0"
