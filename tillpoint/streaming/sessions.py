"""Shopping sessions of customers from the arriving transaction feed.

Every order counts once, by its first event.  The stream keeps one small row of state for each
transaction: its first event and the micro-batches in which its first and latest events came.  An
order is new where these are the same, so later status events and redeliveries add nothing, and no
batch reads what earlier ones have written.

A new session begins more than 24 hours after the order before, so the orders of one day always
belong together.  Each batch adds one row per customer and day; ``read_customer_sessions`` joins days
to sessions.  An order that arrives weeks late changes its day, and so extends or joins sessions that
were read before.  A customer has at most one row a day, however many orders.

After a stop the same batch runs again with the same time and writes the same partition again, so no
order is lost or counted twice.  Files must land in the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.functions.expressions import parse_mdy, trunc_to_long
from tillpoint.streaming.runner import _batch_path, feed_event_stream

TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
GAP = "INTERVAL 24 HOURS"


def order_time(date: str, time: str) -> Column:
    """Day (M/d/yyyy) and time (H:mm:ss) as one timestamp; NULL unless both are valid."""
    day = parse_mdy(date)
    hour, minute, second = (F.regexp_extract(time, TIME_PATTERN, k).try_cast("int") for k in (1, 2, 3))
    valid = F.col(time).rlike(TIME_PATTERN) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, F.try_make_timestamp_ntz(F.year(day), F.month(day), F.day(day), hour, minute, second))


def start_customer_sessions(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                            available_now: bool = False) -> StreamingQuery:
    """Add the orders of each micro-batch to ``table``, summed up by customer and day."""
    events = feed_event_stream(spark, landing).where("Transaction_ID is not null").withColumn("batch_time", F.current_timestamp())
    values = F.struct(trunc_to_long("Customer_ID").alias("customer_id"), order_time("Date", "Time").alias("at"), "Total_Amount")
    orders = events.groupBy(trunc_to_long("Transaction_ID").alias("txn")).agg(
        F.min_by(values, F.struct("arrived_at", "feed_seq")).alias("first"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("latest_batch"))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("first_batch = latest_batch and first.customer_id is not null and first.at is not null").select("first.*")
        days = new.groupBy("customer_id", F.to_date("at").alias("day")).agg(
            F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("orders"),
            F.coalesce(F.sum("Total_Amount"), F.lit(0.0)).alias("revenue"))
        days.write.mode("overwrite").parquet(_batch_path(table, "days", batch_id))

    writer = orders.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def join_days(days: DataFrame) -> DataFrame:
    """Sessions from rows of (customer_id, day, start, end, orders, revenue); several rows of one day
    are added up first."""
    totals = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    by_day = Window.partitionBy("customer_id").orderBy("day")
    new = F.coalesce(F.col("start") > F.lag("end").over(by_day) + F.expr(GAP), F.lit(True))
    days = days.groupBy("customer_id", "day").agg(*totals).withColumn("new", new.cast("int"))
    sessions = days.withColumn("session", F.sum("new").over(by_day)).groupBy("customer_id", "session").agg(*totals)
    return sessions.select("customer_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "orders", "revenue")


def read_customer_sessions(spark: SparkSession, table: str) -> DataFrame:
    """(customer_id, session_start, session_end, orders, revenue) of all orders so far."""
    return join_days(spark.read.parquet(f"{table.rstrip('/')}/days").drop("batch"))
