"""Orders in the transaction feed over time: who bought as what, what waits, and what could ship together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.expressions import parse_mdy, trunc_to_long
from tillpoint.operators.temporal import as_of_join, overlapping_pairs
from tillpoint.streaming.feed import latest_per_transaction, status_runs, wall_micros

FINISHED = ["Delivered", "Cancelled"]
SENT = ["Shipped", *FINISHED]


def segment_at_purchase(events: DataFrame, history: DataFrame) -> DataFrame:
    """Every feed transaction with the segment that its customer held at the start of the day of
    purchase, by the segment ``history``; NULL for customers without one by then."""
    orders = latest_per_transaction(events).select(
        F.col("Transaction_ID").alias("transaction_id"), trunc_to_long("Customer_ID").alias("customer_id"),
        parse_mdy("Date").alias("day"), F.col("Total_Amount").alias("total_amount"))
    orders = orders.where("customer_id is not null and day is not null")
    held = history.select("customer_id", "version", "customer_segment", F.col("valid_from").alias("segment_since"))
    found = as_of_join(orders, held, "customer_id", "day", "segment_since", ["customer_segment", "segment_since"], version="version")
    return found.withColumn("day", F.to_date("day"))


def combinable_orders(events: DataFrame) -> DataFrame:
    """Pairs of orders of one customer to one address that waited for shipping at the same time.  An
    order waits from its first event until it is sent, finished or cancelled."""
    place = ["customer_id", "Address", "City", "Zipcode"]
    keyed = events.where("Transaction_ID is not null")
    first = F.min_by(F.struct(F.col("Customer_ID").alias("customer_id"), *place[1:]), F.struct("arrived_at", "feed_seq"))
    waits = keyed.groupBy(trunc_to_long("Transaction_ID").alias("txn")).agg(
        first.alias("first"), F.min("arrived_at").alias("since"),
        F.min(F.when(F.col("Order_Status").isin(SENT), F.col("arrived_at"))).alias("until"))
    pairs = overlapping_pairs(waits.select("txn", "first.*", "since", "until"), place, "txn", "since", "until")
    return pairs.select(F.least("first", "second").alias("order_a"), F.greatest("first", "second").alias("order_b"),
                        trunc_to_long("customer_id").alias("customer_id"), F.col("begin").alias("together_from"),
                        F.col("end").alias("together_until"))


def order_backlog(events: DataFrame) -> DataFrame:
    """Orders that wait in each unfinished status at the end of every day, and how long they have.

    A stay is counted on each day whose end it covers."""
    after = Window.partitionBy("txn").orderBy("arrived_at", "feed_seq")
    stays = status_runs(events).withColumn("until", F.lead("arrived_at").over(after))
    stays = stays.where(F.col("st").isNull() | ~F.col("st").isin(FINISHED))
    last = events.agg(F.to_date(F.max("arrived_at")).alias("last"))
    final = F.coalesce(F.date_sub(F.to_date("until"), 1), "last")
    stays = stays.crossJoin(F.broadcast(last)).where(final >= F.to_date("arrived_at"))
    days = stays.withColumn("day", F.explode(F.sequence(F.to_date("arrived_at"), final)))
    hours = (F.unix_date(F.date_add("day", 1)).cast("double") * 86_400e6 - wall_micros("arrived_at")) / 3_600e6
    return days.groupBy("day", F.col("st").alias("order_status")).agg(
        F.count("*").alias("orders"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours"))
