"""Alerts for orders that stay in one unfinished status for too long, raised once, when they fall due.

Each transaction keeps a little state: the status it is in and since when, whether that has been
reported, and hashes of the events it has had, so that redeliveries change nothing.  A timer on the
arrival times of the feed goes off when a stay falls due, to two milliseconds, also if no event of that order comes any more.
Nothing that was written is read again.  After a stop the stream goes on from its state, and a batch that
runs again replaces its own alerts.  Files must land in the order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tillpoint.functions.expressions import trunc_to_long
from tillpoint.schema import DATA_COLUMNS
from tillpoint.streaming.feed import wall_micros
from tillpoint.streaming.runner import _batch_path, feed_event_stream

FINISHED = ("Delivered", "Cancelled")
LIMIT_HOURS = 72
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Stays(StatefulProcessor):
    """The current stay of one transaction; times are microseconds."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("stay", "status string, since long, reported boolean, seen array<long>")

    def due(self, status: str | None, since: int, reported: bool, now: int) -> bool:
        return status not in FINISHED and not reported and now >= since + self.limit

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        status, since, reported, seen = self.state.get() or (None, None, False, [])
        seen = set(seen)
        for row in sorted(rows, key=lambda r: (r["at"], r["feed_seq"])):
            if row["digest"] in seen:
                continue
            seen.add(row["digest"])
            if since is None or row["status"] != status:
                if since is not None and self.due(status, since, reported, row["at"]):
                    yield Row(transaction_id=key[0], order_status=status, since=since)
                status, since, reported = row["status"], row["at"], False
                if status not in FINISHED:
                    self.handle.registerTimer((since + self.limit) // 1000 - 1)
        self.state.update((status, since, reported, sorted(seen)))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        status, since, reported, seen = self.state.get()
        # a timer of an earlier stay goes off too; that one was judged when it ended
        if self.due(status, since, reported, (expiredTimerInfo.getExpiryTimeInMs() + 2) * 1000):
            self.state.update((status, since, True, seen))
            yield Row(transaction_id=key[0], order_status=status, since=since)

    def close(self) -> None:
        pass


def start_stalled_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str, *, hours: int = LIMIT_HOURS,
                         available_now: bool = False) -> StreamingQuery:
    """Write an alert to ``table`` for each stay of ``hours`` or more in an unfinished status."""
    at = wall_micros("arrived_at")
    events = feed_event_stream(spark, landing).where("Transaction_ID is not null").select(
        trunc_to_long("Transaction_ID").alias("txn"), at.alias("at"), F.timestamp_micros(at).alias("arrival"), "feed_seq",
        F.col("Order_Status").alias("status"), F.xxhash64(*DATA_COLUMNS).alias("digest"))
    alerts = events.withWatermark("arrival", "1 millisecond").groupBy("txn").transformWithState(
        statefulProcessor=Stays(hours * 3_600_000_000), outputStructType="transaction_id long, order_status string, since long",
        outputMode="Append", timeMode="EventTime")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table, "alerts", batch_id))

    writer = alerts.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS_DB)  # keyed state with timers needs it; a query keeps what it started with
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)


def read_alerts(spark: SparkSession, table: str, *, hours: int = LIMIT_HOURS) -> DataFrame:
    """(transaction_id, order_status, since, due_at) of all alerts so far."""
    since = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(since / 1000000 AS DECIMAL(18, 6)))")
    rows = spark.read.parquet(f"{table.rstrip('/')}/alerts").select("transaction_id", "order_status", since.alias("since"))
    return rows.withColumn("due_at", F.col("since") + F.expr(f"INTERVAL {hours} HOURS"))
