"""Real-time fraud scoring as a Structured Streaming job.

The 10-minute velocity count needs every event of a customer in
[t - 600 s, t], including ones that arrive out of order.  Analytic windows
are not allowed on streams, so :class:`Velocity` keeps typed state for each
customer and lets timers do the counting:

* events wait in state until the watermark passes the end of their second;
  after that no event at or before that second can still be accepted, so
  the count is final and equals the batch result;
* one number holds the events of the window that ends at the last counted
  second.  Each second joins it by one timer and leaves it by another, so a
  customer with very many events costs no more for each of them;
* events behind the watermark are dropped by Spark before the state step.

Scored rows go to a realtime table.  A second stream follows that table with
a shorter trigger and passes on High and Critical rows.  Spark's file sink logs
the files of each committed batch and its file source reads that log, so
neither stream loses or repeats rows when it is restarted.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ledgerlake.sources.tables import make_folder
from ledgerlake.streaming.cdc import read_stream, start_stream
from ledgerlake.streaming.scoring import VELOCITY_SECONDS, alert_messages, score_events

EVENT_SCHEMA = ("transaction_id string, customer_id string, account_id string, "
                "transaction_date timestamp, amount double, merchant_category string, "
                "status string, is_international boolean")
OUT_SCHEMA = EVENT_SCHEMA + ", txn_count_10min bigint"
#: An event as it waits in state; its time is in microseconds.
WAITING = {"transaction_id": "string", "account_id": "string", "micros": "bigint",
           "amount": "double", "merchant_category": "string", "status": "string",
           "is_international": "boolean"}
WATERMARK = "10 minutes"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Velocity(StatefulProcessor):
    """Counts each event with those of the same customer in the ten minutes before it."""

    def init(self, handle) -> None:
        self.handle = handle
        event = ", ".join(f"{name}: {kind}" for name, kind in WAITING.items())
        self.waiting = handle.getMapState("waiting", "second bigint",
                                          f"events array<struct<{event}>>")
        self.counts = handle.getMapState("counts", "second bigint", "events bigint")
        self.window = handle.getValueState("window", "events bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[int, list[tuple]] = {}
        for row in rows:
            arrived.setdefault(row["micros"] // 1_000_000, []).append(
                tuple(row[name] for name in WAITING))
        for second, events in arrived.items():
            if self.waiting.containsKey((second,)):
                events = [tuple(e) for e in self.waiting.getValue((second,))[0]] + events
            self.waiting.updateValue((second,), (events,))
            self.handle.registerTimer((second + 1) * 1000)
            self.handle.registerTimer((second + VELOCITY_SECONDS + 2) * 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        # Timers of a customer come in order of time, so the window only moves forward.
        second = expiredTimerInfo.getExpiryTimeInMs() // 1000 - 1
        total = self.window.get()[0] if self.window.exists() else 0
        gone = (second - VELOCITY_SECONDS - 1,)
        if self.counts.containsKey(gone):
            total -= self.counts.getValue(gone)[0]
            self.counts.removeKey(gone)
        if self.waiting.containsKey((second,)):
            events = self.waiting.getValue((second,))[0]
            self.waiting.removeKey((second,))
            self.counts.updateValue((second,), (len(events),))
            total += len(events)
            for event in events:
                yield Row(customer_id=key[0], **dict(zip(WAITING, event)), txn_count_10min=total)
        if total:
            self.window.update((total,))
        else:
            self.window.clear()

    def close(self) -> None:
        pass


def velocity_stream(events: DataFrame) -> DataFrame:
    """Streaming rows with ``txn_count_10min`` under a 10-minute watermark."""
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    rows = events.where(F.col("transaction_date").isNotNull()).withColumn(
        "micros", F.unix_micros("transaction_date")).select(
            "customer_id", "transaction_date", *WAITING).withWatermark(
                "transaction_date", WATERMARK)
    out = ", ".join(f"{name} {kind}" for name, kind in WAITING.items())
    counted = rows.groupBy("customer_id").transformWithState(
        Velocity(), f"customer_id string, {out}, txn_count_10min bigint", "append", "eventTime")
    return counted.select(
        "transaction_id", "customer_id", "account_id",
        F.timestamp_micros("micros").alias("transaction_date"), "amount", "merchant_category",
        "status", "is_international", "txn_count_10min")


def scored_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return score_events(velocity_stream(read_stream(spark, source, "bank_transactions",
                                                    max_files)))


def start_scoring(spark: SparkSession, source: str, realtime_path: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = False,
                  trigger_seconds: int = 5):
    """Start the stream that scores transactions; returns the StreamingQuery."""
    return start_stream(scored_stream(spark, source, max_files), realtime_path, checkpoint,
                        trigger_seconds, available_now)


def start_alerts(spark: SparkSession, realtime_path: str, alerts_path: str, checkpoint: str,
                 messages_path: str | None = None, available_now: bool = False,
                 trigger_seconds: int = 1) -> list:
    """Start the streams that follow the scored rows; returns their StreamingQueries.

    High and Critical rows go to ``alerts_path`` and, as JSON messages, to
    ``messages_path``.  It may start before anything is scored.
    """
    make_folder(spark, realtime_path)
    scored = spark.readStream.schema(score_events(
        spark.createDataFrame([], OUT_SCHEMA)).schema).parquet(realtime_path)
    alerts = scored.where(F.col("fraud_risk_category").isin("High", "Critical"))
    queries = [start_stream(alerts, alerts_path, f"{checkpoint}/alerts", trigger_seconds,
                            available_now)]
    if messages_path:
        queries.append(start_stream(alert_messages(scored), messages_path,
                                    f"{checkpoint}/messages", trigger_seconds, available_now,
                                    file_format="json"))
    return queries
