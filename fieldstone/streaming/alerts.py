"""The traffic alert policy as a Structured Streaming job.

Points arrive out of order and may be delivered twice. Each instance keeps its unfinished points in
a map from 60 s bucket to points, so a micro-batch touches only the buckets that it has points for. A
timer at each bucket's end runs once the watermark has passed it: the bucket's counter deltas
(reset-aware) give its rate, which steps the instance's incident. A run of 5 breaching buckets opens
an incident; a later bucket that does not breach closes it ('recovered'); 1800 s without a bucket
closes it ('no_data'), by a timer of its own.

Each micro-batch's incident changes go to two tables, the notifications and the closed incidents, under
the batch's number, so a batch that is replayed after a restart adds nothing. Results equal the batch
job's incidents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

import fieldstone
from fieldstone.plans import monitoring
from fieldstone.session import ship_package
from fieldstone.sources.batches import append_batch

POINT_SCHEMA = "ts timestamp, resource_type string, metric_type string, instance_id string, zone string, value bigint"
EVENT_SCHEMA = ("instance_id string, event string, event_at timestamp, opened_at timestamp, "
                "closed_at timestamp, close_reason string")
SERIES_STATE = "last_value bigint, last_end bigint, breached boolean, run_length int, opened_at bigint"
MICROS = 1_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class IncidentProcessor(StatefulProcessor):
    """Follows one instance: its unfinished buckets, and where its last finished one left the incident."""

    def __init__(self, period_s: int, threshold: float, duration_s: int, auto_close_s: int):
        self.period, self.auto_close, self.threshold = period_s * MICROS, auto_close_s * MICROS, threshold * period_s
        self.needed = -(-duration_s // period_s)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buckets = handle.getMapState("buckets", "start bigint", "ts array<bigint>, value array<bigint>")
        self.series = handle.getValueState("series", SERIES_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[int, dict[int, int]] = {}
        for part in rows:
            for ts, value in zip(part["ts_us"].tolist(), part["value"].tolist(), strict=True):
                arrived.setdefault(ts // self.period * self.period, {})[ts] = value
        for start, points in arrived.items():
            if self.buckets.containsKey((start,)):
                points = dict(zip(*self.buckets.getValue((start,)), strict=True)) | points
            else:
                self.handle.registerTimer((start + self.period) // 1000)
            self.buckets.updateValue((start,), (list(points), list(points.values())))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Timers run in time order: all buckets that end earlier are finished."""
        now = expiredTimerInfo.getExpiryTimeInMs() * 1000
        last_value, last_end, breached, run_length, opened_at = self.series.get() or (None, None, False, 0, None)
        events = []

        def close(at: int, reason: str) -> None:
            events.append((key[0], "closed", at, opened_at, at, reason))

        start, rise = now - self.period, None
        if self.buckets.containsKey((start,)):
            for _, value in sorted(zip(*self.buckets.getValue((start,)), strict=True)):
                if last_value is not None:
                    rise = (rise or 0) + (value if value < last_value else value - last_value)
                last_value = value
            self.buckets.removeKey((start,))
        if opened_at is not None and start >= last_end + self.auto_close:
            close(last_end + self.auto_close, "no_data")
            opened_at, run_length = None, 0
        if rise is not None:
            breach = rise > self.threshold
            if opened_at is not None and not breach:
                close(now, "recovered")
                opened_at, run_length = None, 0
            elif opened_at is None:
                run_length = (run_length + 1 if breached and last_end == start else 1) if breach else 0
                if run_length == self.needed:
                    opened_at = now
                    events.append((key[0], "opened", now, now, None, None))
            last_end, breached = now, breach
            if opened_at is not None:
                # A bucket that starts just before the deadline ends this much later.
                self.handle.registerTimer((last_end + self.auto_close + self.period) // 1000)
        self.series.update((last_value, last_end, breached, run_length, opened_at))
        if events:
            out = pd.DataFrame(events, columns=["instance_id", "event", "event_at", "opened_at", "closed_at", "close_reason"])
            for c in ("event_at", "opened_at", "closed_at"):
                out[c] = pd.to_datetime(out[c], unit="us", utc=True)
            yield out

    def close(self) -> None:
        pass


def incident_events(points: DataFrame, watermark: str = "15 minutes") -> DataFrame:
    """Streaming incident changes (opened / closed) of the request-count series of VM instances."""
    timed = points.withWatermark("ts", watermark)
    requests = (F.col("resource_type") == monitoring.RESOURCE_TYPE) & (F.col("metric_type") == monitoring.REQUEST_METRIC)
    # Refers to the event time, so it stays above the watermark: every point moves event time.
    chosen = (timed.where(F.when(requests, F.col("ts").isNotNull()).otherwise(F.lit(False)))
              .select("instance_id", "ts", F.unix_micros("ts").alias("ts_us"), "value"))
    processor = IncidentProcessor(monitoring.PERIOD_SECONDS, monitoring.THRESHOLD, monitoring.DURATION_SECONDS, monitoring.AUTO_CLOSE_SECONDS)
    return chosen.groupBy("instance_id").transformWithStateInPandas(processor, EVENT_SCHEMA, "Append", "EventTime")


def start_request_alerts(spark: SparkSession, source: str, incidents_path: str, outbox_path: str, checkpoint: str,
                         channels: DataFrame, watermark: str = "15 minutes", available_now: bool = True) -> StreamingQuery:
    """Run the policy over parquet point files arriving at ``source``.

    Closed incidents go to ``incidents_path`` and notifications to ``outbox_path``, both to be read with
    :func:`fieldstone.sources.batches.read_batches`.
    """
    ship_package(spark, fieldstone)
    events = incident_events(spark.readStream.schema(POINT_SCHEMA).parquet(source), watermark)

    def write(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        closed = batch.where(F.col("event") == "closed").select("instance_id", "opened_at", "closed_at", "close_reason")
        append_batch(closed, incidents_path, number)
        append_batch(monitoring.notify(batch.select("instance_id", "event", "event_at"), channels), outbox_path, number)
        batch.unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # Maps and timers need this state store. A query keeps the settings that it started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
