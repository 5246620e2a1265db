"""Occupancy and the event archive from one stream, with window state kept as a table.

Each micro-batch decodes its messages once, archives them, and adds them to the
windows still open. A window closes when its end is at or before the newest event
time of the batches so far less the allowed delay, so a late event counts exactly
in the windows that were open when its batch began, and order within a batch
plays no part. Closed windows are stored once.

State is one row per open window, room and visitor: a busy room spreads over all
tasks, and no task holds all of its visitors. Every step may run twice. The archive
and the serving table take only rows they lack, and a batch reads the state of the
batch before it, whatever an earlier attempt left behind.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atelier.operators.windows import LIKE, ROOM_KEYS, SUBMISSION_STARTED, VIEW, WINDOW_SIZE, WINDOW_SLIDE
from atelier.session import run_together
from atelier.sources.messages import MESSAGE_KEY_COLUMNS, decode_events
from atelier.sources.raw import DATE_COLUMN
from atelier.streaming.archive import archive_rows
from atelier.streaming.occupancy import ensure_serving, store_new_rows

DELAY_SECONDS = 10

_COUNTS = ["views", "likes", "submissions_started"]
_VISITS = ["window_start", "window_end", *ROOM_KEYS, "visitor_id"]
_STATE = (
    "window_start timestamp, window_end timestamp, exhibition_id string, room_id string, visitor_id string,"
    " views long, likes long, submissions_started long, newest_us long"
)
_PROGRESS = "batch_id long, newest_us long, visits string"


def visits(events: DataFrame) -> DataFrame:
    """A row for each event and window that holds it; :func:`add_visits` sums them up."""
    kinds = zip(_COUNTS, (VIEW, LIKE, SUBMISSION_STARTED))
    counts = [F.when(F.col("event_type") == kind, 1).otherwise(0).cast("long").alias(name) for name, kind in kinds]
    timed = events.where(F.col("event_time").isNotNull())
    rows = timed.select("event_time", *ROOM_KEYS, "visitor_id", *counts, F.unix_micros("event_time").alias("newest_us"))
    return rows.withColumn("w", F.window("event_time", WINDOW_SIZE, WINDOW_SLIDE)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *ROOM_KEYS, "visitor_id", *_COUNTS, "newest_us"
    )


def add_visits(rows: DataFrame) -> DataFrame:
    """Events per window, room and visitor, and the newest event time among them."""
    return rows.groupBy(*_VISITS).agg(*[F.sum(c).alias(c) for c in _COUNTS], F.max("newest_us").alias("newest_us"))


def windows_of(rows: DataFrame) -> DataFrame:
    """Occupancy windows from :func:`add_visits`."""
    return rows.groupBy("window_start", "window_end", *ROOM_KEYS).agg(
        F.count("visitor_id").alias("active_visitors"), *[F.sum(c).alias(c) for c in _COUNTS]
    )


def append_new_events(rows: DataFrame, path: str) -> None:
    """Append events whose message is not stored yet, in files partitioned by ``ingestion_date``.

    Stored messages are looked for only in the same days, partitions and ranges of
    offsets, which a batch that runs for the first time shares with no stored file.
    """
    spans = rows.groupBy(DATE_COLUMN, "topic_partition").agg(F.min("message_offset").alias("lo"), F.max("message_offset").alias("hi"))
    spans = spans.collect()  # one row a day and topic partition
    if not spans:
        return
    same = F.lit(False)
    for s in spans:
        span = F.col("message_offset").between(s.lo, s.hi) & F.col("topic_partition").eqNullSafe(F.lit(s.topic_partition))
        same |= span & (F.col(DATE_COLUMN) == F.lit(s[DATE_COLUMN]))
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path).where(same).select(*MESSAGE_KEY_COLUMNS)
    new = rows.join(stored, MESSAGE_KEY_COLUMNS, "left_anti").select(rows.columns)
    new.write.mode("append").partitionBy(DATE_COLUMN).parquet(path)


class WindowLedger:
    """Open windows between micro-batches, under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, serving_path: str, delay_seconds: int = DELAY_SECONDS):
        self.spark, self.path, self.serving_path, self.delay_us = spark, path, serving_path, delay_seconds * 1_000_000
        self.progress = os.path.join(path, "progress")
        self.last = None  # the newest row of the progress table, if this object wrote it
        ensure_serving(spark, serving_path)
        spark.createDataFrame([], _PROGRESS).write.mode("append").parquet(self.progress)

    def _before(self, batch_id: int | None) -> tuple[DataFrame | None, int | None]:
        """Open visits and the newest event time as the last batch before ``batch_id`` left them."""
        last = self.last
        if last is None or (batch_id is not None and last[0] >= batch_id):
            done = self.spark.read.schema(_PROGRESS).parquet(self.progress)
            if batch_id is not None:
                done = done.where(F.col("batch_id") < batch_id)
            last = done.orderBy(F.desc("batch_id")).first()
        return (self.spark.read.schema(_STATE).parquet(last[2]), last[1]) if last else (None, None)

    def _closed(self, newest_us: int) -> Column:
        return F.unix_micros("window_end") <= newest_us - self.delay_us

    def _store(self, rows: DataFrame, days: list[dt.date] | None = None) -> None:
        windows = windows_of(rows).withColumn("inserted_at", F.current_timestamp())
        store_new_rows(windows, self.serving_path, unique=True, days=days)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Count a batch's events in the windows open so far, then store the windows it closes."""
        held, newest_us = self._before(batch_id)
        rows = visits(events)
        if held is not None:
            rows = rows.where(~self._closed(newest_us)).unionByName(held)
        rows = add_visits(rows).persist()
        try:
            latest, days = rows.agg(F.max("newest_us"), F.collect_set(F.to_date("window_start"))).first()
            if latest is None:
                return  # nothing counted and nothing open, so the state before still holds
            newest_us = max(latest, newest_us or latest)
            state = os.path.join(self.path, "visits", f"{batch_id}-{uuid.uuid4().hex[:12]}")
            run_together(
                self.spark,
                lambda: self._store(rows.where(self._closed(newest_us)), days),
                lambda: rows.where(~self._closed(newest_us)).write.parquet(state),
            )
            done = batch_id, newest_us, state
            row = [F.lit(v).alias(c) for v, c in zip(done, ("batch_id", "newest_us", "visits"))]
            self.spark.range(1, numPartitions=1).select(*row).write.mode("append").parquet(self.progress)
            self.last = done
        finally:
            rows.unpersist()

    def finish(self) -> None:
        """Store the windows still open, when no more messages will come."""
        held, _ = self._before(None)
        if held is not None:
            self._store(held)


def start_activity_stream(
    messages: DataFrame, checkpoint: str, ledger: WindowLedger, archive_path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Feed the serving table of ``ledger``, and the archive if it has a path, from one checkpointed stream."""
    spark = messages.sparkSession
    if archive_path:
        empty = archive_rows(spark.createDataFrame([], messages.schema))
        empty.write.mode("append").partitionBy(DATE_COLUMN).parquet(archive_path)

    def take(batch: DataFrame, batch_id: int) -> None:
        if not archive_path:
            ledger.add(decode_events(batch), batch_id)
            return
        events = archive_rows(batch).persist()
        try:
            append_new_events(events, archive_path)
            ledger.add(events, batch_id)
        finally:
            events.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(**trigger) if trigger else writer).start()
