"""The streaming occupancy job and the serving table it feeds.

Messages are decoded leniently, stamped with a ten-second event-time
watermark and counted in five-minute windows sliding by one minute. Append
mode emits each window once, after the watermark passes its end; events later
than that count only in windows still open. Each micro-batch of closed windows
is published as aggregate JSON messages and stored in the serving table.

Nothing is ever deleted or overwritten. The topic is at-least-once, like a
broker: a micro-batch executed again after a failure may publish its windows
twice. The serving table is idempotent: a batch stores only rows whose window
key is not stored yet, so replays, re-executed batches and duplicate messages
add nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from atelier.functions.timefmt import utc_literal
from atelier.operators.windows import add_visitors, occupancy
from atelier.plans.occupancy import serving_rows
from atelier.schemas import SERVING_OCCUPANCY
from atelier.session import run_together
from atelier.sources.messages import decode_events, decode_windows, encode_windows, write_messages

WATERMARK = "10 seconds"
DAY_COLUMN = "window_date"
SERVING_KEYS = ["window_start", "exhibition_id", "room_id"]

SERVING_STORED = T.StructType(SERVING_OCCUPANCY.fields + [T.StructField(DAY_COLUMN, T.DateType())])


def windowed_occupancy(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Closed occupancy windows from a message stream, a row for each of their visitors.

    State holds a few counters per window and visitor. All rows of a window close in one micro-batch.
    """
    events = decode_events(messages).where(F.col("event_time").isNotNull())
    return occupancy(events.withWatermark("event_time", watermark), streaming=True, by_visitor=True)


def store_new_rows(rows: DataFrame, serving_path: str, unique: bool = False, days: Sequence[dt.date] | None = None) -> None:
    """Append serving rows whose window key the table does not hold yet.

    Only the storage days the rows touch are read for the check; a caller that knows
    them gives ``days``, and the rows are then computed once, while they are written.
    Rows repeated within ``rows`` keep one copy, unless the caller knows the keys are
    ``unique`` already (closed windows of an append-mode stream are). The table
    is partitioned by window date and sorted by window and room within each
    file, for data skipping on reads.
    """
    spark = rows.sparkSession
    distinct = rows if unique else rows.dropDuplicates(SERVING_KEYS)
    fresh = distinct.withColumn(DAY_COLUMN, F.to_date("window_start"))
    if days is None:
        fresh.persist()
    try:
        if days is None:
            days = [r[0] for r in fresh.select(DAY_COLUMN).distinct().collect()]
        if not days:
            return
        stored = (
            spark.read.schema(SERVING_STORED)
            .parquet(serving_path)
            .where(F.col(DAY_COLUMN).isin(days))
            .select(*SERVING_KEYS)
        )
        new = fresh.join(stored, [fresh[k].eqNullSafe(stored[k]) for k in SERVING_KEYS], "left_anti")
        (
            new.sortWithinPartitions(DAY_COLUMN, *SERVING_KEYS)
            .write.mode("append")
            .partitionBy(DAY_COLUMN)
            .parquet(serving_path)
        )
    finally:
        fresh.unpersist()


def read_serving(
    spark: SparkSession, serving_path: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """The serving table as stored, without its storage partition column.

    With ``since`` or ``until`` (UTC, until excluded), only windows that start in
    that time, read from the folders of its days.
    """
    stored = spark.read.schema(SERVING_STORED).parquet(serving_path)
    if since:
        stored = stored.where((F.col(DAY_COLUMN) >= F.lit(since.date())) & (F.col("window_start") >= utc_literal(since.isoformat())))
    if until:
        stored = stored.where((F.col(DAY_COLUMN) <= F.lit(until.date())) & (F.col("window_start") < utc_literal(until.isoformat())))
    return stored.select(*SERVING_OCCUPANCY.fieldNames())


def ensure_serving(spark: SparkSession, serving_path: str) -> None:
    """Create the serving folder with its schema so it can be read before the first window lands."""
    spark.createDataFrame([], SERVING_STORED).write.mode("append").partitionBy(DAY_COLUMN).parquet(serving_path)


def start_occupancy_stream(
    messages: DataFrame,
    checkpoint: str,
    serving_path: str,
    topic_path: str | None,
    watermark: str = WATERMARK,
    trigger: dict | None = None,
    query_name: str | None = None,
    topic_format: str = "json",
    topic_options: dict | None = None,
) -> StreamingQuery:
    """Start the occupancy stream: closed windows go to the aggregate topic and the serving table.

    The topic is the folder ``topic_path``, or with ``topic_format="kafka"`` the one
    that ``topic_options`` name (``topic`` and ``kafka.bootstrap.servers``).
    """
    spark = messages.sparkSession
    ensure_serving(spark, serving_path)

    def emit(visits: DataFrame, batch_id: int) -> None:
        batch = add_visitors(visits).persist()
        try:
            days = [r[0] for r in batch.select(F.to_date("window_start")).distinct().collect()]
            if not days:
                return  # no window has closed
            rows = batch.withColumn("inserted_at", F.current_timestamp())
            run_together(
                spark,
                lambda: write_messages(encode_windows(batch), topic_path, topic_format, topic_options),
                lambda: store_new_rows(rows, serving_path, unique=True, days=days),
            )
        finally:
            batch.unpersist()

    writer = (
        windowed_occupancy(messages, watermark)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(emit)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_serving_loader(
    window_messages: DataFrame,
    checkpoint: str,
    serving_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load aggregate messages into the serving table; messages already stored add nothing."""
    spark = window_messages.sparkSession
    ensure_serving(spark, serving_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(serving_rows(decode_windows(batch)), serving_path)

    writer = window_messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_window_message_stream(
    spark: SparkSession, topic_path: str | None, fmt: str = "json", options: dict | None = None
) -> DataFrame:
    """Aggregate messages as a stream of ``value`` text, from a topic folder or from Kafka (``fmt="kafka"``).

    The loader needs no order among messages, so each micro-batch takes all that
    have arrived. From Kafka it starts at the earliest message by default: what is
    stored already adds nothing.
    """
    if fmt == "kafka":
        stream = spark.readStream.format("kafka").options(**{"startingOffsets": "earliest", **(options or {})}).load()
        return stream.select(F.col("value").cast("string").alias("value"))
    return spark.readStream.schema("key string, value string").options(**(options or {})).json(topic_path).select("value")


def read_window_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    return spark.read.schema("key string, value string").json(topic_path).select("value")
