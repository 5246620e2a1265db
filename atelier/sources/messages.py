"""Activity and aggregate messages: decoding, encoding and message sinks.

A message source is anything with ``topic_partition``, ``message_offset``,
``broker_time`` and a UTF-8 JSON ``payload``: a Kafka topic read with
``readStream.format("kafka")`` (after casting ``value`` to text) or a landed
copy of one in Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.timefmt import window_text
from atelier.schemas import EVENT_FIELDS, EVENT_PAYLOAD, OCCUPANCY_MESSAGE

# Epoch milliseconds that a Spark timestamp can hold (years 0001 to 9999).
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999

MESSAGE_KEY_COLUMNS = ["topic_partition", "message_offset"]


def event_time(ms: Column) -> Column:
    """Epoch milliseconds as a UTC instant; values beyond the timestamp range give NULL."""
    return F.when(ms.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(ms))


def decode_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed events from raw activity messages.

    A payload must be one complete JSON object: NULL, empty or truncated text,
    anything before or behind the object, single-quoted JSON, and objects whose ``event_ts`` is missing, null or not a JSON integer, yield no
    row, so one bad message never stops a job. Text fields are kept exactly as
    sent and unknown fields are ignored. ``keep`` names message columns (such as
    ``broker_time``) to carry along.
    """
    # The payload is parsed inside a one-row explode: filters on the parsed fields
    # then stay above the parse instead of being pushed below it with a copy of the
    # parser each, so every payload is parsed exactly once.
    # Put before a second object, a payload that is one whole object gives an array of exactly two.
    framed = F.concat(F.lit("["), F.col("payload"), F.lit(",{}]"))
    parsed = messages.select(
        *MESSAGE_KEY_COLUMNS,
        *keep,
        F.explode(F.array(F.from_json(framed, T.ArrayType(EVENT_PAYLOAD), {"allowSingleQuotes": "false"}))).alias("all"),
    ).select("*", F.get("all", F.lit(0)).alias("e"))
    return parsed.where(F.col("e.event_ts").isNotNull() & (F.size("all") == 2)).select(
        *MESSAGE_KEY_COLUMNS,
        F.col("e.event_id").alias("event_id"),
        F.col("e.event_ts").alias("event_ts"),
        event_time(F.col("e.event_ts")).alias("event_time"),
        *[F.col(f"e.{f}").alias(f) for f in EVENT_FIELDS[2:]],
        *keep,
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Messages ``(key, value)``: the event id and a ten-field JSON object, nulls written out."""
    body = F.struct(*[F.col(f) for f in EVENT_FIELDS])
    return events.select(
        F.col("event_id").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def encode_windows(occupancy: DataFrame) -> DataFrame:
    """Aggregate messages: one JSON object per window with text bounds, nulls written out."""
    body = F.struct(
        window_text(F.col("window_start")).alias("window_start"),
        window_text(F.col("window_end")).alias("window_end"),
        *[F.col(f.name) for f in OCCUPANCY_MESSAGE.fields[2:]],
    )
    key = F.concat_ws("|", window_text(F.col("window_start")), "exhibition_id", "room_id")
    return occupancy.select(key.alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def decode_windows(messages: DataFrame, value: str = "value") -> DataFrame:
    """The eight fields of aggregate messages as columns."""
    parsed = messages.select(F.from_json(F.col(value), OCCUPANCY_MESSAGE).alias("m"))
    # Unreadable JSON parses to a struct of NULLs; such messages are skipped.
    readable = None
    for f in OCCUPANCY_MESSAGE.fieldNames():
        cond = F.col(f"m.{f}").isNotNull()
        readable = cond if readable is None else readable | cond
    return parsed.where(readable).select("m.*")


MESSAGE_FILE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def write_messages(messages: DataFrame, target: str, fmt: str = "json", options: dict | None = None) -> None:
    """Append ``(key, value)`` messages to a topic or a message folder.

    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` and ``topic`` options sends
    them to a broker; the default writes JSON lines into the folder ``target``.
    """
    writer = messages.select("key", "value").write.mode("append").format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(target)


def read_message_folder(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by :func:`write_messages` into a folder."""
    return spark.read.schema(MESSAGE_FILE_SCHEMA).json(path)
