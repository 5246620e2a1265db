"""Streaming message sources and the ordered replay of a recorded topic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from atelier.schemas import MESSAGES
from atelier.session import fresh_dir
from atelier.sources.messages import MESSAGE_KEY_COLUMNS


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Activity messages as a stream: topic_partition, message_offset, broker_time, payload.

    ``fmt="kafka"`` reads a topic (``subscribe`` and ``kafka.bootstrap.servers``
    in ``options``, starting at the latest offset by default); otherwise
    ``source`` is a folder that receives message files, and a micro-batch takes
    all that have arrived.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "latest", **(options or {})}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("message_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value").cast("string").alias("payload"),
        )
    return spark.readStream.schema(MESSAGES).format(fmt).options(**(options or {})).load(source)


def equal_slices(messages: DataFrame, slices: int) -> list[dt.datetime]:
    """Broker times that cut a recorded topic into ``slices`` parts of similar size."""
    probs = [i / slices for i in range(1, slices)]
    return sorted(set(messages.agg(F.percentile_approx("broker_time", probs, 10000)).first()[0] or []))


def daily_slices(messages: DataFrame, hour: int = 12) -> list[dt.datetime]:
    """Broker times that cut a recorded topic each day at ``hour``; days without messages are passed over."""
    shift = F.make_dt_interval(hours=F.lit(hour))
    days = messages.select((F.date_trunc("day", F.col("broker_time") - shift) + shift).alias("day")).distinct()
    return sorted(r.day for r in days.collect())[1:]


def replay(messages: DataFrame, folder: str, cuts: Sequence[dt.datetime]) -> Iterator[int]:
    """Publish a recorded topic into ``folder``, one slice of broker time after the other.

    A slice starts at its cut and ends before the next one. The topic is read once and
    stored by slice, each cut into files by time; publishing a slice then copies its
    files only, and the generator yields after each. Let the consuming query run only
    then (see :func:`catch_up`): it finds the whole slice and reads it as one
    micro-batch, again with many tasks.
    """
    spark = messages.sparkSession
    slices, files = fresh_dir(spark, "slices"), spark.sparkContext.defaultParallelism
    passed = [F.when(F.col("broker_time") >= F.lit(c), i) for i, c in enumerate(sorted(cuts), 1)]
    number = F.greatest(F.lit(0), *passed) if passed else F.lit(0)
    by_time = messages.repartitionByRange(files * (len(cuts) + 1), "broker_time", *MESSAGE_KEY_COLUMNS)
    by_time.withColumn("slice", number).write.partitionBy("slice").parquet(slices)
    stored = spark.read.schema(T.StructType([*messages.schema, T.StructField("slice", T.IntegerType())])).parquet(slices)
    for i in range(len(cuts) + 1):
        stored.where(F.col("slice") == i).drop("slice").write.mode("append").parquet(folder)
        yield i


def catch_up(start: Callable[..., StreamingQuery]) -> None:
    """Start a query from its checkpoint, let it take all that has arrived, and wait until it ends."""
    start(trigger={"availableNow": True}).awaitTermination()


@contextmanager
def more_to_come(spark: SparkSession) -> Iterator[None]:
    """Let streams started in this block close windows with the next messages, not in an extra batch without any.

    Each such batch reads and writes the whole state. The last messages of a backlog
    belong behind the block, or their windows stay open.
    """
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
