"""Land decoded activity events in Raw, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atelier.sources.messages import decode_events
from atelier.sources.raw import DATE_COLUMN


def archive_rows(messages: DataFrame) -> DataFrame:
    """Decoded events with ``ingestion_date``, the UTC date the broker received the message."""
    decoded = decode_events(messages, keep=["broker_time"])
    return decoded.withColumn(DATE_COLUMN, F.to_date("broker_time")).drop("broker_time")


def start_archive(messages: DataFrame, raw_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream events into Parquet partitioned by ``ingestion_date``.

    The file sink records committed files in its own log, so readers see each
    message exactly once even when the query is stopped and restarted from its
    checkpoint; undecodable messages are skipped without stopping the stream.
    """
    writer = (
        archive_rows(messages)
        .writeStream.format("parquet")
        .partitionBy(DATE_COLUMN)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(raw_path)
