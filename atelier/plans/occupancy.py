"""Batch jobs over the visitor activity topic: decoding, occupancy and its dashboards.

Dashboards read the newest hour of windows, anchored on the data rather than
the clock. Summing views over overlapping windows counts one event in up to
five windows; that is how the room model defines its totals. True per-event
totals come from the engagement mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import parse_window_text, utc_literal
from atelier.operators.windows import ROOM_KEYS, occupancy, sliding_buckets
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.messages import (
    decode_events,
    decode_windows,
    encode_events,
    encode_windows,
    read_message_folder,
    write_messages,
)

ROOM_CAPACITY = 150
TRAILING_STARTS = 60

# The check time that stands for "now" when the recorded May 2026 stream is replayed.
REPLAY_NOW = "2026-06-01T00:00:00Z"


def events_from(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_events(tables.read_table(spark, root, tables.MESSAGES))


def event_decode_job(spark: SparkSession, root: str) -> DataFrame:
    return events_from(spark, root)


def occupancy_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return occupancy(events_from(spark, root))


def occupancy_visitors_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy with sketched visitor counts, for rooms too busy to count exactly."""
    return sliding_buckets(events_from(spark, root))


def reconcile_windows(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The windows of archived ``events`` beside the same windows as stored by the stream.

    Stored counts are lower where events came after their window had closed, and
    NULL where all of them did. A stored window without events has NULL archived counts.
    """
    key = ["window_start", *ROOM_KEYS]
    names = {"active_visitors": "visitors", "views": "views", "likes": "likes", "submissions_started": "submissions"}
    archived = occupancy(events).select(*key, *[F.col(c).alias(f"archived_{n}") for c, n in names.items()])
    same = [archived[k].eqNullSafe(stored[k]) for k in key]
    both = archived.join(stored, same, "full")
    # A key may be NULL itself, so the side is told by a column that never is.
    found = archived["archived_views"].isNotNull()
    keys = [F.when(found, archived[k]).otherwise(stored[k]).alias(k) for k in key]
    return both.select(*keys, *[f"archived_{n}" for n in names.values()], *names)


# --- message round trips ---------------------------------------------------------------


def event_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish decoded events as keyed JSON messages and read the published messages back."""
    folder = fresh_dir(spark, "activity-topic")
    write_messages(encode_events(events_from(spark, root)), folder)
    return read_message_folder(spark, folder)


def occupancy_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one aggregate message per window and read their fields back."""
    folder = fresh_dir(spark, "occupancy-topic")
    write_messages(encode_windows(occupancy(events_from(spark, root))), folder)
    return decode_windows(read_message_folder(spark, folder))


def serving_rows(window_messages: DataFrame, inserted_at: Column | None = None) -> DataFrame:
    """Serving-table rows from decoded aggregate messages: bounds parsed, insert time added."""
    return window_messages.select(
        parse_window_text(F.col("window_start")).alias("window_start"),
        parse_window_text(F.col("window_end")).alias("window_end"),
        *[c for c in window_messages.columns if c not in ("window_start", "window_end")],
        (inserted_at if inserted_at is not None else F.current_timestamp()).alias("inserted_at"),
    )


# --- dashboards --------------------------------------------------------------------------


def _cutoff(newest: DataFrame, starts: int) -> DataFrame:
    """One row: the oldest window start kept, ``newest - (starts - 1) minutes``."""
    return F.broadcast(newest.select((F.col("_newest") - F.make_dt_interval(mins=F.lit(starts - 1))).alias("_cutoff")))


def newest_start(occ: DataFrame) -> DataFrame:
    """One row ``_newest``: the largest window start of an occupancy table."""
    return occ.agg(F.max("window_start").alias("_newest"))


def trailing_windows(occ: DataFrame, starts: int = TRAILING_STARTS) -> DataFrame:
    """Windows among the newest ``starts`` whole-minute starts, anchored on the data, not the clock.

    The newest start is a one-row aggregate joined to every row (a broadcast of
    one row), so it is computed once however often it is used.
    """
    return occ.crossJoin(_cutoff(newest_start(occ), starts)).where(F.col("window_start") >= F.col("_cutoff")).drop(
        "_cutoff"
    )


def newest_event_minute(events: DataFrame) -> DataFrame:
    """One row ``_newest``: the minute of the newest event, which is the newest window start."""
    return events.where(F.col("event_time").isNotNull()).agg(F.date_trunc("minute", F.max("event_time")).alias("_newest"))


def recent_occupancy(events: DataFrame, starts: int = TRAILING_STARTS) -> DataFrame:
    """The trailing windows of :func:`occupancy`, computed from the recent events only.

    The newest window start is the minute of the newest event, and a window
    starting at or after the cutoff holds only events at or after it, so older
    events are dropped before the windows are expanded and aggregated.
    """
    cutoff = _cutoff(newest_event_minute(events), starts)
    recent = events.crossJoin(cutoff).where(F.col("event_time") >= F.col("_cutoff")).drop("_cutoff")
    occ = occupancy(recent)
    return occ.crossJoin(cutoff).where(F.col("window_start") >= F.col("_cutoff")).drop("_cutoff")


def visitor_series(trailing: DataFrame, as_of: Column | None = None, newest: DataFrame | None = None) -> DataFrame:
    """Series of active visitors per exhibition and room, shifted so the newest start lands on ``as_of``.

    ``newest`` is the one-row ``_newest`` start when it is already known; by
    default it is taken from ``trailing`` itself.
    """
    now = as_of if as_of is not None else F.current_timestamp()
    top = F.broadcast(newest if newest is not None else newest_start(trailing))
    return (
        trailing.crossJoin(top)
        .select(
            (now - (F.col("_newest") - F.col("window_start"))).alias("time"),
            F.concat(F.col("exhibition_id"), F.lit(" / "), F.col("room_id")).alias("metric"),
            "active_visitors",
        )
        .orderBy("time")
    )


def recent_engagement(trailing: DataFrame) -> DataFrame:
    """Views and likes per exhibition over the trailing windows, views descending."""
    return (
        trailing.groupBy("exhibition_id")
        .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
        .orderBy(F.desc("views"))
    )


def utilization_measures(capacity: int = ROOM_CAPACITY) -> list[Column]:
    """Peak visitors, mean utilization of ``capacity`` over stored windows, summed views and likes."""
    return [
        F.max("active_visitors").alias("active_visitors"),
        F.avg(F.col("active_visitors").cast("double") / F.lit(float(capacity))).alias("room_utilization"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    ]


def room_utilization(occ: DataFrame, capacity: int = ROOM_CAPACITY) -> DataFrame:
    return occ.groupBy(*ROOM_KEYS).agg(*utilization_measures(capacity))


def room_utilization_overall(occ: DataFrame, capacity: int = ROOM_CAPACITY) -> DataFrame:
    return occ.agg(*utilization_measures(capacity))


def null_counts(df: DataFrame, columns: list[str], name: str = "column_name") -> DataFrame:
    """One row per column: how many rows hold NULL there, and whether none do."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, name, "null_rows").withColumn("success", F.col("null_rows") == 0)


WINDOW_KEY_COLUMNS = ["window_start", "window_end", "exhibition_id", "room_id"]


def window_key_check(occ: DataFrame) -> DataFrame:
    """Every stored window must carry both bounds, an exhibition and a room."""
    return null_counts(occ, WINDOW_KEY_COLUMNS)


# --- jobs over a folder of tables ----------------------------------------------------------


def visitor_series_job(spark: SparkSession, root: str, as_of: str = REPLAY_NOW) -> DataFrame:
    events = events_from(spark, root)
    return visitor_series(recent_occupancy(events), utc_literal(as_of), newest_event_minute(events))


def recent_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_engagement(recent_occupancy(events_from(spark, root)))


def room_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    return room_utilization(occupancy(events_from(spark, root)))


def room_utilization_overall_job(spark: SparkSession, root: str) -> DataFrame:
    return room_utilization_overall(occupancy(events_from(spark, root)))


def window_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return window_key_check(occupancy(events_from(spark, root)))


# --- equivalent SQL (DuckDB dialect) over event_messages ---------------------------------------

DECODED_EVENTS_DEFS = """
parsed AS (
  SELECT topic_partition, message_offset, broker_time, payload::JSON AS j
  FROM event_messages
  WHERE payload IS NOT NULL AND json_valid(payload)
), decoded AS (
  SELECT topic_partition, message_offset,
         j->>'event_id' AS event_id,
         CAST(j->>'event_ts' AS BIGINT) AS event_ts,
         epoch_ms(CAST(j->>'event_ts' AS BIGINT)) AS event_time,
         j->>'event_type' AS event_type, j->>'visitor_id' AS visitor_id,
         j->>'artist_id' AS artist_id, j->>'artwork_id' AS artwork_id,
         j->>'exhibition_id' AS exhibition_id, j->>'room_id' AS room_id,
         j->>'session_id' AS session_id, j->>'source_system' AS source_system,
         broker_time
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event_ts') IN ('BIGINT', 'UBIGINT')
)"""

DECODED_EVENTS_CTE = "WITH " + DECODED_EVENTS_DEFS

EVENT_DECODE_SQL = DECODED_EVENTS_CTE + "\nSELECT * EXCLUDE (broker_time) FROM decoded"

OCCUPANCY_CTE = (
    DECODED_EVENTS_CTE
    + """, occupancy AS (
  SELECT date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE AS window_start,
         date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE + INTERVAL 5 MINUTE AS window_end,
         exhibition_id, room_id,
         CAST(count(DISTINCT visitor_id) AS BIGINT) AS active_visitors,
         CAST(count_if(event_type = 'artwork_viewed') AS BIGINT) AS views,
         CAST(count_if(event_type = 'artwork_liked') AS BIGINT) AS likes,
         CAST(count_if(event_type = 'submission_started') AS BIGINT) AS submissions_started
  FROM decoded CROSS JOIN range(5) r(k)
  GROUP BY ALL
)"""
)

OCCUPANCY_BATCH_SQL = OCCUPANCY_CTE + "\nSELECT * FROM occupancy"

OCCUPANCY_MESSAGES_SQL = (
    OCCUPANCY_CTE
    + """
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       exhibition_id, room_id, active_visitors, views, likes, submissions_started
FROM occupancy"""
)

_TRAILING = """, recent_windows AS (
  SELECT * FROM occupancy
  WHERE window_start >= (SELECT max(window_start) FROM occupancy) - INTERVAL 59 MINUTE
)"""

VISITOR_SERIES_SQL = (
    OCCUPANCY_CTE
    + _TRAILING
    + f"""
SELECT TIMESTAMP '{REPLAY_NOW[:19].replace("T", " ")}' - ((SELECT max(window_start) FROM recent_windows) - window_start) AS time,
       exhibition_id || ' / ' || room_id AS metric, active_visitors
FROM recent_windows ORDER BY time"""
)

RECENT_ENGAGEMENT_SQL = (
    OCCUPANCY_CTE
    + _TRAILING
    + """
SELECT exhibition_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes
FROM recent_windows GROUP BY exhibition_id ORDER BY views DESC"""
)

ROOM_UTILIZATION_SQL = (
    OCCUPANCY_CTE
    + """
SELECT exhibition_id, room_id, max(active_visitors) AS active_visitors,
       avg(active_visitors / 150.0::DOUBLE) AS room_utilization,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes
FROM occupancy GROUP BY exhibition_id, room_id"""
)

ROOM_UTILIZATION_OVERALL_SQL = (
    OCCUPANCY_CTE
    + """
SELECT max(active_visitors) AS active_visitors,
       avg(active_visitors / 150.0::DOUBLE) AS room_utilization,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes
FROM occupancy"""
)

WINDOW_KEY_CHECK_SQL = (
    OCCUPANCY_CTE
    + """
SELECT column_name, null_rows, null_rows = 0 AS success FROM (
  SELECT 'window_start' AS column_name, CAST(count_if(window_start IS NULL) AS BIGINT) AS null_rows FROM occupancy
  UNION ALL SELECT 'window_end', CAST(count_if(window_end IS NULL) AS BIGINT) FROM occupancy
  UNION ALL SELECT 'exhibition_id', CAST(count_if(exhibition_id IS NULL) AS BIGINT) FROM occupancy
  UNION ALL SELECT 'room_id', CAST(count_if(room_id IS NULL) AS BIGINT) FROM occupancy)"""
)
