"""Jobs over the occupancy windows as stored for the dashboards.

A replay may store a window again, so a window can have several rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.operators.dedup import latest_per_key
from atelier.plans.occupancy import OCCUPANCY_CTE, ROOM_CAPACITY, occupancy_batch_job
from atelier.schemas import SERVING_OCCUPANCY
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.lakehouse_tables import replace_table
from atelier.streaming.occupancy import DAY_COLUMN, read_serving

WINDOW_KEY = ["window_start", "exhibition_id", "room_id"]
LATENCY_LIMIT_SECONDS = 120
SLIDE_SECONDS = 60


def latency_check(stored: DataFrame, limit_seconds: int = LATENCY_LIMIT_SECONDS) -> DataFrame:
    """How long events waited to be shown, and whether every wait is within the limit.

    Each window is judged by when it was first stored. The events it is the first
    to show are those of its last minute, so the longest wait runs from a minute
    before its end. One row: windows, late_windows, max_wait_seconds, success.
    """
    first = stored.groupBy(*WINDOW_KEY, "window_end").agg(F.min("inserted_at").alias("stored_at"))
    wait = (F.unix_micros("stored_at") - F.unix_micros("window_end")) / F.lit(1e6) + F.lit(float(SLIDE_SECONDS))
    summary = first.agg(
        F.count("*").alias("windows"), F.count_if(wait > limit_seconds).alias("late_windows"), F.max(wait).alias("max_wait_seconds")
    )
    return summary.withColumn("success", F.col("late_windows") == 0)


def crowded_periods(stored: DataFrame, capacity: int = ROOM_CAPACITY) -> DataFrame:
    """Continuous periods in which a room held more visitors than its capacity.

    Of a window stored several times the latest row counts, of equally late ones
    the fullest. Crowded windows a minute apart form one period.
    """
    latest = stored.groupBy(*WINDOW_KEY).agg(
        F.max(F.struct("inserted_at", "active_visitors")).getField("active_visitors").alias("visitors")
    )
    order = W.partitionBy("exhibition_id", "room_id").orderBy("window_start")
    minute = F.unix_seconds("window_start") / 60 - F.row_number().over(order)
    return (
        latest.where(F.col("visitors") > capacity)
        .withColumn("run", minute)
        .groupBy("exhibition_id", "room_id", "run")
        .agg(
            F.min("window_start").alias("period_start"),
            (F.max("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("period_end"),
            F.count("*").alias("window_count"),
            F.max("visitors").alias("peak_visitors"),
        )
        .drop("run")
    )


def rebuilt_windows(stored: DataFrame, windows: DataFrame, stored_at: Column | None = None) -> DataFrame:
    """One row for each stored window, with newly counted ``windows`` added or put in place of their old rows.

    Of a window stored several times the latest row stays, of equally late ones
    that with the greatest counts. It keeps its inserted_at; added windows get
    ``stored_at``, by default the time of the job. NULL is a room like any other.
    """
    columns = SERVING_OCCUPANCY.fieldNames()
    now = stored_at if stored_at is not None else F.current_timestamp()
    added = windows.withColumns({"inserted_at": now, "_new": F.lit(True)})
    rows = stored.select(*columns, F.lit(False).alias("_new")).unionByName(added)
    counts = ["active_visitors", "views", "likes", "submissions_started", "window_end"]
    return latest_per_key(rows, WINDOW_KEY, [F.desc(c) for c in ("_new", "inserted_at", *counts)]).select(*columns)


def replace_serving(windows: DataFrame, warehouse: str) -> str:
    """Store ``windows`` as the whole serving table, in folders by day and sorted by window and room; returns its path."""
    days = windows.withColumn(DAY_COLUMN, F.to_date("window_start")).orderBy(DAY_COLUMN, *WINDOW_KEY)
    return replace_table(days, warehouse, tables.SERVED_WINDOWS, partition_by=[DAY_COLUMN])


def rebuild_serving(spark: SparkSession, root: str) -> str:
    """Rebuild the serving table from the windows and messages under ``root``; returns its path."""
    stored = tables.read_table(use_utc(spark), root, tables.SERVED_WINDOWS)
    return replace_serving(rebuilt_windows(stored, occupancy_batch_job(spark, root)), fresh_dir(spark, "serving"))


def serving_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    return read_serving(spark, rebuild_serving(spark, root))


def latency_check_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_check(tables.read_table(use_utc(spark), root, tables.SERVED_WINDOWS))


def crowded_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return crowded_periods(tables.read_table(use_utc(spark), root, tables.SERVED_WINDOWS))


# --- equivalent SQL (DuckDB dialect) over served_windows -----------------------------------------

LATENCY_CHECK_SQL = """
WITH waits AS (
  SELECT epoch_us(min(inserted_at)) / 1e6 - epoch_us(window_end) / 1e6 + 60 AS wait
  FROM served_windows GROUP BY window_start, exhibition_id, room_id, window_end)
SELECT count(*) AS windows, CAST(count_if(wait > 120) AS BIGINT) AS late_windows,
       max(wait) AS max_wait_seconds, count_if(wait > 120) = 0 AS success
FROM waits"""

CROWDED_PERIODS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, exhibition_id, room_id
                               ORDER BY inserted_at DESC, active_visitors DESC NULLS LAST) AS n
  FROM served_windows
), crowded AS (
  SELECT *, window_start - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY exhibition_id, room_id ORDER BY window_start) AS run
  FROM ranked WHERE n = 1 AND active_visitors > 150
)
SELECT exhibition_id, room_id, min(window_start) AS period_start, max(window_start) + INTERVAL 5 MINUTE AS period_end,
       count(*) AS window_count, max(active_visitors) AS peak_visitors
FROM crowded GROUP BY exhibition_id, room_id, run"""


# Windows counted from messages carry the time 2026-06-01 as their inserted_at.
SERVING_REBUILD_SQL = (
    OCCUPANCY_CTE
    + """, delivered AS (
  SELECT *, false AS new FROM served_windows
  UNION ALL BY NAME SELECT *, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS inserted_at, true AS new FROM occupancy
)
SELECT window_start, window_end, exhibition_id, room_id, active_visitors, views, likes, submissions_started, inserted_at
FROM delivered
QUALIFY row_number() OVER (
  PARTITION BY window_start, exhibition_id, room_id
  ORDER BY new DESC, inserted_at DESC, active_visitors DESC NULLS LAST, views DESC NULLS LAST, likes DESC NULLS LAST,
           submissions_started DESC NULLS LAST, window_end DESC NULLS LAST) = 1"""
)
