"""Sliding-window room occupancy.

Each event lies in every window ``[s, s + size)`` whose start ``s`` is a whole
multiple of the slide with ``s <= event_time < s + size``: with a five-minute
size and one-minute slide, five windows. One function serves the batch job and
the stream, so both compute the same measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
ROOM_KEYS = ["exhibition_id", "room_id"]

VIEW = "artwork_viewed"
LIKE = "artwork_liked"
SUBMISSION_STARTED = "submission_started"

EXACT = "exact"
APPROXIMATE = "approximate"


def count_type(event_type: str) -> Column:
    """Events of exactly this type (case and spaces matter); 0 when none."""
    return F.count_if(F.col("event_type") == F.lit(event_type))


def distinct_visitors(mode: str, streaming: bool, lg_k: int) -> Column:
    if mode == APPROXIMATE:
        # A DataSketches HLL sketch stays small while a window has few visitors.
        return F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k))
    if streaming:
        # Streaming aggregation rejects count(DISTINCT); a set per window state is exact.
        return F.size(F.collect_set("visitor_id")).cast("long")
    return F.count_distinct("visitor_id")


def sliding_buckets(
    events: DataFrame,
    size_minutes: int = 5,
    slide_minutes: int = 1,
    lg_k: int = 14,
) -> DataFrame:
    """Occupancy with approximate visitors, built from one sketch per slide-long bucket.

    Each event is read once into its bucket (a whole slide of time) per room:
    counts are summed and visitors go into a DataSketches HLL sketch, which is
    exact while small and about 0.8% relative error at ``lg_k=14`` when large.
    A window is then the union of its ``size / slide`` buckets, so the
    expansion multiplies buckets rather than events, and the state per group is
    a compact sketch instead of a dense register array or a set of visitors.
    """
    if size_minutes % slide_minutes:
        raise ValueError("the window size must be a whole number of slides")
    slide_us = slide_minutes * 60_000_000
    per_window = size_minutes // slide_minutes
    bucket = F.timestamp_micros(F.floor(F.unix_micros("event_time") / F.lit(slide_us)).cast("long") * F.lit(slide_us))
    buckets = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(bucket.alias("_bucket"), *ROOM_KEYS)
        .agg(
            F.hll_sketch_agg("visitor_id", lg_k).alias("_visitors"),
            count_type(VIEW).alias("views"),
            count_type(LIKE).alias("likes"),
            count_type(SUBMISSION_STARTED).alias("submissions_started"),
        )
    )
    spread = buckets.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("_k")
    ).withColumn("window_start", F.col("_bucket") - F.make_dt_interval(mins=F.col("_k") * F.lit(slide_minutes)))
    agg = spread.groupBy("window_start", *ROOM_KEYS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_visitors")).alias("active_visitors"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("submissions_started").alias("submissions_started"),
    )
    return agg.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.lit(size_minutes))).alias("window_end"),
        *ROOM_KEYS,
        F.col("active_visitors").cast("long").alias("active_visitors"),
        "views",
        "likes",
        "submissions_started",
    )


def occupancy(
    events: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    visitors: str = EXACT,
    streaming: bool = False,
    lg_k: int = 14,
    by_visitor: bool = False,
) -> DataFrame:
    """Per window, exhibition and room: distinct visitors and view, like and started-submission counts.

    Only the columns the measures need are kept before the windows are assigned,
    so the five-fold expansion carries five narrow columns.

    With ``by_visitor``, each window has a row for every visitor, so that no group holds
    a set of visitors: only counters are kept, which sum fast and stay small in a busy
    room. :func:`add_visitors` joins the rows.
    """
    narrow = events.where(F.col("event_time").isNotNull()).select(
        "event_time", *ROOM_KEYS, "visitor_id", "event_type"
    )
    keys = [F.window("event_time", size, slide).alias("w"), *ROOM_KEYS]
    counts = [
        count_type(VIEW).alias("views"),
        count_type(LIKE).alias("likes"),
        count_type(SUBMISSION_STARTED).alias("submissions_started"),
    ]
    if by_visitor:
        agg = narrow.groupBy(*keys, "visitor_id").agg(*counts).withColumn("active_visitors", F.col("visitor_id").isNotNull())
    else:
        agg = narrow.groupBy(*keys).agg(distinct_visitors(visitors, streaming, lg_k).alias("active_visitors"), *counts)
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *ROOM_KEYS,
        F.col("active_visitors").cast("long").alias("active_visitors"),
        "views",
        "likes",
        "submissions_started",
    )


def add_visitors(rows: DataFrame) -> DataFrame:
    """Windows from rows that :func:`occupancy` counted by visitor."""
    measures = ["active_visitors", "views", "likes", "submissions_started"]
    return rows.groupBy("window_start", "window_end", *ROOM_KEYS).agg(*[F.sum(m).alias(m) for m in measures])
