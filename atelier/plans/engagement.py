"""The engagement mart and the metric queries the gallery screens ask of it.

Events are attributed to artworks through Silver: each artwork takes the
category, score and artist of its latest submission, and the artist's age group
from the profiles. The mart then holds, per day, exhibition, category and age
group, how many artists and artworks were seen and how they were viewed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.dedup import latest_per_key
from atelier.operators.metrics import Filter, MetricModel, metric_query
from atelier.operators.windows import LIKE, VIEW, count_type
from atelier.operators.windows import occupancy
from atelier.plans import lakehouse as L
from atelier.plans.lakehouse import SILVER_PROFILES_DEFS, SILVER_SUBMISSIONS_DEFS
from atelier.plans.occupancy import DECODED_EVENTS_DEFS, ROOM_CAPACITY, events_from
from atelier.schemas import ENGAGEMENT_MART
from atelier.session import fresh_dir, use_utc

MART_KEYS = ["event_date", "exhibition_id", "category", "age_group"]


def artwork_attributes(silver_subs: DataFrame, silver_profs: DataFrame) -> DataFrame:
    """One row per artwork: its latest submission's category, score and artist, and the artist's age group.

    The latest submission has the newest parsed submission time (unparsed last),
    ties going to the greatest submission id.
    """
    latest = latest_per_key(
        silver_subs.where(F.col("artwork_id").isNotNull()),
        ["artwork_id"],
        [F.col("submitted_at_ts").desc_nulls_last(), F.col("submission_id").desc_nulls_last()],
    )
    attrs = latest.select(
        "artwork_id", "category", "moderation_score", F.col("artist_id").alias("submission_artist_id")
    )
    groups = silver_profs.select(F.col("artist_id").alias("submission_artist_id"), "age_group")
    return attrs.join(groups, "submission_artist_id", "left")


def attribute_events(events: DataFrame, attrs: DataFrame) -> DataFrame:
    """Each event with its artwork's attributes; NULL where the artwork is unknown.

    Events without an artwork id can match nothing. They get a per-message join
    key of their own, so they spread over all tasks instead of meeting in the
    one partition that NULL keys hash to.
    """
    is_null = F.col("artwork_id").isNull()
    keyed = events.withColumns(
        {
            "_no_artwork": is_null,
            "_join_key": F.when(is_null, F.xxhash64("topic_partition", "message_offset").cast("string")).otherwise(
                F.col("artwork_id")
            ),
        }
    )
    right = attrs.select(
        F.lit(False).alias("_no_artwork"),
        F.col("artwork_id").alias("_join_key"),
        "category",
        "moderation_score",
        "submission_artist_id",
        "age_group",
    )
    return keyed.join(right, ["_no_artwork", "_join_key"], "left").drop("_no_artwork", "_join_key")


def engagement_mart(events: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per day, exhibition, category and age group: artists, artworks, mean score, views and likes.

    Events are first reduced to one row per day, exhibition and artwork, so the
    join to the artwork attributes meets one row per artwork and day rather than
    every event.
    """
    return mart_of(views_per_artwork(events), attrs)


def views_per_artwork(events: DataFrame, *keys: str) -> DataFrame:
    """Views and likes per day, exhibition and artwork, and per each of ``keys``."""
    return events.groupBy(F.to_date("event_time").alias("event_date"), "exhibition_id", "artwork_id", *keys).agg(
        count_type(VIEW).alias("views"), count_type(LIKE).alias("likes")
    )


def mart_of(per_artwork: DataFrame, attrs: DataFrame) -> DataFrame:
    """The mart from :func:`views_per_artwork` and the artworks' attributes."""
    joined = per_artwork.join(attrs, "artwork_id", "left")
    return joined.groupBy(*MART_KEYS).agg(
        F.count_distinct("submission_artist_id").alias("student_count"),
        # An artwork has one row per day and exhibition, and one category and age group.
        F.count("artwork_id").alias("artwork_count"),
        F.avg("moderation_score").alias("avg_moderation_score"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )


# --- metric models --------------------------------------------------------------------------

ENGAGEMENT = MetricModel(
    name="engagement",
    measures={
        # Sums of stored counts: an artist is counted again in every mart row.
        "student_count": lambda: F.sum("student_count"),
        "artwork_count": lambda: F.sum("artwork_count"),
        # The plain mean of stored means, not weighted by artworks.
        "avg_grade": lambda: F.avg("avg_moderation_score"),
        "views": lambda: F.sum("views"),
        "likes": lambda: F.sum("likes"),
    },
    dimensions={
        "event_date": lambda: F.col("event_date"),
        "exhibition_id": lambda: F.col("exhibition_id"),
        "category": lambda: F.col("category"),
        "age_group": lambda: F.col("age_group"),
    },
    time_dimensions=frozenset({"event_date"}),
)

ROOMS = MetricModel(
    name="rooms",
    measures={
        "active_visitors": lambda: F.max("active_visitors"),
        "room_utilization": lambda: F.avg(F.col("active_visitors").cast("double") / F.lit(float(ROOM_CAPACITY))),
        # Sums over overlapping windows: one event counts in up to five windows.
        "views": lambda: F.sum("views"),
        "likes": lambda: F.sum("likes"),
    },
    dimensions={
        "window_start": lambda: F.col("window_start"),
        "exhibition_id": lambda: F.col("exhibition_id"),
        "room_id": lambda: F.col("room_id"),
    },
    time_dimensions=frozenset({"window_start"}),
)

ENGAGEMENT_MEASURES = ["student_count", "artwork_count", "avg_grade", "views", "likes"]


def exhibition_overview(mart: DataFrame) -> DataFrame:
    return metric_query(ENGAGEMENT, mart, ENGAGEMENT_MEASURES, ["exhibition_id"], order=[("views", "desc")])


def exhibition_drilldown(mart: DataFrame, exhibition: str) -> DataFrame:
    return metric_query(
        ENGAGEMENT,
        mart,
        ENGAGEMENT_MEASURES,
        ["age_group"],
        filters=[Filter("exhibition_id", (exhibition,))],
        order=[("views", "desc")],
    )


def engagement_by_day(mart: DataFrame) -> DataFrame:
    return metric_query(ENGAGEMENT, mart, ENGAGEMENT_MEASURES, ["event_date.day"], order=[("event_date", "asc")])


def engagement_totals(mart: DataFrame) -> DataFrame:
    return metric_query(ENGAGEMENT, mart, ENGAGEMENT_MEASURES)


def view_share(overview: DataFrame) -> DataFrame:
    """Each exhibition's views as a percentage of the best one's (at least 1, so no division by zero)."""
    best = F.broadcast(overview.agg(F.max("views").alias("_best")))
    return overview.crossJoin(best).select(
        "exhibition_id",
        "views",
        (F.col("views").cast("double") / F.greatest("_best", F.lit(1)).cast("double") * F.lit(100.0)).alias(
            "view_share"
        ),
    )


# --- conditional seeding of a serving table ----------------------------------------------


def insert_if_empty(rows: DataFrame, target: DataFrame, target_path: str) -> None:
    """Append ``rows`` to the table at ``target_path`` only if ``target`` holds no row.

    The emptiness test is an uncorrelated NOT EXISTS evaluated inside the same
    write job, so the insertion adds all rows or none. A target already holding
    rows is seen by a one-row probe first, so the rows are not computed for nothing.
    """
    if not target.isEmpty():
        return
    present = target.limit(1).select(F.lit(1).alias("_present"))
    rows.join(F.broadcast(present), how="left_anti").write.mode("append").parquet(target_path)


# --- jobs over a folder of tables --------------------------------------------------------------


def mart_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    subs = L.silver_submissions_job(spark, root)
    profs = L.silver_profiles_job(spark, root)
    return events_from(spark, root), artwork_attributes(subs, profs)


def build_mart(spark: SparkSession, root: str) -> DataFrame:
    return engagement_mart(*mart_inputs(spark, root))


def serve_mart(mart: DataFrame, path: str) -> DataFrame:
    """Write the mart as a serving table sorted by its key, for data skipping on reads.

    The sort range-partitions on all four keys, so a busy day is split over
    several files instead of landing in one task.
    """
    mart.orderBy(*MART_KEYS).write.parquet(path)
    return mart.sparkSession.read.schema(ENGAGEMENT_MART).parquet(path)


def engagement_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart, write it as the sorted serving table and read it back."""
    path = os.path.join(fresh_dir(spark, "serving-mart"), "engagement_mart")
    return serve_mart(build_mart(spark, root), path)


def event_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    events, attrs = mart_inputs(spark, root)
    return attribute_events(events, attrs).select(
        "topic_partition",
        "message_offset",
        "event_id",
        "event_time",
        "event_type",
        "exhibition_id",
        "artwork_id",
        "category",
        "moderation_score",
        "submission_artist_id",
        "age_group",
    )


def exhibition_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return exhibition_overview(build_mart(spark, root))


# The exhibition the drill-down screen opens by default.
DEFAULT_EXHIBITION = "morning_light"


def exhibition_drilldown_job(spark: SparkSession, root: str, exhibition: str = DEFAULT_EXHIBITION) -> DataFrame:
    return exhibition_drilldown(build_mart(spark, root), exhibition)


def engagement_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_by_day(build_mart(spark, root))


def engagement_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return engagement_totals(build_mart(spark, root))


def view_share_job(spark: SparkSession, root: str) -> DataFrame:
    return view_share(exhibition_overview_job(spark, root))


def metric_query_job(spark: SparkSession, root: str, exhibition: str = DEFAULT_EXHIBITION) -> DataFrame:
    """A sample request of the engagement model: one exhibition's views, likes and grade per month and category."""
    return metric_query(
        ENGAGEMENT,
        build_mart(spark, root),
        ["views", "likes", "avg_grade"],
        ["event_date.month", "category"],
        filters=[Filter("exhibition_id", (exhibition,))],
        order=[("event_date", "asc"), ("views", "desc")],
    )


def room_metrics_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """A sample request of the room model: peak, utilization and views per exhibition and day."""
    occ = occupancy(events_from(spark, root))
    return metric_query(
        ROOMS,
        occ,
        ["active_visitors", "room_utilization", "views", "likes"],
        ["exhibition_id", "window_start.day"],
        order=[("window_start", "asc"), ("views", "desc")],
    )


def mart_insert_if_empty_job(spark: SparkSession, root: str) -> DataFrame:
    """Seed a new, empty serving mart twice; the second insertion adds nothing."""
    path = os.path.join(fresh_dir(spark, "serving-mart"), "engagement_mart")
    spark.createDataFrame([], ENGAGEMENT_MART).write.parquet(path)
    mart = build_mart(spark, root)
    for _ in range(2):
        insert_if_empty(mart, spark.read.schema(ENGAGEMENT_MART).parquet(path), path)
    return spark.read.schema(ENGAGEMENT_MART).parquet(path)


# --- equivalent SQL (DuckDB dialect) over the Raw tables and event_messages ---------------------


ARTWORK_ATTRIBUTES_CTE = (
    "WITH "
    + SILVER_SUBMISSIONS_DEFS
    + ", "
    + SILVER_PROFILES_DEFS
    + ", "
    + DECODED_EVENTS_DEFS
    + """, artwork_attributes AS (
  SELECT s.artwork_id, s.category, s.moderation_score, s.artist_id AS submission_artist_id, p.age_group
  FROM (SELECT *, row_number() OVER (PARTITION BY artwork_id
                   ORDER BY submitted_at_ts DESC NULLS LAST, submission_id DESC NULLS LAST) AS rn
        FROM silver_submissions WHERE artwork_id IS NOT NULL) s
  LEFT JOIN silver_profiles p ON s.artist_id = p.artist_id
  WHERE s.rn = 1
), mart AS (
  SELECT event_date, exhibition_id, category, age_group,
         CAST(count(DISTINCT submission_artist_id) AS BIGINT) AS student_count,
         CAST(count(DISTINCT e.artwork_id) AS BIGINT) AS artwork_count,
         avg(moderation_score) AS avg_moderation_score,
         CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes
  FROM (SELECT CAST(event_time AS DATE) AS event_date, exhibition_id, artwork_id,
               count_if(event_type = 'artwork_viewed') AS views,
               count_if(event_type = 'artwork_liked') AS likes
        FROM decoded GROUP BY ALL) e
  LEFT JOIN artwork_attributes a ON e.artwork_id = a.artwork_id
  GROUP BY event_date, exhibition_id, category, age_group
)"""
)

ENGAGEMENT_MART_SQL = ARTWORK_ATTRIBUTES_CTE + "\nSELECT * FROM mart"

EVENT_ATTRIBUTION_SQL = (
    ARTWORK_ATTRIBUTES_CTE
    + """
SELECT d.topic_partition, d.message_offset, d.event_id, d.event_time, d.event_type, d.exhibition_id,
       d.artwork_id, a.category, a.moderation_score, a.submission_artist_id, a.age_group
FROM decoded d LEFT JOIN artwork_attributes a ON d.artwork_id = a.artwork_id"""
)

_MEASURES_SQL = """CAST(sum(student_count) AS BIGINT) AS student_count,
       CAST(sum(artwork_count) AS BIGINT) AS artwork_count,
       avg(avg_moderation_score) AS avg_grade,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes"""

EXHIBITION_OVERVIEW_SQL = (
    ARTWORK_ATTRIBUTES_CTE + f"\nSELECT exhibition_id, {_MEASURES_SQL}\nFROM mart GROUP BY exhibition_id"
)

EXHIBITION_DRILLDOWN_SQL = (
    ARTWORK_ATTRIBUTES_CTE
    + f"\nSELECT age_group, {_MEASURES_SQL}\nFROM mart WHERE exhibition_id = '{DEFAULT_EXHIBITION}' GROUP BY age_group"
)

ENGAGEMENT_BY_DAY_SQL = ARTWORK_ATTRIBUTES_CTE + f"\nSELECT event_date, {_MEASURES_SQL}\nFROM mart GROUP BY event_date"

ENGAGEMENT_TOTALS_SQL = ARTWORK_ATTRIBUTES_CTE + f"\nSELECT {_MEASURES_SQL}\nFROM mart"

METRIC_QUERY_SQL = (
    ARTWORK_ATTRIBUTES_CTE
    + f"""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_date, category,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes, avg(avg_moderation_score) AS avg_grade
FROM mart WHERE exhibition_id = '{DEFAULT_EXHIBITION}' GROUP BY ALL"""
)

VIEW_SHARE_SQL = (
    ARTWORK_ATTRIBUTES_CTE
    + """, overview AS (SELECT exhibition_id, sum(views) AS views FROM mart GROUP BY exhibition_id)
SELECT exhibition_id, CAST(views AS BIGINT) AS views,
       CAST(views AS DOUBLE) / greatest((SELECT max(views) FROM overview), 1) * 100.0 AS view_share
FROM overview"""
)

MART_INSERT_IF_EMPTY_SQL = ENGAGEMENT_MART_SQL
