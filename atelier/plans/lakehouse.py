"""Bronze, Silver and Gold tables of submissions and profiles.

Raw keeps every landing: reruns add a second copy and every profile export
repeats all artists. Silver keeps the newest landing per key and drops rows
outside the accepted ranges; Gold aggregates Silver per day and per artist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import parse_iso_instant
from atelier.operators.dedup import in_range, latest_per_key, tie_break
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.lakehouse_tables import replace_table, table_rows
from atelier.sources.raw import DATE_COLUMN, scan_raw

AGE_RANGE = (6, 17)
# Free text that may run to thousands of characters; ties compare its digest.
LONG_TEXT = ("title",)
SCORE_RANGE = (0, 100)

FEATURE_COLUMNS = [
    "artist_id",
    "event_timestamp",
    "age",
    "age_group",
    "region",
    "mentor_type",
    "total_submissions",
    "published_submissions",
    "publication_rate",
    "avg_moderation_score",
    "unique_categories",
]


def newest_landing(raw: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` from its newest ``ingestion_date``; other columns break ties."""
    order = [F.col(DATE_COLUMN).desc_nulls_last()] + tie_break(raw, exclude=[key, DATE_COLUMN], digest=LONG_TEXT)
    return latest_per_key(raw, [key], order)


def newest_landing_per_date(raw: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` and landing date, ties broken as in :func:`newest_landing`."""
    return latest_per_key(raw, [key, DATE_COLUMN], tie_break(raw, exclude=[key, DATE_COLUMN], digest=LONG_TEXT))


def silver_submissions(raw: DataFrame) -> DataFrame:
    """Deduplicate first, then keep valid ages and scores, then parse the submission time.

    The order matters: an invalid newest landing removes its key even when an
    older landing was valid.
    """
    return accepted_submissions(newest_landing(raw, "submission_id"))


def accepted_submissions(latest: DataFrame) -> DataFrame:
    """Deduplicated submissions with valid ages and scores, and their parsed submission time."""
    valid = latest.where(
        in_range(F.col("artist_age"), *AGE_RANGE) & in_range(F.col("moderation_score"), *SCORE_RANGE)
    )
    return valid.withColumn("submitted_at_ts", parse_iso_instant(F.col("submitted_at")))


def silver_profiles(raw: DataFrame) -> DataFrame:
    """Newest export row per artist, kept only when its age is in range."""
    return accepted_profiles(newest_landing(raw, "artist_id"))


def accepted_profiles(latest: DataFrame) -> DataFrame:
    """Deduplicated profiles whose age is in range."""
    return latest.where(in_range(F.col("age"), *AGE_RANGE))


def _published(col: str = "is_published"):
    return F.sum(F.col(col).cast("long"))


def daily_submissions(silver: DataFrame) -> DataFrame:
    """Per UTC day, category and technique: submissions, published works, mean score, artists."""
    return (
        silver.groupBy(
            F.to_date("submitted_at_ts").alias("event_date"),
            "category",
            "technique",
        )
        .agg(
            F.count("submission_id").alias("submissions_count"),
            _published().alias("published_count"),
            F.avg("moderation_score").alias("avg_moderation_score"),
            F.count_distinct("artist_id").alias("active_artists"),
        )
    )


def artist_aggregates(silver: DataFrame) -> DataFrame:
    """Per-artist submission measures, before the profile attributes are attached."""
    agg = silver.groupBy("artist_id").agg(
        F.max("submitted_at_ts").alias("event_timestamp"),
        F.count("submission_id").alias("total_submissions"),
        _published().alias("published_submissions"),
        F.avg("moderation_score").alias("avg_moderation_score"),
        F.count_distinct("category").alias("unique_categories"),
    )
    return agg.withColumn(
        "publication_rate",
        F.try_divide(F.col("published_submissions").cast("double"), F.col("total_submissions")),
    )


def attach_profiles(aggregates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the profile attributes; artists without a profile keep NULLs."""
    attrs = profiles.select("artist_id", "age", "age_group", "region", "mentor_type")
    return aggregates.join(attrs, "artist_id", "left").select(*FEATURE_COLUMNS)


def artist_features(silver_subs: DataFrame, silver_profs: DataFrame) -> DataFrame:
    """Aggregate before joining: one row per artist meets one row per profile."""
    return attach_profiles(artist_aggregates(silver_subs), silver_profs)


# --- jobs over a folder of Raw tables -------------------------------------------------


def _raw(spark: SparkSession, root: str, name: str, run_date: str = "*") -> DataFrame:
    use_utc(spark)
    return scan_raw(spark, tables.table_path(root, name), run_date)


def silver_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_submissions(_raw(spark, root, tables.SUBMISSIONS))


def silver_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_profiles(_raw(spark, root, tables.PROFILES))


def daily_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_submissions(silver_submissions(_raw(spark, root, tables.SUBMISSIONS)))


def artist_features_job(spark: SparkSession, root: str) -> DataFrame:
    subs = silver_submissions(_raw(spark, root, tables.SUBMISSIONS))
    profs = silver_profiles(_raw(spark, root, tables.PROFILES))
    return artist_features(subs, profs)


# The run date the daily Bronze scan is asked for by default.
DEFAULT_SCAN_DATE = "2026-05-20"


def bronze_scan_job(spark: SparkSession, root: str, run_date: str = DEFAULT_SCAN_DATE) -> DataFrame:
    """Raw submissions of one run date (or a glob, or '*'), repeats kept."""
    return _raw(spark, root, tables.SUBMISSIONS, run_date)


# --- the full build -------------------------------------------------------------------

LAKEHOUSE_TABLES = [
    "bronze_artwork_submissions",
    "bronze_artist_profiles",
    "silver_artwork_submissions",
    "silver_artist_profiles",
    "gold_daily_submissions",
    "gold_artist_features",
]


def build_lakehouse(
    spark: SparkSession,
    raw_submissions: DataFrame,
    raw_profiles: DataFrame,
    warehouse: str,
    prefix: str = "",
) -> DataFrame:
    """Write the six lakehouse tables, each replacing its previous version whole.

    Each layer is built from the table just written rather than recomputed from
    Raw, so Silver reads Bronze and Gold reads Silver. Returns one row per table
    with the row count of what was written.
    """
    use_utc(spark)
    names = {t: f"{prefix}{t}" for t in LAKEHOUSE_TABLES}

    replace_table(raw_submissions, warehouse, names["bronze_artwork_submissions"])
    replace_table(raw_profiles, warehouse, names["bronze_artist_profiles"])

    replace_table(
        silver_submissions(spark.table(names["bronze_artwork_submissions"])),
        warehouse,
        names["silver_artwork_submissions"],
    )
    replace_table(
        silver_profiles(spark.table(names["bronze_artist_profiles"])),
        warehouse,
        names["silver_artist_profiles"],
    )

    silver_subs = spark.table(names["silver_artwork_submissions"])
    silver_profs = spark.table(names["silver_artist_profiles"])
    replace_table(daily_submissions(silver_subs), warehouse, names["gold_daily_submissions"])
    replace_table(artist_features(silver_subs, silver_profs), warehouse, names["gold_artist_features"])

    counts = [table_rows(spark, names[t]).withColumn("table_name", F.lit(t)) for t in LAKEHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def lakehouse_build_job(spark: SparkSession, root: str, run_date: str = "*") -> DataFrame:
    """Build the lakehouse from all Raw dates (or one run date) into a fresh warehouse folder."""
    warehouse = fresh_dir(spark, "lakehouse")
    return build_lakehouse(
        spark,
        _raw(spark, root, tables.SUBMISSIONS, run_date),
        _raw(spark, root, tables.PROFILES, run_date),
        warehouse,
    )


# The single run date of the one-day rebuild.
DEFAULT_BUILD_DATE = "2026-05-19"


def lakehouse_build_for_date_job(spark: SparkSession, root: str, run_date: str = DEFAULT_BUILD_DATE) -> DataFrame:
    """Rebuild all six tables from one run date's Raw rows only, replacing them whole."""
    return lakehouse_build_job(spark, root, run_date)


# --- equivalent SQL (DuckDB dialect) over the Raw tables, used by the tests ---------------
# Views: artwork_submissions, artist_profiles. Session time zone UTC.

SUBMISSION_TIE_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "artist_id",
        "artwork_id",
        "submitted_at",
        "md5(title)",
        "technique",
        "category",
        "artist_age",
        "moderation_score",
        "is_published",
        "source_system",
    ]
)
PROFILE_TIE_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["display_name", "age", "age_group", "region", "mentor_type", "registered_at"]
)

SILVER_SUBMISSIONS_DEFS = f"""
ranked_submissions AS (
  SELECT *, row_number() OVER (
      PARTITION BY submission_id ORDER BY ingestion_date DESC, {SUBMISSION_TIE_ORDER_SQL}) AS rn
  FROM artwork_submissions
), silver_submissions AS (
  SELECT * EXCLUDE (rn),
         CASE WHEN regexp_full_match(submitted_at,
                   '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})')
              THEN timezone('UTC', TRY_CAST(submitted_at AS TIMESTAMPTZ)) END AS submitted_at_ts
  FROM ranked_submissions
  WHERE rn = 1 AND artist_age BETWEEN 6 AND 17
    AND moderation_score BETWEEN 0 AND 100 AND NOT isnan(moderation_score)
)"""

SILVER_PROFILES_DEFS = f"""
ranked_profiles AS (
  SELECT *, row_number() OVER (
      PARTITION BY artist_id ORDER BY ingestion_date DESC, {PROFILE_TIE_ORDER_SQL}) AS rn
  FROM artist_profiles
), silver_profiles AS (
  SELECT * EXCLUDE (rn) FROM ranked_profiles WHERE rn = 1 AND age BETWEEN 6 AND 17
)"""

SILVER_SUBMISSIONS_CTE = "WITH " + SILVER_SUBMISSIONS_DEFS

SILVER_SUBMISSIONS_SQL = SILVER_SUBMISSIONS_CTE + "\nSELECT * FROM silver_submissions"

SILVER_PROFILES_SQL = "WITH " + SILVER_PROFILES_DEFS + "\nSELECT * FROM silver_profiles"

DAILY_SUBMISSIONS_SQL = (
    SILVER_SUBMISSIONS_CTE
    + """
SELECT CAST(submitted_at_ts AS DATE) AS event_date, category, technique,
       CAST(count(submission_id) AS BIGINT) AS submissions_count,
       CAST(sum(CAST(is_published AS BIGINT)) AS BIGINT) AS published_count,
       avg(moderation_score) AS avg_moderation_score,
       CAST(count(DISTINCT artist_id) AS BIGINT) AS active_artists
FROM silver_submissions GROUP BY ALL"""
)

ARTIST_FEATURES_CTE = (
    SILVER_SUBMISSIONS_CTE
    + ", "
    + SILVER_PROFILES_DEFS
    + """, artist_aggregates AS (
  SELECT artist_id, max(submitted_at_ts) AS event_timestamp,
         CAST(count(submission_id) AS BIGINT) AS total_submissions,
         CAST(sum(CAST(is_published AS BIGINT)) AS BIGINT) AS published_submissions,
         avg(moderation_score) AS avg_moderation_score,
         CAST(count(DISTINCT category) AS BIGINT) AS unique_categories
  FROM silver_submissions GROUP BY artist_id
), artist_features AS (
  SELECT a.artist_id, a.event_timestamp, p.age, p.age_group, p.region, p.mentor_type,
         a.total_submissions, a.published_submissions,
         CASE WHEN a.total_submissions > 0
              THEN CAST(a.published_submissions AS DOUBLE) / a.total_submissions END AS publication_rate,
         a.avg_moderation_score, a.unique_categories
  FROM artist_aggregates a LEFT JOIN silver_profiles p ON a.artist_id = p.artist_id
)"""
)

ARTIST_FEATURES_SQL = ARTIST_FEATURES_CTE + "\nSELECT * FROM artist_features"

BRONZE_SCAN_SQL = f"SELECT * FROM artwork_submissions WHERE ingestion_date = DATE '{DEFAULT_SCAN_DATE}'"

_GOLD_COUNTS = """
SELECT 'bronze_artwork_submissions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM artwork_submissions
UNION ALL SELECT 'bronze_artist_profiles', count(*) FROM artist_profiles
UNION ALL SELECT 'silver_artwork_submissions', count(*) FROM silver_submissions
UNION ALL SELECT 'silver_artist_profiles', count(*) FROM silver_profiles
UNION ALL SELECT 'gold_daily_submissions', count(*) FROM (
  SELECT DISTINCT CAST(submitted_at_ts AS DATE), category, technique FROM silver_submissions)
UNION ALL SELECT 'gold_artist_features', count(*) FROM artist_features"""

LAKEHOUSE_BUILD_SQL = ARTIST_FEATURES_CTE + _GOLD_COUNTS

# The same build over one run date's Raw rows: the Raw views are narrowed first.
LAKEHOUSE_BUILD_FOR_DATE_SQL = (
    "WITH artwork_submissions AS (SELECT * FROM main.artwork_submissions WHERE ingestion_date = DATE '"
    + DEFAULT_BUILD_DATE
    + "'), artist_profiles AS (SELECT * FROM main.artist_profiles WHERE ingestion_date = DATE '"
    + DEFAULT_BUILD_DATE
    + "'), "
    + ARTIST_FEATURES_CTE[len("WITH ") :]
    + _GOLD_COUNTS
)
