"""Row-level derived columns: age bands, published flags and repeatable submission keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.derive import age_band, published, submission_key
from atelier.session import use_utc
from atelier.sources import tables


def age_bands(profiles: DataFrame) -> DataFrame:
    return profiles.select("artist_id", "ingestion_date", "age", "age_group", age_band(F.col("age")).alias("age_band"))


def published_flags(submissions: DataFrame) -> DataFrame:
    return submissions.select(
        "submission_id",
        "ingestion_date",
        "moderation_score",
        "is_published",
        published(F.col("moderation_score")).alias("published"),
    )


def assigned_keys(submissions: DataFrame) -> DataFrame:
    return submissions.select(
        "submission_id",
        "ingestion_date",
        "artwork_id",
        "artist_id",
        submission_key(F.col("ingestion_date"), F.col("artwork_id"), F.col("artist_id")).alias("assigned_key"),
    )


def age_bands_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return age_bands(tables.read_table(spark, root, tables.PROFILES))


def published_flag_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return published_flags(tables.read_table(spark, root, tables.SUBMISSIONS))


def assigned_keys_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return assigned_keys(tables.read_table(spark, root, tables.SUBMISSIONS))


AGE_BANDS_SQL = """
SELECT artist_id, ingestion_date, age, age_group,
       CASE WHEN age IS NULL THEN NULL WHEN age <= 9 THEN '6-9' WHEN age <= 13 THEN '10-13' ELSE '14-17' END AS age_band
FROM artist_profiles"""

PUBLISHED_FLAG_SQL = """
SELECT submission_id, ingestion_date, moderation_score, is_published,
       CASE WHEN isnan(moderation_score) THEN false ELSE round(moderation_score, 2) >= 65 END AS published
FROM artwork_submissions"""

# Name-based UUID (version 5, URL namespace) of '<yyyy-MM-dd>-<artwork_id>-<artist_id>'.
ASSIGNED_KEYS_SQL = """
WITH named AS (
  SELECT submission_id, ingestion_date, artwork_id, artist_id,
         sha1(unhex('6ba7b8119dad11d180b400c04fd430c8')
              || encode(strftime(ingestion_date, '%Y-%m-%d') || '-' || artwork_id || '-' || artist_id)) AS h
  FROM artwork_submissions
)
SELECT submission_id, ingestion_date, artwork_id, artist_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
       || substr('0123456789abcdef', (((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) & 3) | 8) + 1, 1)
       || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS assigned_key
FROM named"""
