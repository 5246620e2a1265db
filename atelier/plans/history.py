"""Periods in which an artist's profile stayed the same, from repeated full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atelier.session import use_utc
from atelier.sources import tables

ATTRIBUTES = ["age", "age_group", "region", "mentor_type"]


def profile_history(exports: DataFrame) -> DataFrame:
    """One row per artist and unbroken run of exports with equal attributes, valid from one date to before another.

    An export that lacks the artist changes nothing. If one holds the artist
    twice, the greatest row by region, mentor, age group and age counts. The last
    period is open: its valid_to is NULL.
    """
    greatest = F.struct("region", "mentor_type", "age_group", "age")
    versions = exports.groupBy("artist_id", "ingestion_date").agg(F.max(greatest).alias("now"))
    by_date = W.partitionBy("artist_id").orderBy("ingestion_date")
    changes = versions.withColumn("before", F.lag("now").over(by_date)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changes.select(
        "artist_id",
        *[F.col("now")[c].alias(c) for c in ATTRIBUTES],
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(by_date).alias("valid_to"),
    )


def profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of every artist in the profile exports under ``root``."""
    use_utc(spark)
    return profile_history(tables.read_table(spark, root, tables.PROFILES))


PROFILE_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM artist_profiles
  QUALIFY row_number() OVER (PARTITION BY artist_id, ingestion_date
    ORDER BY region DESC NULLS LAST, mentor_type DESC NULLS LAST, age_group DESC NULLS LAST, age DESC NULLS LAST) = 1
), changes AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY artist_id ORDER BY ingestion_date)
  QUALIFY lag(ingestion_date) OVER w IS NULL
    OR age IS DISTINCT FROM lag(age) OVER w OR age_group IS DISTINCT FROM lag(age_group) OVER w
    OR region IS DISTINCT FROM lag(region) OVER w OR mentor_type IS DISTINCT FROM lag(mentor_type) OVER w
)
SELECT artist_id, age, age_group, region, mentor_type, ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY artist_id ORDER BY ingestion_date) AS valid_to
FROM changes"""
