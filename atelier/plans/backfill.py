"""Rebuild the whole platform from its sources: Raw, the lakehouse and the online artist features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import utc_literal
from atelier.plans import ingest
from atelier.plans.features import FEATURE_MATERIALIZE_SQL, REPLAY_RUN_END, feature_view, materialize
from atelier.plans.lakehouse import build_lakehouse
from atelier.plans.quality import PROFILE_CHECKS, SUBMISSION_CHECKS, failed_labels_sql, profile_suite, submission_suite
from atelier.schemas import PROFILES, SUBMISSIONS
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.lakehouse_tables import replace_table
from atelier.sources.raw import DATE_COLUMN, scan_raw

ONLINE_FEATURES = "artist_online_features"
LOAD_REPORT = "load_report"


def backfill(
    spark: SparkSession, submissions: DataFrame, profiles: DataFrame, source_uris: tuple[str, str], platform: str, end: str
) -> DataFrame:
    """Land every passing batch of both sources under ``platform`` and build everything that follows from Raw.

    Each landing date is one batch, of any size, validated before it is written. A
    failing batch lands nothing and holds up no other; the table ``load_report``
    names its failed rules. Lakehouse and features read landed rows only, so a
    source without a passing batch gives empty tables. Running again lands the
    batches once more and leaves the same features. Returns the online features:
    the newest row of each artist in the 365 days before ``end``.
    """
    raw, log, warehouse = (os.path.join(platform, name) for name in ("raw", "lineage_log", "warehouse"))
    landed, outcomes = [], []
    for source, schema, load, uri in zip(
        (submissions, profiles), (SUBMISSIONS, PROFILES), (ingest.submissions_load(None), ingest.profiles_load(None)), source_uris
    ):
        location = ingest.raw_location(raw, load)
        spark.createDataFrame([], schema).write.mode("append").partitionBy(DATE_COLUMN).parquet(location)
        result = ingest.load_batches(source, load, uri, raw, log)
        outcomes.append(result.withColumn("dataset", F.lit(load.dataset)))
        landed.append(scan_raw(spark, location, schema=schema))
    replace_table(outcomes[0].unionByName(outcomes[1]), warehouse, LOAD_REPORT)
    build_lakehouse(spark, *landed, warehouse)
    online = materialize(feature_view(spark.table("gold_artist_features")), utc_literal(end))
    replace_table(online, warehouse, ONLINE_FEATURES)
    return spark.table(ONLINE_FEATURES)


def platform_backfill_job(spark: SparkSession, root: str, end: str = REPLAY_RUN_END) -> DataFrame:
    """Backfill a fresh platform from the tables under ``root``."""
    use_utc(spark)
    names = tables.SUBMISSIONS, tables.PROFILES
    sources = [tables.read_table(spark, root, name) for name in names]
    uris = tuple(tables.table_path(root, name) for name in names)
    return backfill(spark, *sources, uris, fresh_dir(spark, "platform"), end)


# --- equivalent SQL (DuckDB dialect) -------------------------------------------------------------


def _passing(table: str, suite: list, checks: list[str]) -> str:
    """The rows of ``table`` whose landing date passes ``suite``, but for its first rule, the number of rows."""
    return f"""{table} AS (
  SELECT * FROM main.{table} WHERE ingestion_date IN (
    SELECT ingestion_date FROM main.{table} GROUP BY ingestion_date HAVING len({failed_labels_sql(suite[1:], checks[1:])}) = 0))"""


PLATFORM_BACKFILL_SQL = (
    f"WITH {_passing('artwork_submissions', submission_suite(), SUBMISSION_CHECKS)},\n"
    f"{_passing('artist_profiles', profile_suite(), PROFILE_CHECKS)},\n" + FEATURE_MATERIALIZE_SQL.strip()[len("WITH ") :]
)
