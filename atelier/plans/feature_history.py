"""Continue the stored feature history by a landing date, without computing earlier dates again.

Only artists whose submissions have changed since the last snapshot are computed
anew. All others keep their measures from that snapshot, with the profile
attributes of exports that have landed since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.dedup import in_range
from atelier.plans import lakehouse as L
from atelier.plans.features import feature_snapshots
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.raw import DATE_COLUMN

HISTORY = (
    "snapshot_date date, artist_id string, event_timestamp timestamp, age long, age_group string, region string, mentor_type string, "
    "total_submissions long, published_submissions long, publication_rate double, avg_moderation_score double, unique_categories long"
)
ATTRIBUTES = ["age", "age_group", "region", "mentor_type"]
#: Landing dates that the job appends one by one to a history built whole up to there.
APPENDED_DATES = 3


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(path).select("snapshot_date", *L.FEATURE_COLUMNS)


def store_snapshots(snapshots: DataFrame, path: str) -> None:
    snapshots.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(path)


def _only(rows: DataFrame, column: str, of: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` occurs in ``of`` (or doesn't, with ``left_anti``); NULL is a value, as in a struct."""
    known = of.select(F.struct(column).alias("_known")).distinct()
    return rows.join(known, F.struct(rows[column]) == F.col("_known"), how)


def next_snapshot(last: DataFrame, since: dt.date | None, day: dt.date, submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """The artists' features as of ``day``, from ``last``, those as of ``since``, and all landed rows.

    A submission that lands again may change its artist, and then concerns both.
    """
    landed = F.col(DATE_COLUMN)
    new: Column = landed > F.lit(since) if since else F.lit(True)
    submissions, profiles = (raw.where(landed <= F.lit(day)) for raw in (submissions, profiles))
    artists = _only(submissions, "submission_id", submissions.where(new)).select("artist_id")
    # Whatever landed under an id that was ever theirs decides which of its rows counts.
    decisive = _only(submissions, "submission_id", _only(submissions, "artist_id", artists))
    measures = _only(L.artist_aggregates(L.silver_submissions(decisive)), "artist_id", artists)
    changed = L.attach_profiles(measures, L.silver_profiles(_only(profiles, "artist_id", artists)))

    exported = L.newest_landing(profiles.where(new), "artist_id")
    valid = in_range(F.col("age"), *L.AGE_RANGE)
    exported = exported.select("artist_id", F.struct(*[F.when(valid, F.col(c)).alias(c) for c in ATTRIBUTES]).alias("exported"))
    kept = _only(last, "artist_id", artists, "left_anti").join(exported, "artist_id", "left")
    attributes = {c: F.when(F.col("exported").isNull(), F.col(c)).otherwise(F.col(f"exported.{c}")) for c in ATTRIBUTES}
    return changed.unionByName(kept.withColumns(attributes).select(*L.FEATURE_COLUMNS)).select(F.lit(day).alias("snapshot_date"), "*")


def append_snapshot(spark: SparkSession, path: str, day: dt.date, submissions: DataFrame, profiles: DataFrame) -> None:
    """Append the snapshot of ``day`` to the history under ``path``; a day that it has reached already adds nothing."""
    history = read_history(spark, path)
    since = history.agg(F.max("snapshot_date")).first()[0]
    if since is None or since < day:
        last = history.where(F.col("snapshot_date") == F.lit(since))
        store_snapshots(next_snapshot(last, since, day, submissions, profiles), path)


def feature_history_refresh_job(spark: SparkSession, root: str, appended: int = APPENDED_DATES) -> DataFrame:
    """Build the history but for its last dates, append these one by one, and read all of it."""
    submissions, profiles = (tables.read_table(use_utc(spark), root, n) for n in (tables.SUBMISSIONS, tables.PROFILES))
    days = sorted(r[0] for r in submissions.select(DATE_COLUMN).distinct().collect())  # bounded by the calendar
    later = days[-appended:]
    path = fresh_dir(spark, "feature-history")
    before = [raw.where(F.col(DATE_COLUMN) < F.lit(later[0])) if later else raw for raw in (submissions, profiles)]
    store_snapshots(feature_snapshots(*before), path)
    for day in later:
        append_snapshot(spark, path, day, submissions, profiles)
    return read_history(spark, path)
