"""Gated daily loads into Raw, each recorded in the lineage log.

A load validates each landing batch with its rule suite before anything is
written. Passing batches are appended whole under their ``ingestion_date``
folder, so a rerun adds a second copy, exactly as landing the same batch twice
would. A failing batch writes nothing and is reported as an error, and the
other batches still load.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.quality import Rule, suite_outcomes, summary, validate
from atelier.plans.quality import (
    MAX_LOAD_ROWS,
    PROFILE_CHECKS,
    PROFILES_DATASET,
    SUBMISSION_CHECKS,
    SUBMISSIONS_DATASET,
    failed_labels_sql,
    profile_suite,
    submission_suite,
)
from atelier.schemas import PROFILES
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.files import export_csv, read_csv
from atelier.sources.lineage import append_lineage, ensure_log, lineage_records
from atelier.sources.raw import DATE_COLUMN, land_raw, normalize_run_date

log = logging.getLogger(__name__)

SUBMISSIONS_JOB = "load_artwork_submissions_raw"
PROFILES_JOB = "load_artist_profiles_raw"


class Load:
    """What one kind of load reads, checks and writes."""

    def __init__(self, job_name: str, dataset: str, domain: str, raw_dataset: str, suite: list[Rule]):
        self.job_name = job_name
        self.dataset = dataset
        self.domain = domain
        self.raw_dataset = raw_dataset
        self.suite = suite


def submissions_load(max_rows: int | None = MAX_LOAD_ROWS) -> Load:
    """The submission load; with ``max_rows`` None a batch may have any size."""
    suite = submission_suite(max_rows)
    return Load(SUBMISSIONS_JOB, SUBMISSIONS_DATASET, "gallery_engagement", "artwork_submissions", suite)


def profiles_load(max_rows: int | None = MAX_LOAD_ROWS) -> Load:
    """The profile load; with ``max_rows`` None an export may have any size."""
    suite = profile_suite(max_rows)
    return Load(PROFILES_JOB, PROFILES_DATASET, "young_artist_profile", "artist_profiles", suite)


def raw_location(raw_root: str, load: Load) -> str:
    return os.path.join(raw_root, load.domain, load.raw_dataset)


def _partition_uri(location: str) -> F.Column:
    return F.concat(F.lit(location + "/ingestion_date="), F.date_format(F.col(DATE_COLUMN), "yyyy-MM-dd"))


def load_batches(source: DataFrame, load: Load, source_uri: str, raw_root: str, lineage_log: str) -> DataFrame:
    """Validate every landing batch of ``source``, land the passing ones, record lineage.

    Returns one row per batch: ingestion_date, batch_rows, success,
    failed_expectations, landed_rows. Validation is one grouped aggregation;
    only one summary row per batch reaches the driver. The source is read once to
    validate it and once to land it, so it must not change in between.
    """
    spark = source.sparkSession
    ensure_log(spark, lineage_log)
    outcomes = suite_outcomes(source, load.suite, [DATE_COLUMN])
    counts = source.groupBy(DATE_COLUMN).agg(F.count(F.lit(1)).alias("batch_rows"))
    results = summary(outcomes, load.suite, [DATE_COLUMN]).join(counts, DATE_COLUMN)
    decided = results.collect()
    passing = [r[DATE_COLUMN] for r in decided if r.success]
    for r in decided:
        if not r.success:
            log.error("%s batch %s failed validation: %s", load.dataset, r[DATE_COLUMN], list(r.failed_expectations))
    location = raw_location(raw_root, load)
    if passing:
        land_raw(source.where(F.col(DATE_COLUMN).isin(passing)), location)
        landed = spark.createDataFrame([(d,) for d in passing], f"{DATE_COLUMN} date")
        append_lineage(
            lineage_records(
                landed,
                load.job_name,
                F.array(F.lit(source_uri)),
                F.array(_partition_uri(location)),
                {"domain": load.domain, "dataset": load.raw_dataset},
            ),
            lineage_log,
        )
    rows = [
        (r[DATE_COLUMN], r.batch_rows, r.success, list(r.failed_expectations), r.batch_rows if r.success else 0)
        for r in decided
    ]
    return spark.createDataFrame(
        rows,
        f"{DATE_COLUMN} date, batch_rows bigint, success boolean, failed_expectations array<string>, landed_rows bigint",
    )


def load_day(source: DataFrame, load: Load, run_date: str | None, source_uri: str, raw_root: str, lineage_log: str):
    """Load one run date's batch; an empty batch fails only its row-count rule.

    Returns ``(batch_rows, success, failed_expectations, landed_rows)``.
    """
    spark = source.sparkSession
    ensure_log(spark, lineage_log)
    day = spark.range(1).select(normalize_run_date(run_date).alias("d")).first().d
    batch = source.where(F.col(DATE_COLUMN) == F.lit(day))
    check = validate(batch, load.suite).crossJoin(batch.agg(F.count(F.lit(1)).alias("n"))).first()
    if not check.success:
        log.error("%s batch %s failed validation: %s", load.dataset, day, list(check.failed_expectations))
        return check.n, False, list(check.failed_expectations), 0
    location = raw_location(raw_root, load)
    land_raw(batch, location)
    append_lineage(
        lineage_records(
            spark.createDataFrame([(day,)], f"{DATE_COLUMN} date"),
            load.job_name,
            F.array(F.lit(source_uri)),
            F.array(_partition_uri(location)),
            {"domain": load.domain, "dataset": load.raw_dataset},
        ),
        lineage_log,
    )
    return check.n, True, [], check.n


def read_profile_export(spark: SparkSession, path: str) -> DataFrame:
    """A profile export: headered CSV with the fixed profile schema."""
    return read_csv(spark, path, PROFILES)


def daily_ingestion(
    spark: SparkSession,
    run_date: str | None,
    submissions: Callable[[], DataFrame],
    submissions_uri: str,
    profile_export: str,
    raw_root: str,
    lineage_log: str,
    loads: tuple[Load, Load] | None = None,
) -> DataFrame:
    """Run both loads for one run date, independently: one failing does not stop the other.

    ``submissions`` opens the submission records. Each source is opened within
    its own load, so a missing one fails that load alone. ``loads`` replaces the
    submission and profile loads, for example to accept larger batches.
    """
    use_utc(spark)
    outcomes = []
    first, second = loads or (submissions_load(), profiles_load())
    for load, source, uri in [
        (first, submissions, submissions_uri),
        (second, lambda: read_profile_export(spark, profile_export), profile_export),
    ]:
        try:
            outcomes.append((load.dataset, *load_day(source(), load, run_date, uri, raw_root, lineage_log)))
        except Exception:
            log.exception("%s load failed", load.dataset)
            outcomes.append((load.dataset, 0, False, ["load error"], 0))
    return spark.createDataFrame(
        outcomes,
        "dataset string, batch_rows bigint, success boolean, failed_expectations array<string>, landed_rows bigint",
    )


# --- jobs over a folder of tables ---------------------------------------------------------------


def raw_ingest_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing batch of the submission records into a fresh Raw zone."""
    use_utc(spark)
    run = fresh_dir(spark, "raw-ingest")
    source_uri = tables.table_path(root, tables.SUBMISSIONS)
    return load_batches(
        tables.read_table(spark, root, tables.SUBMISSIONS),
        submissions_load(),
        source_uri,
        os.path.join(run, "raw"),
        os.path.join(run, "lineage_log"),
    )


def raw_ingest_profiles(
    spark: SparkSession, export_path: str, raw_root: str, lineage_log: str, load: Load | None = None
) -> DataFrame:
    """Load every export found in a headered CSV profile export; ``load`` replaces the profile load."""
    use_utc(spark)
    return load_batches(
        read_profile_export(spark, export_path), load or profiles_load(), export_path, raw_root, lineage_log
    )


# --- equivalent SQL (DuckDB dialect) -------------------------------------------------------------

RAW_INGEST_SUBMISSIONS_SQL = f"""
SELECT ingestion_date, batch_rows, len(f) = 0 AS success, f AS failed_expectations,
       CASE WHEN len(f) = 0 THEN batch_rows ELSE 0 END AS landed_rows
FROM (SELECT ingestion_date, CAST(count(*) AS BIGINT) AS batch_rows,
             {failed_labels_sql(submission_suite(), SUBMISSION_CHECKS)} AS f
      FROM artwork_submissions GROUP BY ingestion_date)"""

RAW_INGEST_PROFILES_SQL = f"""
SELECT ingestion_date, batch_rows, len(f) = 0 AS success, f AS failed_expectations,
       CASE WHEN len(f) = 0 THEN batch_rows ELSE 0 END AS landed_rows
FROM (SELECT ingestion_date, CAST(count(*) AS BIGINT) AS batch_rows,
             {failed_labels_sql(profile_suite(), PROFILE_CHECKS)} AS f
      FROM artist_profiles GROUP BY ingestion_date)"""


def profiles_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the profile rows as headered CSV and read them back with the fixed schema."""
    use_utc(spark)
    path = os.path.join(fresh_dir(spark, "profile-export"), "artist_profiles.csv")
    export_csv(tables.read_table(spark, root, tables.PROFILES), path)
    return read_profile_export(spark, path)


PROFILES_CSV_ROUNDTRIP_SQL = "SELECT * FROM artist_profiles"
