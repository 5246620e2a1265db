"""Quality checks of Raw data: the two load suites, the data-product contract and freshness."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import end_of_day, parse_iso_instant, utc_literal
from atelier.operators.quality import (
    BETWEEN,
    IN_SET,
    NOT_NULL,
    ROW_COUNT,
    UNIQUE,
    Rule,
    rule_rows,
    suite_outcomes,
    summary,
)
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.raw import DATE_COLUMN

MAX_LOAD_ROWS = 10_000

# Accepted values, in the order the suites list them.
TECHNIQUES = ["watercolor", "gouache", "digital", "pencil", "acrylic", "mixed_media"]
AGE_GROUPS = ["6-9", "10-13", "14-17"]


def submission_suite(max_rows: int | None = MAX_LOAD_ROWS) -> list[Rule]:
    return [
        Rule.of(ROW_COUNT, min_value=1, max_value=max_rows),
        Rule.of(NOT_NULL, column="submission_id"),
        Rule.of(UNIQUE, column="submission_id"),
        Rule.of(NOT_NULL, column="artist_id"),
        Rule.of(BETWEEN, column="artist_age", min_value=6, max_value=17),
        Rule.of(BETWEEN, column="moderation_score", min_value=0, max_value=100),
        Rule.of(IN_SET, column="technique", value_set=TECHNIQUES),
    ]


def profile_suite(max_rows: int | None = MAX_LOAD_ROWS) -> list[Rule]:
    return [
        Rule.of(ROW_COUNT, min_value=1, max_value=max_rows),
        Rule.of(NOT_NULL, column="artist_id"),
        Rule.of(UNIQUE, column="artist_id"),
        Rule.of(BETWEEN, column="age", min_value=6, max_value=17),
        Rule.of(IN_SET, column="age_group", value_set=AGE_GROUPS),
    ]


SUBMISSIONS_DATASET = "raw_artwork_submissions"
PROFILES_DATASET = "raw_artist_profiles"


def check_rules(df: DataFrame, suite: list[Rule]) -> DataFrame:
    """Each rule's outcome over all of ``df``: rule_index, label, success."""
    return rule_rows(suite_outcomes(df, suite), suite).select(
        F.col("rule_index").cast("int").alias("rule_index"), "label", "success"
    )


def check_batches(df: DataFrame, suite: list[Rule], fail_fast: bool = False, by: str = DATE_COLUMN) -> DataFrame:
    """Validate every landing batch in one pass: batch, success, failed_expectations."""
    return summary(suite_outcomes(df, suite, [by]), suite, [by], fail_fast=fail_fast)


def quality_report(results: dict[str, DataFrame]) -> DataFrame:
    """Several suites' results in one report; ``all_success`` only if every dataset succeeds."""
    parts = [r.select(F.lit(name).alias("dataset"), "success", "failed_expectations") for name, r in results.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    overall = report.agg(F.bool_and("success").alias("all")).scalar()
    return report.withColumn("all_success", overall)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as one JSON document: overall success plus one entry per dataset."""
    doc = report.agg(
        F.bool_and("success").alias("success"),
        F.collect_list(F.struct("dataset", "success", "failed_expectations")).alias("checks"),
    )
    doc.coalesce(1).write.json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    doc = spark.read.schema(
        "success boolean, checks array<struct<dataset:string,success:boolean,failed_expectations:array<string>>>"
    ).json(path)
    return doc.select(F.inline("checks"), F.col("success").alias("all_success"))


# --- data-product contract ----------------------------------------------------------------------


@dataclass(frozen=True)
class DataContract:
    """Expected column types, a unique key, required columns and value ranges of one dataset."""

    types: dict[str, str]
    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    ranges: dict[str, tuple] = field(default_factory=dict)


SUBMISSIONS_CONTRACT = DataContract(
    types={
        "submission_id": "string",
        "artist_id": "string",
        "artwork_id": "string",
        "submitted_at": "timestamp",
        "technique": "string",
        "category": "string",
        "artist_age": "int",
        "moderation_score": "double",
        "is_published": "boolean",
    },
    unique=["submission_id"],
    not_null=["submission_id", "artist_id", "artwork_id"],
    ranges={"artist_age": (6, 17), "moderation_score": (0, 100)},
)


def _unreadable(column: str, type_name: str) -> Column:
    c = F.col(column)
    value = parse_iso_instant(c) if type_name == "timestamp" else c.try_cast(type_name)
    return c.isNotNull() & value.isNull()


def contract_check(df: DataFrame, contract: DataContract = SUBMISSIONS_CONTRACT) -> DataFrame:
    """One row per check: check_name, failing_rows, success, from one aggregation pass."""
    checks: list[tuple[str, Column]] = []
    for column, type_name in contract.types.items():
        checks.append((f"type:{column}", F.count_if(_unreadable(column, type_name))))
    for column in contract.unique:
        checks.append((f"unique:{column}", F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(column)))))
    for column in contract.not_null:
        checks.append((f"not_null:{column}", F.count_if(F.col(column).isNull())))
    for column, (lo, hi) in contract.ranges.items():
        c = F.col(column)
        missing = c.isNull() | F.isnan(c)
        checks.append((f"range:{column}", F.count_if(missing | (c < lo) | (c > hi))))
    counts = df.agg(*[expr.cast("long").alias(f"_c{i}") for i, (_, expr) in enumerate(checks)])
    entries = [
        F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").alias("failing_rows"))
        for i, (name, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*entries))).withColumn("success", F.col("failing_rows") == 0)


# --- freshness ------------------------------------------------------------------------------------

FRESHNESS_LIMIT_SECONDS = 24 * 3600

# The daily batch deadline the freshness check is run against when the recorded data is replayed.
REPLAY_DEADLINE = "2026-06-01T06:00:00Z"


def newest_landing(df: DataFrame, dataset: str) -> DataFrame:
    """When a daily-partitioned dataset last received data: the end of its newest landing date."""
    return df.agg(end_of_day(F.max(DATE_COLUMN)).alias("newest_at")).select(F.lit(dataset).alias("dataset"), "newest_at")


def newest_message(df: DataFrame, dataset: str, time_column: str = "broker_time") -> DataFrame:
    return df.agg(F.max(time_column).alias("newest_at")).select(F.lit(dataset).alias("dataset"), "newest_at")


def freshness(newest: DataFrame, as_of: Column, limit_seconds: int = FRESHNESS_LIMIT_SECONDS) -> DataFrame:
    """Age of each dataset's newest data at ``as_of`` in whole seconds, and whether it is within the limit."""
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("newest_at"))) / F.lit(1_000_000)
    return newest.select(
        "dataset",
        "newest_at",
        F.when(age >= 0, F.floor(age)).otherwise(F.ceil(age)).cast("long").alias("age_seconds"),
    ).withColumn("success", F.col("age_seconds") <= limit_seconds)


# --- jobs over a folder of tables ---------------------------------------------------------------


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, name)


def quality_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rules(_read(spark, root, tables.SUBMISSIONS), submission_suite())


def quality_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rules(_read(spark, root, tables.PROFILES), profile_suite())


def quality_fail_fast_job(spark: SparkSession, root: str) -> DataFrame:
    return check_batches(_read(spark, root, tables.SUBMISSIONS), submission_suite(), fail_fast=True)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Run both suites, write the combined JSON report and return it as read back."""
    subs = suite_outcomes(_read(spark, root, tables.SUBMISSIONS), submission_suite())
    profs = suite_outcomes(_read(spark, root, tables.PROFILES), profile_suite())
    report = quality_report(
        {
            SUBMISSIONS_DATASET: summary(subs, submission_suite()),
            PROFILES_DATASET: summary(profs, profile_suite()),
        }
    )
    path = os.path.join(fresh_dir(spark, "quality-report"), "report.json")
    write_report(report, path)
    return read_report(spark, path)


def contract_check_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_check(_read(spark, root, tables.SUBMISSIONS))


def freshness_check_job(spark: SparkSession, root: str, as_of: str = REPLAY_DEADLINE) -> DataFrame:
    newest = (
        newest_landing(_read(spark, root, tables.SUBMISSIONS), tables.SUBMISSIONS)
        .unionByName(newest_landing(_read(spark, root, tables.PROFILES), tables.PROFILES))
        .unionByName(newest_message(_read(spark, root, tables.MESSAGES), tables.MESSAGES))
    )
    return freshness(newest, utc_literal(as_of))


# --- equivalent SQL (DuckDB dialect) ----------------------------------------------------------------


def _label(rule: Rule) -> str:
    return rule.label.replace("'", "''")


def rule_checks_sql(table: str, suite: list[Rule], float_columns: tuple = ()) -> list[str]:
    """SQL boolean per rule, over ``table``."""
    out = []
    for rule in suite:
        kw = rule.kwargs
        col = kw.get("column")
        missing = f"({col} IS NULL OR isnan({col}))" if col in float_columns else f"({col} IS NULL)"
        if rule.kind == ROW_COUNT:
            out.append(f"(count(*) BETWEEN {kw['min_value']} AND {kw['max_value']})")
        elif rule.kind == NOT_NULL:
            out.append(f"(count_if({missing}) = 0)")
        elif rule.kind == UNIQUE:
            out.append(f"(count(*) = count(DISTINCT {{'v': {col}}}))")
        elif rule.kind == BETWEEN:
            out.append(
                f"(count_if({missing} OR {col} < {kw['min_value']} OR {col} > {kw['max_value']}) = 0)"
            )
        elif rule.kind == IN_SET:
            values = ", ".join("'" + v + "'" for v in kw["value_set"])
            out.append(f"(count_if({col} IS NULL OR {col} NOT IN ({values})) = 0)")
    return out


def _rules_sql(table: str, suite: list[Rule], float_columns: tuple = ()) -> str:
    checks = rule_checks_sql(table, suite, float_columns)
    selects = [
        f"SELECT {i + 1} AS rule_index, '{_label(rule)}' AS label, {chk} AS success FROM {table}"
        for i, (rule, chk) in enumerate(zip(suite, checks))
    ]
    return "\nUNION ALL ".join(selects)


QUALITY_SUBMISSIONS_SQL = _rules_sql("artwork_submissions", submission_suite(), ("moderation_score",))

QUALITY_PROFILES_SQL = _rules_sql("artist_profiles", profile_suite())


def failed_labels_sql(suite: list[Rule], checks: list[str]) -> str:
    items = ", ".join(f"CASE WHEN NOT {chk} THEN '{_label(rule)}' END" for rule, chk in zip(suite, checks))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SUBMISSION_CHECKS = rule_checks_sql("artwork_submissions", submission_suite(), ("moderation_score",))
PROFILE_CHECKS = rule_checks_sql("artist_profiles", profile_suite())

QUALITY_FAIL_FAST_SQL = f"""
SELECT ingestion_date, len(f) = 0 AS success, f[1:1] AS failed_expectations FROM (
  SELECT ingestion_date, {failed_labels_sql(submission_suite(), SUBMISSION_CHECKS)} AS f
  FROM artwork_submissions GROUP BY ingestion_date)"""

QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT '{SUBMISSIONS_DATASET}' AS dataset, {failed_labels_sql(submission_suite(), SUBMISSION_CHECKS)} AS f
  FROM artwork_submissions
  UNION ALL
  SELECT '{PROFILES_DATASET}', {failed_labels_sql(profile_suite(), PROFILE_CHECKS)} FROM artist_profiles)
SELECT dataset, len(f) = 0 AS success, f AS failed_expectations,
       (SELECT bool_and(len(f) = 0) FROM r) AS all_success
FROM r"""

CONTRACT_CHECK_SQL = """
WITH c AS (
  SELECT
    0::BIGINT AS "type:submission_id", 0::BIGINT AS "type:artist_id", 0::BIGINT AS "type:artwork_id",
    count_if(submitted_at IS NOT NULL AND (NOT regexp_full_match(submitted_at,
        '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
        OR TRY_CAST(submitted_at AS TIMESTAMPTZ) IS NULL)) AS "type:submitted_at",
    0::BIGINT AS "type:technique", 0::BIGINT AS "type:category",
    count_if(artist_age IS NOT NULL AND TRY_CAST(artist_age AS INTEGER) IS NULL) AS "type:artist_age",
    0::BIGINT AS "type:moderation_score", 0::BIGINT AS "type:is_published",
    count(*) - count(DISTINCT {'v': submission_id}) AS "unique:submission_id",
    count_if(submission_id IS NULL) AS "not_null:submission_id",
    count_if(artist_id IS NULL) AS "not_null:artist_id",
    count_if(artwork_id IS NULL) AS "not_null:artwork_id",
    count_if(artist_age IS NULL OR artist_age < 6 OR artist_age > 17) AS "range:artist_age",
    count_if(moderation_score IS NULL OR isnan(moderation_score) OR moderation_score < 0
             OR moderation_score > 100) AS "range:moderation_score"
  FROM artwork_submissions)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS success
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE failing_rows)"""

FRESHNESS_CHECK_SQL = f"""
WITH n AS (
  SELECT 'artwork_submissions' AS dataset, CAST(max(ingestion_date) + 1 AS TIMESTAMP) AS newest_at FROM artwork_submissions
  UNION ALL SELECT 'artist_profiles', CAST(max(ingestion_date) + 1 AS TIMESTAMP) FROM artist_profiles
  UNION ALL SELECT 'event_messages', timezone('UTC', max(broker_time)) FROM event_messages)
SELECT dataset, newest_at,
       CAST(trunc(epoch_us(TIMESTAMP '{REPLAY_DEADLINE[:19].replace("T", " ")}' - newest_at) / 1e6) AS BIGINT) AS age_seconds,
       trunc(epoch_us(TIMESTAMP '{REPLAY_DEADLINE[:19].replace("T", " ")}' - newest_at) / 1e6) <= {FRESHNESS_LIMIT_SECONDS} AS success
FROM n"""

