import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from atelier.operators.quality import (
    BETWEEN, IN_SET, NOT_NULL, ROW_COUNT, UNIQUE, Rule, ValidationError, gate, validate,
)
from atelier.plans import derived as D
from atelier.plans import quality as Q
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (Q.quality_submissions_job, Q.QUALITY_SUBMISSIONS_SQL),
        (Q.quality_profiles_job, Q.QUALITY_PROFILES_SQL),
        (Q.quality_fail_fast_job, Q.QUALITY_FAIL_FAST_SQL),
        (Q.quality_report_job, Q.QUALITY_REPORT_SQL),
        (Q.contract_check_job, Q.CONTRACT_CHECK_SQL),
        (Q.freshness_check_job, Q.FRESHNESS_CHECK_SQL),
        (D.age_bands_job, D.AGE_BANDS_SQL),
        (D.published_flag_job, D.PUBLISHED_FLAG_SQL),
        (D.assigned_keys_job, D.ASSIGNED_KEYS_SQL),
    ],
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        root = f"{data_root}/{sf}"
        assert assert_same(job(spark, root), root, sql) > 0


def _outcome(spark, values, rule, dtype="bigint"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return validate(df, [rule]).first().success


@pytest.mark.parametrize(
    "values,rule,expected",
    [
        ([1, None], Rule.of(UNIQUE, column="x"), True),
        ([1, None, None], Rule.of(UNIQUE, column="x"), False),
        ([1, None, None], Rule.of(BETWEEN, column="x", min_value=0), False),
        ([1, None, None], Rule.of(IN_SET, column="x", value_set=[1]), False),
        ([1, None], Rule.of(IN_SET, column="x", value_set=[1, None]), True),
        ([], Rule.of(BETWEEN, column="x", min_value=0), True),
        ([], Rule.of(ROW_COUNT, min_value=1, max_value=5), False),
        ([1, 2], Rule.of(ROW_COUNT, min_value=1, max_value=2), True),
        ([1, None], Rule.of(NOT_NULL, column="x"), False),
    ],
)
def test_null_semantics(spark, values, rule, expected):
    assert _outcome(spark, values, rule) is expected


def test_nan_is_missing(spark):
    nan = float("nan")
    assert _outcome(spark, [1.0, nan], Rule.of(NOT_NULL, column="x"), "double") is False
    assert _outcome(spark, [1.0, nan], Rule.of(BETWEEN, column="x", min_value=0, max_value=100), "double") is False
    assert _outcome(spark, [nan, None], Rule.of(UNIQUE, column="x"), "double") is False
    assert _outcome(spark, [nan, 1.0], Rule.of(UNIQUE, column="x"), "double") is True


def test_labels():
    assert Rule.of(BETWEEN, column="artist_age", min_value=6, max_value=17).label == (
        "expect_column_values_to_be_between({'column': 'artist_age', 'min_value': 6, 'max_value': 17})"
    )
    assert Q.profile_suite()[4].label == (
        "expect_column_values_to_be_in_set({'column': 'age_group', 'value_set': ['6-9', '10-13', '14-17']})"
    )


def test_unknown_rule_raises(spark):
    df = spark.createDataFrame([(1,)], "x bigint")
    with pytest.raises(ValueError):
        validate(df, [Rule.of("expect_something_else", column="x")])


def test_duplicate_key_fails_and_names_rule(spark, sf):
    subs = spark.read.parquet(f"{sf}/artwork_submissions.parquet")
    clean = subs.where("ingestion_date = DATE'2026-04-01'")
    first = clean.limit(1)
    dup = clean.unionByName(first)
    result = validate(dup, Q.submission_suite()).first()
    assert not result.success
    assert Q.submission_suite()[2].label in result.failed_expectations
    with pytest.raises(ValidationError):
        gate(dup, Q.submission_suite(), "raw_artwork_submissions")


def test_fail_fast_keeps_first_failure(spark):
    rows = [(None, "a", 30, dt.date(2026, 5, 1))]
    df = spark.createDataFrame(rows, "submission_id string, artist_id string, artist_age bigint, ingestion_date date")
    suite = [Rule.of(NOT_NULL, column="submission_id"), Rule.of(BETWEEN, column="artist_age", min_value=6, max_value=17)]
    (r,) = Q.check_batches(df, suite, fail_fast=True).collect()
    assert list(r.failed_expectations) == [suite[0].label]


def test_uuid5_matches_python(spark, sf):
    got = D.assigned_keys_job(spark, sf).collect()
    assert got
    for r in got:
        if r.artwork_id is None or r.artist_id is None:
            assert r.assigned_key is None
        else:
            name = f"{r.ingestion_date:%Y-%m-%d}-{r.artwork_id}-{r.artist_id}"
            assert r.assigned_key == str(uuid.uuid5(uuid.NAMESPACE_URL, name))


def test_published_edges(spark):
    df = spark.createDataFrame([(100.5,), (-1.0,), (None,), (float("nan"),), (64.999,), (65.0,)], "moderation_score double")
    from atelier.functions.derive import published
    got = [r.p for r in df.select(published(F.col("moderation_score")).alias("p")).collect()]
    assert got == [True, False, None, False, True, True]


def test_age_band_edges(spark):
    from atelier.functions.derive import age_band
    df = spark.createDataFrame([(4,), (9,), (10,), (13,), (14,), (21,), (None,)], "age bigint")
    got = [r.b for r in df.select(age_band(F.col("age")).alias("b")).collect()]
    assert got == ["6-9", "6-9", "10-13", "10-13", "14-17", "14-17", None]


def test_suite_from_json_matches_the_built_in_suite():
    import json as js

    from atelier.operators.quality import suite_from_json

    document = js.dumps({
        "expectation_suite_name": "raw_artist_profiles",
        "expectations": [
            {"expectation_type": r.kind, "kwargs": {**r.kwargs, "mostly": 1.0}} for r in Q.profile_suite()
        ],
    })
    assert suite_from_json(document) == Q.profile_suite()
    with pytest.raises(ValueError):
        suite_from_json(js.dumps({"expectations": [{"expectation_type": "expect_nothing", "kwargs": {}}]}))


def test_report_is_one_json_document(spark, tmp_path):
    import glob
    import json as js

    parts = {
        "a": spark.createDataFrame([(True, [])], "success boolean, failed_expectations array<string>"),
        "b": spark.createDataFrame([(False, ["x"])], "success boolean, failed_expectations array<string>"),
    }
    report = Q.quality_report(parts)
    path = str(tmp_path / "report.json")
    Q.write_report(report, path)
    lines = [line for f in glob.glob(f"{path}/*.json") for line in open(f) if line.strip()]
    assert len(lines) == 1
    doc = js.loads(lines[0])
    assert doc["success"] is False
    assert {c["dataset"]: c["success"] for c in doc["checks"]} == {"a": True, "b": False}
    back = {r.dataset: (r.success, r.all_success) for r in Q.read_report(spark, path).collect()}
    assert back == {"a": (True, False), "b": (False, False)}
