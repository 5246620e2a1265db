"""Replacing tables, run-date selectors, and loads that fail on their own."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from atelier.functions.timefmt import parse_iso_instant
from atelier.operators.metrics import metric_query
from atelier.plans import ingest
from atelier.plans.engagement import ENGAGEMENT
from atelier.schemas import ENGAGEMENT_MART, PROFILES, SUBMISSIONS
from atelier.sources.files import export_csv
from atelier.sources.lakehouse_tables import replace_table
from atelier.sources.lineage import read_lineage
from atelier.sources.raw import land_raw, scan_raw

DAY = dt.date(2026, 5, 19)


def test_replaced_table_has_the_new_columns_types_and_partitions(spark, tmp_path):
    name = "replaced_probe"
    replace_table(spark.range(3), str(tmp_path), name)
    replace_table(spark.range(2).selectExpr("CAST(id AS STRING) AS id", "id AS more"), str(tmp_path), name)
    assert spark.table(name).dtypes == [("id", "string"), ("more", "bigint")]
    replace_table(spark.range(4).selectExpr("id", "id % 2 AS side"), str(tmp_path), name, partition_by=["side"])
    assert spark.table(name).count() == 4


@pytest.mark.parametrize(
    "selector,days",
    [("2026-05-19T06:00:00", [19]), ("2026-05-{18,20}", [18, 20]), ("2026-05-1[89]", [18, 19]), ("2026-05-[!1]?", [20, 21]), ("2026-05-1*", [18, 19])],
)
def test_run_date_selectors(spark, tmp_path, selector, days):
    rows = [(d, dt.date(2026, 5, d)) for d in range(18, 22)]
    land_raw(spark.createDataFrame(rows, "id long, ingestion_date date"), str(tmp_path / "raw"))
    assert sorted(r.id for r in scan_raw(spark, str(tmp_path / "raw"), selector).collect()) == days


@pytest.mark.parametrize("selector", ["yesterday", "2026/05/19", "2026-05-{18", "2026_05_19", "20260519", "2026-5-19", "2026-05"])
def test_unreadable_run_date_is_an_error(spark, tmp_path, selector):
    spark.createDataFrame([(1, DAY)], "id long, ingestion_date date").write.parquet(str(tmp_path / "raw"))
    with pytest.raises(ValueError):
        scan_raw(spark, str(tmp_path / "raw"), selector)


def test_landed_days_have_few_files(spark, tmp_path):
    days = spark.range(0, 4000, 1, 16).select("id", F.date_add(F.lit(DAY), (F.col("id") % 20).cast("int")).alias("ingestion_date"))
    land_raw(days, str(tmp_path / "raw"))
    assert len(glob.glob(str(tmp_path / "raw" / "*" / "*.parquet"))) == 20


def submission(i):
    # a record made up for the test
    values = dict(submission_id=f"s{i}", artist_id="a", artwork_id=f"w{i}", submitted_at="2026-05-19T05:00:00Z", title="t", technique="digital",
                  category="city", artist_age=9, moderation_score=80.0, is_published=True, source_system="api", ingestion_date=DAY)
    return tuple(values[f.name] for f in SUBMISSIONS.fields)


def test_one_daily_load_fails_alone(spark, tmp_path):
    raw, log = str(tmp_path / "raw"), str(tmp_path / "log")
    records = spark.createDataFrame([submission(1)], SUBMISSIONS)
    run = lambda open_records, export: {
        r.dataset: r for r in ingest.daily_ingestion(spark, "2026-05-19", open_records, "records", export, raw, log).collect()
    }
    got = run(lambda: records, str(tmp_path / "missing.csv"))
    assert got["raw_artwork_submissions"].landed_rows == 1 and not got["raw_artist_profiles"].success
    assert [r.job_name for r in read_lineage(spark, log).collect()] == [ingest.SUBMISSIONS_JOB]
    profile = dict(artist_id="a", display_name="A", age=9, age_group="6-9", region="r", mentor_type="m", registered_at="2026-01-01", ingestion_date=DAY)
    export_csv(spark.createDataFrame([tuple(profile[f.name] for f in PROFILES.fields)], PROFILES), str(tmp_path / "export.csv"))
    got = run(lambda: spark.read.parquet(str(tmp_path / "none")), str(tmp_path / "export.csv"))
    assert got["raw_artist_profiles"].landed_rows == 1 and not got["raw_artwork_submissions"].success


def test_callers_can_raise_the_largest_load(spark, tmp_path):
    records = spark.createDataFrame([submission(i) for i in range(10_001)], SUBMISSIONS)
    paths = ("records", str(tmp_path / "raw"), str(tmp_path / "log"))
    assert not ingest.load_batches(records, ingest.submissions_load(), *paths).first().success
    assert ingest.load_batches(records, ingest.submissions_load(20_000), *paths).first().landed_rows == 10_001


def test_long_fractions_of_a_second(spark):
    got = spark.range(1).select(parse_iso_instant(F.lit("2026-05-19T05:00:00.123456789012+00:00"))).first()[0]
    assert got == dt.datetime(2026, 5, 19, 5, 0, 0, 123456)


def test_two_grains_of_one_dimension(spark):
    mart = spark.createDataFrame([], ENGAGEMENT_MART)
    got = metric_query(ENGAGEMENT, mart, ["views"], ["event_date.month", "event_date.day"], order=[("event_date_month", "asc")])
    assert got.columns == ["event_date_month", "event_date_day", "views"]
