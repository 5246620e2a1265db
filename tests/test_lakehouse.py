import datetime as dt

import pytest
from pyspark.sql import functions as F

from atelier.plans import lakehouse as L
from atelier.schemas import PROFILES, SUBMISSIONS
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (L.silver_submissions_job, L.SILVER_SUBMISSIONS_SQL),
        (L.silver_profiles_job, L.SILVER_PROFILES_SQL),
        (L.daily_submissions_job, L.DAILY_SUBMISSIONS_SQL),
        (L.artist_features_job, L.ARTIST_FEATURES_SQL),
        (L.bronze_scan_job, L.BRONZE_SCAN_SQL),
        (L.lakehouse_build_job, L.LAKEHOUSE_BUILD_SQL),
        (L.lakehouse_build_for_date_job, L.LAKEHOUSE_BUILD_FOR_DATE_SQL),
    ],
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        root = f"{data_root}/{sf}"
        assert assert_same(job(spark, root), root, sql) > 0


def _sub(sid, day, age=10, score=70.0, ts="2026-05-20T01:00:00+03:00", artist="artist_1", category="city"):
    return (sid, artist, f"art_{sid}", ts, "t", "digital", category, age, score, score is not None and score >= 65,
            "api", dt.date.fromisoformat(day))


def test_silver_edge_cases(spark):
    rows = [
        _sub("a", "2026-05-01", age=10), _sub("a", "2026-05-02", age=12),  # newer landing wins
        _sub("b", "2026-05-01", age=10), _sub("b", "2026-05-02", age=18),  # invalid newest removes key
        _sub("c5", "2026-05-01", age=5), _sub("c6", "2026-05-01", age=6), _sub("c17", "2026-05-01", age=17),
        _sub("c18", "2026-05-01", age=18), _sub("cn", "2026-05-01", age=None),
        _sub("s1", "2026-05-01", score=-0.01), _sub("s2", "2026-05-01", score=0.0), _sub("s3", "2026-05-01", score=100.0),
        _sub("s4", "2026-05-01", score=100.01), _sub("s5", "2026-05-01", score=None), _sub("s6", "2026-05-01", score=float("nan")),
        _sub("t1", "2026-05-01", ts="not a time"),
    ]
    raw = spark.createDataFrame(rows, SUBMISSIONS)
    silver = L.silver_submissions(raw)
    got = {r.submission_id: r for r in silver.collect()}
    assert set(got) == {"a", "c6", "c17", "s2", "s3", "t1"}
    assert got["a"].artist_age == 12
    assert got["t1"].submitted_at_ts is None
    daily = {(r.event_date, r.category): r for r in L.daily_submissions(silver).collect()}
    assert (dt.date(2026, 5, 19), "city") in daily
    assert (None, "city") in daily
    assert sum(r.submissions_count for r in daily.values()) == silver.count()


def test_features_without_profile(spark):
    raw = spark.createDataFrame([_sub("a", "2026-05-01", artist="artist_9")], SUBMISSIONS)
    prof = spark.createDataFrame([], PROFILES)
    feats = L.artist_features(L.silver_submissions(raw), L.silver_profiles(prof)).collect()
    assert len(feats) == 1
    f = feats[0]
    assert (f.age, f.age_group, f.region, f.mentor_type) == (None, None, None, None)
    assert f.publication_rate == 1.0


def test_publication_rate_bounds(spark, sf):
    feats = L.artist_features_job(spark, sf)
    bad = feats.where((F.col("publication_rate") < 0) | (F.col("publication_rate") > 1)).count()
    assert bad == 0


def test_lakehouse_build_rerun_is_stable(spark, sf):
    first = {r.table_name: r.row_count for r in L.lakehouse_build_job(spark, sf).collect()}
    second = {r.table_name: r.row_count for r in L.lakehouse_build_job(spark, sf).collect()}
    assert first == second
    assert set(first) == set(L.LAKEHOUSE_TABLES)
    raw_rows = spark.read.parquet(f"{sf}/artwork_submissions.parquet").count()
    assert first["bronze_artwork_submissions"] == raw_rows
    assert first["silver_artwork_submissions"] == L.silver_submissions_job(spark, sf).count()


def test_lakehouse_build_for_date(spark, sf):
    got = {r.table_name: r.row_count for r in L.lakehouse_build_for_date_job(spark, sf, "2026-05-19").collect()}
    raw = spark.read.parquet(f"{sf}/artwork_submissions.parquet")
    assert got["bronze_artwork_submissions"] == raw.where("ingestion_date = DATE'2026-05-19'").count()


def test_ensure_table_creates_once(spark, tmp_path):
    from atelier.schemas import ENGAGEMENT_MART
    from atelier.sources.lakehouse_tables import ensure_table

    first = ensure_table(spark, "ensure_probe", ENGAGEMENT_MART, str(tmp_path / "a"))
    assert first.count() == 0 and first.schema.fieldNames() == ENGAGEMENT_MART.fieldNames()
    second = ensure_table(spark, "ensure_probe", ENGAGEMENT_MART, str(tmp_path / "b"))
    assert second.inputFiles() == first.inputFiles()
    assert not (tmp_path / "b").exists()


@pytest.mark.parametrize("selector,where", [
    ("2026-05-*", "ingestion_date >= DATE'2026-05-01' AND ingestion_date < DATE'2026-06-01'"),
    ("2026-04-1?", "ingestion_date >= DATE'2026-04-10' AND ingestion_date < DATE'2026-04-20'"),
    ("*", "true"),
])
def test_run_date_selectors(spark, sf, selector, where):
    from atelier.sources.raw import scan_raw

    path = f"{sf}/artwork_submissions.parquet"
    got = scan_raw(spark, path, selector).count()
    assert got == spark.read.parquet(path).where(where).count() > 0


def test_lakehouse_tables_hold_the_job_results(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    raw_subs = spark.read.parquet(f"{root}/artwork_submissions.parquet")
    raw_profs = spark.read.parquet(f"{root}/artist_profiles.parquet")
    L.build_lakehouse(spark, raw_subs, raw_profs, str(tmp_path / "wh"), prefix="probe_").collect()

    def same(table, df):
        stored = spark.table(f"probe_{table}")
        assert stored.columns == df.columns
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0

    same("bronze_artwork_submissions", raw_subs)
    same("bronze_artist_profiles", raw_profs)
    same("silver_artwork_submissions", L.silver_submissions_job(spark, root))
    same("gold_daily_submissions", L.daily_submissions_job(spark, root))
