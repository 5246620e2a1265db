import datetime as dt
import os

import pytest

from atelier.plans import ingest as I
from atelier.plans import lineage as LN
from atelier.schemas import PROFILES, SUBMISSIONS
from atelier.sources.files import export_csv, export_records, read_csv, scan_records
from atelier.sources.lineage import read_lineage, record_lineage
from atelier.sources.raw import scan_raw
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (I.raw_ingest_submissions_job, I.RAW_INGEST_SUBMISSIONS_SQL),
        (I.profiles_csv_roundtrip_job, I.PROFILES_CSV_ROUNDTRIP_SQL),
        (LN.lineage_edges_job, LN.LINEAGE_EDGES_SQL),
    ],
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        root = f"{data_root}/{sf}"
        assert assert_same(job(spark, root), root, sql) > 0


def test_failed_batch_writes_nothing(spark, sf, tmp_path):
    raw, log = str(tmp_path / "raw"), str(tmp_path / "log")
    source = spark.read.parquet(f"{sf}/artwork_submissions.parquet")
    results = {r.ingestion_date: r for r in I.load_batches(source, I.submissions_load(), "src", raw, log).collect()}
    passing = {d for d, r in results.items() if r.success}
    failing = {d for d, r in results.items() if not r.success}
    assert passing and failing
    landed = scan_raw(spark, os.path.join(raw, "gallery_engagement", "artwork_submissions"))
    assert {r.ingestion_date for r in landed.select("ingestion_date").distinct().collect()} == passing
    assert landed.count() == sum(results[d].batch_rows for d in passing)
    records = read_lineage(spark, log).collect()
    assert len(records) == len(passing)
    assert all(r.job_name == "load_artwork_submissions_raw" for r in records)
    assert all("ingestion_date=" in r.outputs[0] for r in records)
    assert all(r.extra == {"domain": "gallery_engagement", "dataset": "artwork_submissions"} for r in records)
    # A rerun appends passing batches a second time.
    I.load_batches(source, I.submissions_load(), "src", raw, log)
    assert scan_raw(spark, os.path.join(raw, "gallery_engagement", "artwork_submissions")).count() == 2 * landed.count()


def test_daily_load_empty_day_fails_only_row_count(spark, sf, tmp_path):
    source = spark.read.parquet(f"{sf}/artwork_submissions.parquet")
    n, ok, failed, landed = I.load_day(source, I.submissions_load(), "2030-01-01", "src", str(tmp_path / "r"), str(tmp_path / "l"))
    assert (n, ok, landed) == (0, False, 0)
    assert failed == [I.submissions_load().suite[0].label]
    assert not os.path.exists(tmp_path / "r")


def _key(row):
    return tuple(repr(x) for x in row)


def test_csv_keeps_text_exactly(spark, tmp_path):
    # Made-up profile rows with awkward text for the round trip.
    rows = [("a1", '  Ann, "the" painter ', 7, "6-9", "Köln", None, "2025-01-02", dt.date(2026, 4, 1)),
            ("a1", "", None, None, "", "x", None, dt.date(2026, 4, 5)),
            ("a1", "", None, None, "", "x", None, dt.date(2026, 4, 5))]
    df = spark.createDataFrame(rows, PROFILES)
    path = str(tmp_path / "p.csv")
    export_csv(df, path)
    assert sorted(map(_key, read_csv(spark, path, PROFILES).collect())) == sorted(map(_key, df.collect()))


def test_json_records_round_trip(spark, sf, tmp_path):
    df = spark.read.parquet(f"{sf}/artwork_submissions.parquet")
    path = str(tmp_path / "r.jsonl")
    export_records(df, path)
    back = scan_records(spark, path, SUBMISSIONS)
    assert sorted(map(_key, back.collect())) == sorted(map(_key, df.collect()))


def test_json_type_mismatch_reads_null(spark, tmp_path):
    path = tmp_path / "bad.jsonl"
    # A made-up record whose age is text, which the schema cannot read as a number.
    path.write_text('{"submission_id": "s", "artist_age": "old", "moderation_score": 70.5}\n')
    (row,) = scan_records(spark, str(path), SUBMISSIONS).collect()
    assert row.artist_age is None and row.moderation_score == 70.5 and row.submission_id == "s"


def test_lineage_round_trip(spark, tmp_path):
    log = str(tmp_path / "log")
    record_lineage(spark, log, "job", ["in"], ["out"], {"domain": "d"})
    (r,) = read_lineage(spark, log).collect()
    assert (r.job_name, list(r.inputs), list(r.outputs), r.extra) == ("job", ["in"], ["out"], {"domain": "d"})


def test_edges_skip_empty_lists(spark):
    rows = [("e1", dt.datetime(2026, 5, 1), "j", ["a", "a"], ["b"], {"domain": "x"}),
            ("e2", dt.datetime(2026, 5, 2), "j", ["a"], ["b"], {"domain": "x"}),
            ("e3", dt.datetime(2026, 5, 3), "j", [], ["c"], {}),
            ("e4", dt.datetime(2026, 5, 4), "k", ["a"], ["c"], {})]
    from atelier.schemas import LINEAGE
    got = {tuple(r) for r in LN.lineage_edges(spark.createDataFrame(rows, LINEAGE)).collect()}
    assert got == {(None, "k", "a", "c"), ("x", "j", "a", "b")}


def test_lineage_log_readable_when_nothing_lands(spark, tmp_path):
    source = spark.createDataFrame([], SUBMISSIONS)
    log = str(tmp_path / "log")
    I.load_day(source, I.submissions_load(), "2026-05-01", "src", str(tmp_path / "raw"), log)
    assert read_lineage(spark, log).count() == 0


def test_landing_twice_leaves_silver_unchanged(spark, sf, tmp_path):
    from atelier.plans import lakehouse as L

    source = spark.read.parquet(f"{sf}/artwork_submissions.parquet")
    raw, log = str(tmp_path / "raw"), str(tmp_path / "log")
    I.load_batches(source, I.submissions_load(), "src", raw, log)
    location = os.path.join(raw, "gallery_engagement", "artwork_submissions")
    once = L.silver_submissions(scan_raw(spark, location)).collect()
    I.load_batches(source, I.submissions_load(), "src", raw, log)
    twice = L.silver_submissions(scan_raw(spark, location)).collect()
    assert sorted(map(_key, once)) == sorted(map(_key, twice))
    assert len(once) > 0
