import datetime as dt

import pytest

from atelier.plans import backfill
from atelier.schemas import PROFILES, SUBMISSIONS
from tests.oracle import assert_same


def submission(i, day, **changes):
    # a record made up for the test
    values = dict(submission_id=f"s{i}", artist_id=f"a{i % 2}", artwork_id=f"w{i}", submitted_at=f"2026-05-{day}T05:00:00Z", title="t",
                  technique="digital", category="city", artist_age=9, moderation_score=80.0, is_published=True, source_system="api",
                  ingestion_date=dt.date(2026, 5, day)) | changes
    return tuple(values[f.name] for f in SUBMISSIONS.fields)


def test_failing_batches_leave_no_trace(spark, tmp_path):
    good = [submission(1, 10), submission(2, 10), submission(3, 12)]
    bad = [submission(4, 11), submission(5, 11, artist_age=80)]
    profiles = spark.createDataFrame([("a1", "A", 10, "10-13", "north", "family", None, dt.date(2026, 5, 10))], PROFILES)

    def run(name, rows):
        args = spark.createDataFrame(rows, SUBMISSIONS), profiles, ("subs", "profs"), str(tmp_path / name), "2026-06-01T00:00:00Z"
        return sorted(map(tuple, backfill.backfill(spark, *args).collect()), key=str)

    once = run("all", good + bad)
    report = {(r.dataset, r.ingestion_date.day): r.failed_expectations for r in spark.table(backfill.LOAD_REPORT).collect()}
    assert {k for k, failed in report.items() if failed} == {("raw_artwork_submissions", 11)}
    assert once == run("all", good + bad) == run("good", good)
    assert [(r[0], r[4], r[6]) for r in once] == [("a0", None, 1), ("a1", "north", 2)]
    assert run("none", bad) == []


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_backfill_equals_the_statement(spark, data_root, sf):
    root = f"{data_root}/{sf}"
    assert assert_same(backfill.platform_backfill_job(spark, root), root, backfill.PLATFORM_BACKFILL_SQL) > 0
