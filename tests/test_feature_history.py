import datetime as dt

from atelier.plans import feature_history, features
from atelier.schemas import PROFILES, SUBMISSIONS
from tests.oracle import assert_same, normalized


def test_appending_equals_computing_all(spark, data_root):
    for sf in [f"{data_root}/sf0.001", f"{data_root}/odd"]:
        assert assert_same(feature_history.feature_history_refresh_job(spark, sf), sf, features.ARTIST_FEATURE_SNAPSHOTS_SQL)


def row(schema, **values):
    return tuple(values.get(f.name) for f in schema)


def test_every_date_appended(spark, tmp_path):
    # Submission 1 moves from a to b, 2 becomes invalid, c is only exported, and null ids count as one submission.
    day = lambda n: dt.date(2026, 5, n)
    sub = lambda n, key, artist, score=50.0, age=9: row(
        SUBMISSIONS, submission_id=key, artist_id=artist, artist_age=age, moderation_score=score, is_published=score > 40, category="city",
        submitted_at=f"2026-05-0{n}T10:00:00Z", ingestion_date=day(n),
    )
    prof = lambda n, artist, age, region: row(PROFILES, artist_id=artist, age=age, region=region, ingestion_date=day(n))
    subs = [sub(1, "1", "a"), sub(1, "2", "a", 30.0), sub(1, "3", "b"), sub(2, "1", "b", 60.0), sub(3, None, "c"), sub(4, None, None), sub(4, "2", "a", 30.0, 99)]
    profs = [prof(1, "a", 9, "x"), prof(1, "b", 9, "x"), prof(1, "c", 8, "y"), prof(3, "b", 10, "z"), prof(4, "b", 99, "z")]
    subs, profs = spark.createDataFrame(subs, SUBMISSIONS), spark.createDataFrame(profs, PROFILES)
    path = str(tmp_path / "history")
    feature_history.store_snapshots(features.feature_snapshots(subs.limit(0), profs), path)
    for n in (1, 2, 2, 3, 4, 1):
        feature_history.append_snapshot(spark, path, day(n), subs, profs)
    got = feature_history.read_history(spark, path)
    assert normalized(got.collect()) == normalized(features.feature_snapshots(subs, profs).collect())
    assert {(r.snapshot_date.day, r.artist_id, r.region) for r in got.collect() if r.artist_id == "b"} == {(1, "b", "x"), (2, "b", "x"), (3, "b", "z"), (4, "b", None)}
