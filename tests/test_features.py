import datetime as dt

import pytest
from pyspark.sql import functions as F

from atelier.operators.asof import asof_join
from atelier.plans import features as FT
from atelier.plans import lakehouse as L
from tests.oracle import assert_same, normalized


@pytest.mark.parametrize(
    "job,sql",
    [
        (FT.feature_materialize_job, FT.FEATURE_MATERIALIZE_SQL),
        (FT.feature_lookup_job, FT.FEATURE_LOOKUP_SQL),
        (FT.artist_feature_snapshots_job, FT.ARTIST_FEATURE_SNAPSHOTS_SQL),
        (FT.features_as_of_job, FT.FEATURES_AS_OF_SQL),
    ],
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        root = f"{data_root}/{sf}"
        assert assert_same(job(spark, root), root, sql) > 0


def test_last_snapshot_equals_features(spark, sf):
    history = FT.feature_snapshots(
        spark.read.parquet(f"{sf}/artwork_submissions.parquet"), spark.read.parquet(f"{sf}/artist_profiles.parquet")
    )
    last = history.agg(F.max("snapshot_date")).first()[0]
    got = normalized(history.where(F.col("snapshot_date") == last).drop("snapshot_date").collect())
    want = normalized(L.artist_features_job(spark, sf).collect())
    assert got == want


def test_ttl_edges(spark):
    t = dt.datetime(2026, 5, 20, 12, 0)
    history = spark.createDataFrame(
        [("a", t - dt.timedelta(days=365), dt.date(2026, 1, 1), 1),
         ("b", t - dt.timedelta(days=365, seconds=1), dt.date(2026, 1, 1), 2),
         ("c", t + dt.timedelta(seconds=1), dt.date(2026, 1, 1), 3),
         ("d", t, dt.date(2026, 1, 1), 4), ("d", t, dt.date(2026, 1, 2), 5)],
        "k string, ts timestamp, snap date, v int",
    )
    requests = spark.createDataFrame([(1, "a", t), (2, "b", t), (3, "c", t), (4, "d", t), (5, "d", None)],
                                     "id int, k string, at timestamp")
    got = {r.id: r.v for r in asof_join(requests, history, "k", "at", "ts", ["v"], F.make_dt_interval(days=F.lit(365)),
                                        history_order=["snap"]).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: 5, 5: None}


def test_history_keeps_fine_scores_exact(spark):
    from atelier.schemas import PROFILES, SUBMISSIONS

    def sub(sid, day, score):
        return (sid, "a1", f"w{sid}", "2026-05-01T10:00:00Z", "t", "digital", "city", 10, score, True, "api",
                dt.date.fromisoformat(day))

    # Scores with many decimals, and one key landing again, so a score is added and later removed.
    rows = [sub("s1", "2026-05-01", 70.123456789), sub("s2", "2026-05-01", 80.987654321),
            sub("s1", "2026-05-02", 71.000000001)]
    history = FT.feature_snapshots(spark.createDataFrame(rows, SUBMISSIONS), spark.createDataFrame([], PROFILES))
    got = {r.snapshot_date: r.avg_moderation_score for r in history.collect()}
    assert got[dt.date(2026, 5, 1)] == pytest.approx((70.123456789 + 80.987654321) / 2, abs=1e-12)
    assert got[dt.date(2026, 5, 2)] == pytest.approx((71.000000001 + 80.987654321) / 2, abs=1e-12)
