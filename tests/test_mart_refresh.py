import datetime as dt

from pyspark.sql import functions as F

from atelier.plans import engagement, mart_refresh
from atelier.plans.mart_refresh import StoredMart, changes
from atelier.sources import tables
from atelier.sources.messages import decode_events

KEYS = engagement.MART_KEYS


def rounded(mart):
    rows = mart.withColumn("avg_moderation_score", F.round("avg_moderation_score", 6)).collect()
    return {tuple(r[k] for k in KEYS): tuple(r[m] for m in mart_refresh.MEASURES) for r in rows}


def test_refreshing_day_by_day_equals_a_full_build(spark, sf, tmp_path):
    messages, subs, profs = (tables.read_table(spark, sf, n) for n in (tables.MESSAGES, tables.SUBMISSIONS, tables.PROFILES))
    store, replayed = StoredMart(spark, str(tmp_path)), {}
    until = lambda df, day: df.where(F.col("ingestion_date") <= F.lit(day))
    for day in (dt.date(2026, 5, d) for d in range(4, 9)):
        received = messages.where(F.to_date("broker_time") == F.lit(day))
        found = store.refresh(day, received, subs, profs).collect()
        for row in found:
            key = tuple(row[k] for k in KEYS)
            assert (key in replayed) == (row.change != "insert")
            replayed.pop(key, None)
            if row.change != "delete":
                replayed[key] = tuple(round(v, 6) if isinstance(v, float) else v for v in (row[m] for m in mart_refresh.MEASURES))
    attributes = mart_refresh._attributes(subs, profs, day)
    full = engagement.engagement_mart(decode_events(messages.where(F.to_date("broker_time") <= F.lit(day))), attributes)
    assert replayed == rounded(full) == rounded(store.read()) and len(replayed) > 50
    again = StoredMart(spark, str(tmp_path))  # as after a restart
    assert again.refresh(day, received, subs, profs) is None
    assert rounded(again.read()) == replayed


def test_changes_tell_null_keys_and_close_means_apart(spark):
    schema = engagement.ENGAGEMENT_MART
    day = dt.date(2026, 5, 4)
    old = [(day, "x", None, None, 1, 1, 50.0, 3, 0), (day, "x", "city", None, 1, 1, 10.0, 3, 0), (None, None, None, None, 0, 1, None, 1, 0)]
    new = [(day, "x", None, None, 1, 1, 50.0 + 1e-9, 3, 0), (None, None, None, None, 0, 1, None, 2, 0), (day, "y", None, None, 0, 0, None, 1, 0)]
    got = changes(*(spark.createDataFrame(rows, schema) for rows in (old, new))).collect()
    assert sorted((r.change, r.exhibition_id or "", r.views) for r in got) == [("delete", "x", None), ("insert", "y", 1), ("update", "", 2)]


def test_catching_up_gives_each_day_only_what_it_had_received(spark, sf):
    messages, subs, profs = (tables.read_table(spark, sf, n) for n in (tables.MESSAGES, tables.SUBMISSIONS, tables.PROFILES))
    found, replayed = mart_refresh.engagement_mart_refresh_job(spark, sf).collect(), {}
    days = sorted({row.refresh_date for row in found})
    for day in days:
        for row in (r for r in found if r.refresh_date == day):
            key = tuple(row[k] for k in KEYS)
            assert (key in replayed) == (row.change != "insert")
            replayed.pop(key, None)
            if row.change != "delete":
                replayed[key] = tuple(round(v, 6) if isinstance(v, float) else v for v in (row[m] for m in mart_refresh.MEASURES))
        if day in (days[0], days[len(days) // 2], days[-1]):
            received = decode_events(messages.where(F.to_date("broker_time") <= F.lit(day)))
            assert replayed == rounded(engagement.engagement_mart(received, mart_refresh._attributes(subs, profs, day)))


def test_silver_history_tells_what_was_known_on_each_day(spark, tmp_path):
    day = lambda d: dt.date(2026, 5, d)
    subs = [  # s1 moves to another artwork, s2 becomes invalid, s3 comes back after a correction
        ("s1", "w1", "a1", 10, 50.0, "x", "2026-05-01T08:00:00Z", day(1)), ("s1", "w2", "a1", 10, 60.0, "x", "2026-05-01T08:00:00Z", day(3)),
        ("s2", "w1", "a2", 11, 70.0, "y", "2026-05-01T07:00:00Z", day(1)), ("s2", "w1", "a2", 99, 70.0, "y", "2026-05-01T07:00:00Z", day(4)),
        ("s3", "w3", "a3", 12, -1.0, "z", None, day(2)), ("s3", "w3", "a3", 12, 1.0, "z", None, day(5)), (None, "w4", "a1", 9, 5.0, "x", None, day(2)),
    ]
    names = "submission_id string, artwork_id string, artist_id string, artist_age int, moderation_score double, category string, submitted_at string, title string"
    subs = spark.createDataFrame([(*r[:7], None, r[7]) for r in subs], f"{names}, ingestion_date date")
    profs = [("a1", 10, "9-11", day(2)), ("a1", 12, "12-14", day(4)), ("a2", 11, "9-11", day(1)), ("a2", 50, "9-11", day(3))]
    profs = spark.createDataFrame(profs, "artist_id string, age int, age_group string, ingestion_date date")
    history = mart_refresh.SilverHistory(subs, profs, str(tmp_path))
    for d in range(1, 7):
        got, want = history.attributes(day(d)), mart_refresh._attributes(subs, profs, day(d))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), d
