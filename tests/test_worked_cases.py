"""Small cases worked out by hand, for jobs whose other tests compare them with SQL."""

import datetime as dt

from atelier.functions.timefmt import utc_literal
from atelier.plans import engagement, features, occupancy, quality
from atelier.schemas import SUBMISSIONS

TEN = dt.datetime(2026, 5, 20, 10)


def test_event_attribution(spark):
    events = spark.createDataFrame([(0, 1, "w1"), (0, 2, "w1"), (0, 3, "w9"), (0, 4, None)], "topic_partition int, message_offset long, artwork_id string")
    attributes = [("w1", "city", 70.0, "a", "6-9"), (None, "city", 1.0, "b", "6-9")]
    known = spark.createDataFrame(attributes, "artwork_id string, category string, moderation_score double, submission_artist_id string, age_group string")
    got = {r.message_offset: r.submission_artist_id for r in engagement.attribute_events(events, known).collect()}
    assert got == {1: "a", 2: "a", 3: None, 4: None}


def test_feature_lookup(spark):
    requests = spark.createDataFrame([(1, "a"), (2, "a"), (3, "A"), (4, None)], "request_id long, artist_id string")
    types = {"age": "long", "age_group": "string", "region": "string", "mentor_type": "string"}
    schema = ", ".join(["artist_id string", *(f"{c} {types.get(c, 'double')}" for c in features.FEATURES)])
    snapshot = spark.createDataFrame([("a", 9, "6-9", "x", "m", 3.0, 2.0, 0.5, 70.0, 1.0)], schema)
    got = {r.request_id: (r.age, r.region) for r in features.lookup_features(requests, snapshot).collect()}
    assert got == {1: (9, "x"), 2: (9, "x"), 3: (None, None), 4: (None, None)}


def test_visitor_series(spark):
    rows = [(TEN, "e", "r", 4), (TEN + dt.timedelta(minutes=7), "e", "r", 6), (TEN, "e", None, 1)]
    windows = spark.createDataFrame(rows, "window_start timestamp, exhibition_id string, room_id string, active_visitors long")
    got = occupancy.visitor_series(windows, utc_literal("2026-06-01T00:00:00Z")).collect()
    # the newest window moves to midnight, all others keep their distance from it
    before, midnight = dt.datetime(2026, 5, 31, 23, 53), dt.datetime(2026, 6, 1)
    assert sorted(map(tuple, got), key=str) == sorted([(before, "e / r", 4), (before, None, 1), (midnight, "e / r", 6)], key=str)
    assert got[-1].time == midnight


def test_window_key_check(spark):
    rows = [(TEN, TEN, "e", "r"), (TEN, TEN, None, None), (TEN, TEN, "e", None)]
    windows = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, exhibition_id string, room_id string")
    got = {r.column_name: (r.null_rows, r.success) for r in occupancy.window_key_check(windows).collect()}
    assert got == {"window_start": (0, True), "window_end": (0, True), "exhibition_id": (1, False), "room_id": (2, False)}


def test_freshness(spark):
    newest = spark.createDataFrame([("day old", TEN), ("older", TEN - dt.timedelta(seconds=1)), ("ahead", TEN + dt.timedelta(days=2)), ("none", None)], "dataset string, newest_at timestamp")
    got = {r.dataset: (r.age_seconds, r.success) for r in quality.freshness(newest, utc_literal("2026-05-21T10:00:00Z")).collect()}
    assert got == {"day old": (86400, True), "older": (86401, False), "ahead": (-86400, True), "none": (None, None)}


def test_contract_check(spark):
    good = {"submission_id": "1", "artist_id": "a", "artwork_id": "w", "submitted_at": "2026-05-20T10:00:00Z", "artist_age": 6, "moderation_score": 100.0}
    bad = good | {"artist_id": None, "submitted_at": "soon", "artist_age": 18, "moderation_score": float("nan")}
    rows = [tuple(r.get(c) for c in SUBMISSIONS.fieldNames()) for r in (good, bad)]
    got = quality.contract_check(spark.createDataFrame(rows, SUBMISSIONS)).collect()
    failed = {r.check_name: r.failing_rows for r in got if not r.success}
    assert failed == {"type:submitted_at": 1, "unique:submission_id": 1, "not_null:artist_id": 1, "range:artist_age": 1, "range:moderation_score": 1}
