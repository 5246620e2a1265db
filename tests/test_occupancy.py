import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from atelier.operators.windows import occupancy
from atelier.plans import occupancy as O
from atelier.schemas import MESSAGES, OCCUPANCY
from atelier.sources.messages import decode_events, decode_windows, encode_events
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (O.event_decode_job, O.EVENT_DECODE_SQL),
        (O.occupancy_batch_job, O.OCCUPANCY_BATCH_SQL),
        (O.occupancy_messages_job, O.OCCUPANCY_MESSAGES_SQL),
        (O.recent_engagement_job, O.RECENT_ENGAGEMENT_SQL),
        (O.visitor_series_job, O.VISITOR_SERIES_SQL),
        (O.room_utilization_job, O.ROOM_UTILIZATION_SQL),
        (O.room_utilization_overall_job, O.ROOM_UTILIZATION_OVERALL_SQL),
        (O.window_key_check_job, O.WINDOW_KEY_CHECK_SQL),
    ],
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        root = f"{data_root}/{sf}"
        assert assert_same(job(spark, root), root, sql) > 0


def _msg(offset, payload):
    return (0, offset, dt.datetime(2026, 5, 20, 10, 0), payload)


def _event(ts: dt.datetime, visitor="v1", etype="artwork_viewed", room="r1", **extra):
    ms = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    body = {"event_id": f"e{ms}{visitor}", "event_ts": ms, "event_type": etype, "visitor_id": visitor,
            "artist_id": "a", "artwork_id": "w", "exhibition_id": "x", "room_id": room,
            "session_id": "s", "source_system": "web"}
    body.update(extra)
    return json.dumps(body)


def test_decode_drops_bad_messages(spark):
    # Made-up messages: truncated, empty, non-object and incomplete payloads are deliberate.
    good = _event(dt.datetime(2026, 5, 20, 10, 0))
    rows = [
        _msg(0, good), _msg(1, good[:40]), _msg(2, ""), _msg(3, None), _msg(4, "[1, 2]"),
        _msg(5, json.dumps({"event_id": "x", "event_type": "artwork_viewed"})),
        _msg(6, json.dumps({"event_id": "x", "event_ts": None})),
        _msg(7, json.dumps({"event_id": "x", "event_ts": "1777"})),
        _msg(8, _event(dt.datetime(2026, 5, 20, 10, 0), client_version="2")),
        _msg(9, good + ',"x":2'), _msg(10, good + "," + good), _msg(11, good + "]"), _msg(12, good + ","),
    ]
    got = decode_events(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted(r.message_offset for r in got) == [0, 8]


def test_window_edges(spark):
    rows = [
        _msg(0, _event(dt.datetime(2026, 5, 20, 10, 5, 0))),
        _msg(1, _event(dt.datetime(2026, 5, 21, 9, 0, 30), etype="comment_added", room="r2")),
    ]
    occ = occupancy(decode_events(spark.createDataFrame(rows, MESSAGES)))
    r1 = occ.where("room_id = 'r1'").orderBy("window_start").collect()
    assert [r.window_start.strftime("%H:%M") for r in r1] == ["10:01", "10:02", "10:03", "10:04", "10:05"]
    (one,) = occ.where("room_id = 'r2' AND window_start = TIMESTAMP'2026-05-21 09:00:00'").collect()
    assert (one.active_visitors, one.views, one.likes, one.submissions_started) == (1, 0, 0, 0)


def _ramp(spark, n_max=60):
    base = dt.datetime(2026, 5, 20, 12, 0)
    exhibitions = ["spring_colors", "digital_future", "animals_and_friends"]
    rooms = ["main_hall", "watercolor_room", "digital_room", "mentor_choice"]
    rows = []
    for n in range(n_max):
        start = base - dt.timedelta(minutes=n)
        rows.append((start, start + dt.timedelta(minutes=5), exhibitions[n % 3], rooms[n % 4],
                     18 + n % 23, 90 + 7 * n, 8 + n % 17, n % 5))
    return spark.createDataFrame(rows, OCCUPANCY)


def test_recent_engagement_ramp(spark):
    got = {r.exhibition_id: (r.views, r.likes) for r in O.recent_engagement(O.trailing_windows(_ramp(spark))).collect()}
    assert got == {"animals_and_friends": (6070, 311), "digital_future": (5930, 308), "spring_colors": (5790, 305)}
    # A window older than the trailing hour changes nothing.
    longer = {r.exhibition_id: (r.views, r.likes)
              for r in O.recent_engagement(O.trailing_windows(_ramp(spark, 61))).collect()}
    assert longer == got
    (overall,) = O.room_utilization_overall(_ramp(spark)).collect()
    assert overall.active_visitors == 40
    assert overall.room_utilization == pytest.approx(1677 / 9000)


def test_recent_occupancy_equals_trailing_windows(spark, sf):
    events = O.events_from(spark, sf)
    full = O.trailing_windows(occupancy(events))
    fast = O.recent_occupancy(events)
    assert sorted(full.collect()) == sorted(fast.collect())


def test_views_law(spark, sf):
    events = O.events_from(spark, sf)
    views = events.where(F.col("event_type") == "artwork_viewed").count()
    (total,) = occupancy(events).agg(F.sum("views")).first()
    assert total == 5 * views


def test_approx_visitors_within_bounds(spark, sf):
    exact = O.occupancy_batch_job(spark, sf).withColumnRenamed("active_visitors", "exact")
    approx = O.occupancy_visitors_approx_job(spark, sf)
    keys = ["window_start", "exhibition_id", "room_id"]
    cond = [exact[k].eqNullSafe(approx[k]) for k in keys]
    joined = exact.join(approx, cond, "full")
    bad = joined.where(
        F.col("exact").isNull() | F.col("active_visitors").isNull()
        | (F.abs(F.col("active_visitors") - F.col("exact")) > F.col("exact") * 0.05 + 1)
        | (F.col("active_visitors") < 0)
    ).count()
    assert bad == 0
    # Everything but the visitor count is exact.
    assert exact.drop("exact").exceptAll(approx.drop("active_visitors")).count() == 0
    assert approx.drop("active_visitors").exceptAll(exact.drop("exact")).count() == 0


def test_publish_round_trip(spark, sf):
    events = O.events_from(spark, sf)
    published = O.event_publish_job(spark, sf)
    assert published.count() == events.count()
    back = decode_events(
        published.select(F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("message_offset"),
                         F.col("value").alias("payload"))
    ).drop("topic_partition", "message_offset")
    assert sorted(back.collect()) == sorted(events.drop("topic_partition", "message_offset").collect())
    sample = json.loads(published.first().value)
    assert len(sample) == 10


def test_encoded_null_fields_are_written(spark):
    rows = [_msg(0, json.dumps({"event_id": "x", "event_ts": 5}))]
    (msg,) = encode_events(decode_events(spark.createDataFrame(rows, MESSAGES))).collect()
    body = json.loads(msg.value)
    assert body["visitor_id"] is None and len(body) == 10 and msg.key == "x"


def test_window_messages_round_trip(spark, sf):
    got = O.occupancy_messages_job(spark, sf)
    assert got.count() == O.occupancy_batch_job(spark, sf).count()
    assert decode_windows(spark.createDataFrame([("{bad",)], "value string")).count() == 0


def test_decoded_schema_is_fixed(spark, sf):
    from atelier.schemas import DECODED_EVENTS

    got = O.event_decode_job(spark, sf).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in DECODED_EVENTS.fields]


@pytest.mark.parametrize("wrap", ["{} trailing", "{}{}", "{}}}", "{}]", "[{}]", "x{}", "{}, 1"])
def test_payload_must_be_one_whole_object(spark, wrap):
    # payloads made up for the test
    good = '{"event_ts": 1779271200000, "event_id": "a"}'
    rows = [(0, 0, dt.datetime(2026, 5, 20), f"  {good} "), (0, 1, dt.datetime(2026, 5, 20), wrap.replace("{}}}", good + "}").replace("{}", good))]
    rows += [(0, 2, dt.datetime(2026, 5, 20), good.replace('"', "'")), (0, 3, dt.datetime(2026, 5, 20), good[:-1])]
    assert [r.message_offset for r in decode_events(spark.createDataFrame(rows, MESSAGES)).collect()] == [0]
