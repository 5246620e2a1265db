"""Streams whose window state is a table: late events, repeated batches, and slices of many files."""

import datetime as dt
import json
from functools import partial

from atelier.operators.windows import occupancy
from atelier.plans.occupancy import reconcile_windows
from atelier.schemas import MESSAGES
from atelier.sources.messages import decode_events
from atelier.streaming.ledger import WindowLedger, start_activity_stream
from atelier.streaming.occupancy import read_serving
from atelier.streaming.sources import catch_up, daily_slices, read_message_stream, replay

T = dt.datetime(2026, 5, 20, 10, 0)


def message(offset, after: dict, visitor, received: dict | None = None):
    """A made-up view of one room, ``after`` the start of the test."""
    at = T + dt.timedelta(**after)
    ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    payload = json.dumps({"event_id": f"e{offset}", "event_ts": ms, "event_type": "artwork_viewed",
                          "visitor_id": visitor, "exhibition_id": "x", "room_id": None})
    return 0, offset, T + dt.timedelta(**(received or after)), payload


BATCHES = [
    [message(0, {"seconds": 30}, "a"), message(1, {"minutes": 4, "seconds": 9}, "b")],
    # 10:03:59 is ten seconds before the newest event so far: windows that end by 10:03 are closed.
    [message(2, {"seconds": 50}, "a"), message(3, {"minutes": 30}, None)],
    [message(4, {"seconds": 10}, "late"), message(5, {"minutes": 29, "seconds": 49}, "c")],
]
WANT = {
    # start: visitors, views. The view at 10:00:50 misses the windows from 9:56 to 9:58.
    **{"09:56": (1, 1), "09:57": (1, 1), "09:58": (1, 1), "09:59": (1, 2), "10:00": (2, 3)},
    **{f"10:0{m}": (1, 1) for m in range(1, 5)},
    **{"10:25": (1, 1), "10:26": (1, 2), "10:27": (1, 2), "10:28": (1, 2), "10:29": (1, 2), "10:30": (0, 1)},
}


def stored(spark, serving):
    rows = read_serving(spark, serving).collect()
    got = {r.window_start.strftime("%H:%M"): (r.active_visitors, r.views) for r in rows}
    assert len(got) == len(rows)
    return got


def test_late_events_count_in_the_windows_open_before_their_batch(spark, tmp_path):
    serving = str(tmp_path / "serving")
    ledger = WindowLedger(spark, str(tmp_path / "windows"), serving)
    for i, rows in enumerate(BATCHES):
        events = decode_events(spark.createDataFrame(rows, MESSAGES).repartition(3))
        ledger.add(events, i)
        # A batch that failed on its way runs again, perhaps after a restart.
        ledger = WindowLedger(spark, str(tmp_path / "windows"), serving)
        ledger.add(events, i)
        if i == 1:
            assert set(stored(spark, serving)) == {k for k in WANT if k < "10:25"}
    ledger.finish()
    ledger.finish()
    assert stored(spark, serving) == WANT


def test_one_stream_feeds_archive_and_windows_across_restarts(spark, tmp_path):
    landing, raw, serving = (str(tmp_path / n) for n in ("in", "raw", "serving"))
    bad = (0, 6, T, BATCHES[0][0][3][:25])  # made up: cut off within the JSON
    messages = [r for rows in BATCHES for r in rows] + [bad]
    days = [(*m[:2], T + dt.timedelta(days=i // 2 * 2), m[3]) for i, m in enumerate(messages[:6])] + [bad]
    topic = spark.createDataFrame(days, MESSAGES).repartition(5)
    ledger = WindowLedger(spark, str(tmp_path / "windows"), serving)
    start = partial(start_activity_stream, checkpoint=str(tmp_path / "ck"), ledger=ledger, archive_path=raw)
    cuts = daily_slices(topic)
    assert [c.day for c in cuts] == [21, 23]
    for i in replay(topic, landing, cuts):
        if i == 1:
            start(read_message_stream(spark, landing)).stop()
        catch_up(partial(start, read_message_stream(spark, landing)))
    ledger.finish()
    assert stored(spark, serving) == WANT
    events = spark.read.parquet(raw)
    assert sorted(r.message_offset for r in events.collect()) == [0, 1, 2, 3, 4, 5]
    both = reconcile_windows(events, read_serving(spark, serving))
    full = {r.window_start: r.views for r in occupancy(events).collect()}
    rows = both.collect()
    assert {r.window_start: r.archived_views for r in rows} == full and len(rows) == len(full)
    assert both.where("views > archived_views OR archived_views IS NULL").count() == 0
    assert both.where("views < archived_views").count() == 5  # all windows of the event that came last


def test_a_slice_of_many_files_is_one_micro_batch(spark, tmp_path):
    landing = str(tmp_path / "in")
    topic = spark.createDataFrame([message(i, {"seconds": i}, "a") for i in range(40)], MESSAGES).repartition(4)
    seen = []

    def start(trigger):
        take = lambda batch, batch_id: seen.append((batch_id, batch.count(), len(batch.inputFiles())))
        writer = read_message_stream(spark, landing).writeStream.foreachBatch(take)
        return writer.option("checkpointLocation", str(tmp_path / "ck")).trigger(**trigger).start()

    for _ in replay(topic, landing, [T + dt.timedelta(seconds=20)]):
        catch_up(start)
    assert [(i, n) for i, n, _ in seen] == [(0, 20), (1, 20)]
    assert len([f for f in (tmp_path / "in").iterdir() if f.suffix == ".parquet"]) == 8
