import datetime as dt
import json
import os
from unittest.mock import MagicMock

from pyspark.sql import functions as F

from atelier.operators.windows import add_visitors
from atelier.schemas import MESSAGES
from atelier.sources.messages import write_messages
from atelier.streaming import archive
from atelier.streaming import occupancy as stream
from atelier.streaming.sources import more_to_come, read_message_stream


def _message(offset, at: dt.datetime, visitor):
    ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    payload = json.dumps({"event_id": f"e{offset}", "event_ts": ms, "event_type": "artwork_viewed",
                          "visitor_id": visitor, "exhibition_id": "x", "room_id": "r"})
    return (0, offset, at, payload)


def _feed(spark, folder, query, batches):
    for rows in batches:
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        query.processAllAvailable()


T = dt.datetime(2026, 5, 20, 10, 0, 0)
BATCHES = [
    [_message(0, T + dt.timedelta(seconds=30), "a"), _message(1, T + dt.timedelta(seconds=40), "a")],
    [_message(2, T + dt.timedelta(minutes=2, seconds=15), "b")],
    [_message(3, T + dt.timedelta(seconds=50), "c")],  # late: older than the watermark of 10:02:05
    [_message(4, T + dt.timedelta(minutes=20), None)],
    [_message(5, T + dt.timedelta(minutes=20, seconds=1), None)],
]


def test_late_event_counts_only_in_open_windows(spark, tmp_path):
    folder, serving, topic = (str(tmp_path / n) for n in ("in", "serving", "topic"))
    spark.createDataFrame([BATCHES[0][0]], MESSAGES).limit(0).write.parquet(folder)
    query = stream.start_occupancy_stream(read_message_stream(spark, folder), str(tmp_path / "ck"), serving, topic)
    _feed(spark, folder, query, BATCHES)
    query.stop()
    got = {r.window_start.strftime("%H:%M"): (r.active_visitors, r.views)
           for r in stream.read_serving(spark, serving).collect()}
    assert got == {
        "09:56": (1, 2), "09:57": (1, 2),
        "09:58": (3, 4), "09:59": (3, 4), "10:00": (3, 4),
        "10:01": (1, 1), "10:02": (1, 1),
    }
    # Every stored window was also published once on the aggregate topic.
    assert len(stream.read_window_messages(spark, topic).collect()) == len(got)


def test_state_holds_counters_and_no_sets_of_visitors(spark):
    # 40 visitors and one event without any, all in the same minute of one room
    rows = [_message(i, T + dt.timedelta(seconds=i % 50), f"v{i % 40}" if i else None) for i in range(81)]
    visits = stream.windowed_occupancy(spark.createDataFrame(rows, MESSAGES))
    assert visits.agg(F.max("active_visitors")).first()[0] == 1
    got = add_visitors(visits).select("active_visitors", "views").collect()
    assert [tuple(r) for r in got] == [(40, 81)] * 5


def test_restart_from_checkpoint_matches_uninterrupted(spark, tmp_path):
    def run(root, stop_at):
        folder, serving = os.path.join(root, "in"), os.path.join(root, "serving")
        ck, topic = os.path.join(root, "ck"), os.path.join(root, "topic")
        spark.createDataFrame([BATCHES[0][0]], MESSAGES).limit(0).write.parquet(folder)
        def start():
            return stream.start_occupancy_stream(read_message_stream(spark, folder), ck, serving, topic)

        query = start()
        for i, rows in enumerate(BATCHES):
            _feed(spark, folder, query, [rows])
            if i == stop_at:
                query.stop()
                query = start()
        query.stop()
        return sorted(tuple(r) for r in stream.read_serving(spark, serving).drop("inserted_at").collect())

    assert run(str(tmp_path / "a"), None) == run(str(tmp_path / "b"), 1)


def test_a_backlog_closes_its_windows_without_empty_batches(spark, tmp_path):
    folder, serving, topic = (str(tmp_path / n) for n in ("in", "serving", "topic"))
    stored = []

    def take(rows):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        messages = read_message_stream(spark, folder)
        query = stream.start_occupancy_stream(messages, str(tmp_path / "ck"), serving, topic, trigger={"availableNow": True})
        query.awaitTermination()
        stored.append(stream.read_serving(spark, serving).count())

    with more_to_come(spark):
        take(BATCHES[0])
        take(BATCHES[3])
    take(BATCHES[4])
    assert stored == [0, 0, 5]  # the windows of the first batch wait for the third


def test_serving_loader_ignores_replayed_messages(spark, tmp_path):
    topic, serving = str(tmp_path / "topic"), str(tmp_path / "serving")
    rows = [(None, json.dumps({"window_start": "2026-05-20 10:00:00", "window_end": "2026-05-20 10:05:00",
                               "exhibition_id": "x", "room_id": None, "active_visitors": 3, "views": 4,
                               "likes": 0, "submissions_started": 0}))]
    msgs = spark.createDataFrame(rows, "key string, value string")
    msgs.write.json(os.path.join(topic, "first"))
    query = stream.start_serving_loader(stream.read_window_message_stream(spark, topic + "/*"), str(tmp_path / "ck"),
                                        serving)
    query.processAllAvailable()
    msgs.unionByName(msgs).write.json(os.path.join(topic, "replay"))
    query.processAllAvailable()
    query.stop()
    (row,) = stream.read_serving(spark, serving).collect()
    assert row.window_start == dt.datetime(2026, 5, 20, 10, 0) and row.room_id is None and row.views == 4


def test_serving_time_range_reads_only_its_days(spark, tmp_path):
    serving, hours = str(tmp_path / "serving"), [dt.datetime(2026, 5, d, h) for d in (19, 20, 21) for h in (0, 12)]
    rows = spark.createDataFrame([(t,) for t in hours], "window_start timestamp")
    rows.withColumn(stream.DAY_COLUMN, F.to_date("window_start")).write.partitionBy(stream.DAY_COLUMN).parquet(serving)
    starts = lambda *span: sorted(r.window_start for r in stream.read_serving(spark, serving, *span).collect())
    assert starts() == hours
    assert starts(hours[1]) == hours[1:] and starts(None, hours[4]) == hours[:4]
    assert starts(hours[2], hours[3]) == hours[2:3]
    plan = stream.read_serving(spark, serving, hours[2])._jdf.queryExecution().executedPlan().toString()
    assert f"({stream.DAY_COLUMN}" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_archive_skips_bad_messages(spark, tmp_path):
    folder, raw = str(tmp_path / "in"), str(tmp_path / "raw")
    # Made-up messages; the second payload is deliberately truncated JSON.
    good = _message(0, T, "a")
    bad = (0, 1, T, good[3][:25])
    spark.createDataFrame([good, bad], MESSAGES).write.parquet(folder)
    query = archive.start_archive(read_message_stream(spark, folder), raw, str(tmp_path / "ck"))
    query.processAllAvailable()
    query.stop()
    (row,) = spark.read.parquet(raw).collect()
    assert row.message_offset == 0 and row.ingestion_date == T.date()


def test_approximate_stream_with_rocksdb_state(spark, tmp_path):
    from atelier.operators.windows import APPROXIMATE, occupancy
    from atelier.session import ROCKSDB_STATE_STORE
    from atelier.sources.messages import decode_events

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    try:
        folder = str(tmp_path / "in")
        spark.createDataFrame([BATCHES[0][0]], MESSAGES).limit(0).write.parquet(folder)
        events = decode_events(read_message_stream(spark, folder)).withWatermark("event_time", "10 seconds")
        query = (
            occupancy(events, visitors=APPROXIMATE, streaming=True)
            .writeStream.outputMode("append")
            .format("memory")
            .queryName("approx_rooms")
            .option("checkpointLocation", str(tmp_path / "ck"))
            .start()
        )
        _feed(spark, folder, query, BATCHES)
        query.stop()
        got = {r.window_start.strftime("%H:%M"): r.active_visitors for r in spark.table("approx_rooms").collect()}
        assert got["10:00"] == 3 and got["09:56"] == 1
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def test_aggregate_topic_options_reach_kafka(spark):
    servers = {"kafka.bootstrap.servers": "broker:9092"}
    session, windows = MagicMock(), MagicMock()  # stand-ins: no broker is needed
    stream.read_window_message_stream(session, None, "kafka", {**servers, "subscribe": "gallery.occupancy"})
    session.readStream.format.assert_called_once_with("kafka")
    session.readStream.format().options.assert_called_once_with(
        **servers, subscribe="gallery.occupancy", startingOffsets="earliest"
    )
    write_messages(windows, None, "kafka", {**servers, "topic": "gallery.occupancy"})
    writer = windows.select().write.mode().format
    writer.assert_called_once_with("kafka")
    writer().options.assert_called_once_with(**servers, topic="gallery.occupancy")
    writer().options().save.assert_called_once_with()
