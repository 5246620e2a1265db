import datetime as dt

from atelier.functions.timefmt import utc_literal
from atelier.plans import dashboards, occupancy, served
from atelier.schemas import ENGAGEMENT_MART, SERVING_OCCUPANCY
from atelier.sources import tables
from tests.oracle import assert_same, normalized


def scanned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rebuilt_windows_match_equivalent_sql(spark, data_root):
    for sf in [f"{data_root}/sf0.001", f"{data_root}/odd"]:
        windows = occupancy.occupancy_batch_job(spark, sf)
        rebuilt = served.rebuilt_windows(tables.read_table(spark, sf, tables.SERVED_WINDOWS), windows, utc_literal("2026-06-01T00:00:00Z"))
        assert_same(rebuilt, sf, served.SERVING_REBUILD_SQL)
        again = served.rebuilt_windows(rebuilt.unionByName(rebuilt), windows)
        assert normalized(again.drop("inserted_at").collect()) == normalized(rebuilt.drop("inserted_at").collect())


def test_new_windows_replace_stored_ones(spark):
    at = dt.datetime(2026, 5, 1, 10)
    row = lambda room, visitors, minutes: (at, at + dt.timedelta(minutes=5), "e", room, visitors, 1, 0, 0, at + dt.timedelta(minutes=minutes))
    stored = spark.createDataFrame([row(None, 9, 6), row("r", 5, 7), row("r", 8, 6), row("s", 1, 6), row("s", None, 6)], SERVING_OCCUPANCY)
    new = spark.createDataFrame([row(None, 2, 0)], SERVING_OCCUPANCY).drop("inserted_at")
    got = {r.room_id: r.active_visitors for r in served.rebuilt_windows(stored, new).collect()}
    assert got == {None: 2, "r": 5, "s": 1}


def test_stored_tables_answer_as_messages_do(spark, sf):
    assert normalized(dashboards.stored_visitor_series_job(spark, sf).collect()) == normalized(occupancy.visitor_series_job(spark, sf).collect())
    assert normalized(dashboards.stored_recent_engagement_job(spark, sf).collect()) == normalized(occupancy.recent_engagement_job(spark, sf).collect())
    assert assert_same(dashboards.week_overview_job(spark, sf), sf, dashboards.WEEK_OVERVIEW_SQL)


def test_screens_read_only_their_days(spark, tmp_path):
    at = dt.datetime(2026, 5, 2, 0, 10)
    starts = [at - dt.timedelta(minutes=m) for m in (0, 59, 60, 3000)]
    windows = spark.createDataFrame([(s, s + dt.timedelta(minutes=5), "e", "r", 1, 1, 0, 0, s) for s in starts], SERVING_OCCUPANCY)
    found = dashboards.trailing_windows(spark, served.replace_serving(windows, str(tmp_path / "serving")))
    assert {r.window_start for r in found.collect()} == set(starts[:2])
    assert "PartitionFilters: [isnotnull(window_date" in scanned(found)
    days = [at.date() - dt.timedelta(days=n) for n in (0, 6, 7)] + [None]
    mart = spark.createDataFrame([(d, "e", "c", "g", 1, 1, 50.0, 1, 0) for d in days], ENGAGEMENT_MART)
    dashboards.store_mart(mart, str(tmp_path / "mart"))
    week = dashboards.newest_days(spark, str(tmp_path / "mart"))
    assert {r.event_date for r in week.collect()} == set(days[:2])
    assert "PartitionFilters: [isnotnull(event_date" in scanned(week)


def test_nothing_stored(spark, tmp_path):
    dashboards.store_mart(spark.createDataFrame([], ENGAGEMENT_MART), str(tmp_path / "mart"))
    assert dashboards.newest_days(spark, str(tmp_path / "mart")).isEmpty()
    path = served.replace_serving(spark.createDataFrame([], SERVING_OCCUPANCY), str(tmp_path / "serving"))
    assert dashboards.trailing_windows(spark, path).isEmpty()
