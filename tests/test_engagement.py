import datetime as dt

import pytest
from pyspark.sql import functions as F

from atelier.operators.metrics import Filter, metric_query
from atelier.plans import engagement as E
from atelier.plans.occupancy import events_from
from atelier.schemas import ENGAGEMENT_MART
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (E.engagement_mart_job, E.ENGAGEMENT_MART_SQL),
        (E.event_attribution_job, E.EVENT_ATTRIBUTION_SQL),
        (E.exhibition_overview_job, E.EXHIBITION_OVERVIEW_SQL),
        (E.exhibition_drilldown_job, E.EXHIBITION_DRILLDOWN_SQL),
        (E.engagement_by_day_job, E.ENGAGEMENT_BY_DAY_SQL),
        (E.engagement_totals_job, E.ENGAGEMENT_TOTALS_SQL),
        (E.view_share_job, E.VIEW_SHARE_SQL),
        (E.mart_insert_if_empty_job, E.MART_INSERT_IF_EMPTY_SQL),
    ],
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        root = f"{data_root}/{sf}"
        assert assert_same(job(spark, root), root, sql) > 0


SEED = [
    (dt.date(2026, 5, 18), "spring_colors", "landscape", "10-13", 24, 41, 83.4, 1200, 215),
    (dt.date(2026, 5, 18), "digital_future", "digital", "14-17", 18, 35, 88.2, 980, 190),
    (dt.date(2026, 5, 19), "animals_and_friends", "animals", "6-9", 31, 52, 79.5, 1470, 266),
]


def test_seed_overview_and_unweighted_grade(spark):
    mart = spark.createDataFrame(SEED, ENGAGEMENT_MART)
    overview = E.exhibition_overview(mart).collect()
    assert [r.views for r in overview] == [1470, 1200, 980]
    (total,) = E.engagement_totals(mart).collect()
    assert total.avg_grade == pytest.approx(83.7)
    share = {r.exhibition_id: r.view_share for r in E.view_share(E.exhibition_overview(mart)).collect()}
    assert share["animals_and_friends"] == 100.0


def test_grade_averages_stored_means(spark):
    rows = [(dt.date(2026, 5, 18), "x", "c", "6-9", 1, n, g, 1, 1) for n, g in [(1, 70.0), (10, 80.0), (100, 90.0)]]
    (total,) = E.engagement_totals(spark.createDataFrame(rows, ENGAGEMENT_MART)).collect()
    assert total.avg_grade == pytest.approx(80.0)


def test_all_zero_views_share(spark):
    rows = [(dt.date(2026, 5, 18), x, "c", "6-9", 1, 1, 70.0, 0, 0) for x in ["a", "b"]]
    shares = [r.view_share for r in E.view_share(E.exhibition_overview(spark.createDataFrame(rows, ENGAGEMENT_MART))).collect()]
    assert shares == [0.0, 0.0]


def test_metric_query_filters_and_grains(spark):
    mart = spark.createDataFrame(SEED, ENGAGEMENT_MART)
    got = metric_query(E.ENGAGEMENT, mart, ["views"], ["event_date.month"],
                       filters=[Filter("exhibition_id", ("spring_colors", "digital_future"))]).collect()
    assert [(r.event_date, r.views) for r in got] == [(dt.date(2026, 5, 1), 2180)]
    with pytest.raises(KeyError):
        metric_query(E.ENGAGEMENT, mart, ["nope"])


def test_mart_views_law(spark, sf):
    events = events_from(spark, sf)
    views = events.where(F.col("event_type") == "artwork_viewed").count()
    (total,) = E.engagement_mart_job(spark, sf).agg(F.sum("views")).first()
    assert total == views


def test_insert_if_empty_twice(spark, tmp_path):
    path = str(tmp_path / "mart")
    spark.createDataFrame([], ENGAGEMENT_MART).write.parquet(path)
    rows = spark.createDataFrame(SEED, ENGAGEMENT_MART)
    E.insert_if_empty(rows, spark.read.schema(ENGAGEMENT_MART).parquet(path), path)
    E.insert_if_empty(rows, spark.read.schema(ENGAGEMENT_MART).parquet(path), path)
    assert spark.read.schema(ENGAGEMENT_MART).parquet(path).count() == 3


def test_display_values(spark):
    from atelier.operators.metrics import for_display

    df = spark.createDataFrame([(None, 83.456)], "views bigint, avg_grade double")
    (row,) = for_display(df, ["views", "avg_grade"], one_decimal=["avg_grade"]).collect()
    assert (row.views, row.avg_grade) == (0, 83.5)


def test_metric_query_rejects_unknown_order(spark):
    mart = spark.createDataFrame(SEED, ENGAGEMENT_MART)
    with pytest.raises(ValueError):
        metric_query(E.ENGAGEMENT, mart, ["views"], ["exhibition_id"], order=[("likes", "desc")])
    rows = metric_query(E.ROOMS, spark.createDataFrame(
        [(dt.datetime(2026, 5, 20, 10, m), dt.datetime(2026, 5, 20, 10, m + 5), "x", "r", 30 + m, 1, 1, 0)
         for m in range(3)],
        "window_start timestamp, window_end timestamp, exhibition_id string, room_id string, "
        "active_visitors bigint, views bigint, likes bigint, submissions_started bigint"),
        ["active_visitors", "room_utilization", "views"], ["window_start.hour"],
        order=[("window_start", "asc")]).collect()
    assert [(r.active_visitors, r.views) for r in rows] == [(32, 3)]
    assert rows[0].room_utilization == pytest.approx(31 / 150)


def test_engagement_request_with_filter_and_order(spark, sf):
    got = E.metric_query_job(spark, sf)
    assert_same(got, sf, E.METRIC_QUERY_SQL)
    order = [(r.event_date, -r.views) for r in got.collect()]
    assert order and order == sorted(order)
