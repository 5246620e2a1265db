import datetime as dt

import pytest

from atelier.plans import served
from tests.oracle import assert_same

SCHEMA = "window_start timestamp, window_end timestamp, exhibition_id string, room_id string, active_visitors long, inserted_at timestamp"
TEN = dt.datetime(2026, 5, 20, 10, 0)


def window(minute, visitors, stored_after=20, room="r"):
    start = TEN + dt.timedelta(minutes=minute)
    end = start + dt.timedelta(minutes=5)
    return (start, end, "e", room, visitors, end + dt.timedelta(seconds=stored_after))


@pytest.mark.parametrize(
    "job,sql", [(served.latency_check_job, served.LATENCY_CHECK_SQL), (served.crowded_periods_job, served.CROWDED_PERIODS_SQL)]
)
def test_matches_equivalent_sql(spark, data_root, job, sql):
    for sf in ["sf0.001", "odd"]:
        assert_same(job(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", sql)


@pytest.mark.parametrize("stored_after,wait,success", [(60, 120.0, True), (61, 121.0, False)])
def test_latency_limit(spark, stored_after, wait, success):
    # the replay an hour later doesn't count
    rows = [window(0, 5), window(1, 5, stored_after), window(1, 5, 3600)]
    got = served.latency_check(spark.createDataFrame(rows, SCHEMA)).first()
    assert tuple(got) == (2, 0 if success else 1, wait, success)


def test_crowded_periods(spark):
    rows = [window(0, 151), window(1, 160), window(2, 150), window(3, 170), window(4, 200), window(4, 140, 60), window(0, None, room="s")]
    got = served.crowded_periods(spark.createDataFrame(rows, SCHEMA)).orderBy("period_start").collect()
    at = lambda minute: TEN + dt.timedelta(minutes=minute)
    assert [tuple(r) for r in got] == [("e", "r", at(0), at(6), 2, 160), ("e", "r", at(3), at(8), 1, 170)]
