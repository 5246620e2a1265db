import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from atelier.plans import forecast
from atelier.schemas import MESSAGES
from atelier.sources import tables
from atelier.sources.messages import decode_events

CUTOFF = forecast.REPLAY_CUTOFF


def viewed(offset, artwork, seen: dt.datetime, received: dt.datetime | None = None):
    # a message made up for the test
    ms = int(seen.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    payload = json.dumps({"event_id": str(offset), "event_ts": ms, "event_type": "artwork_viewed", "artwork_id": artwork})
    return 0, offset, received or seen, payload


def test_weeks_count_what_was_known(spark):
    day = lambda n: CUTOFF + dt.timedelta(days=n)
    rows = [viewed(0, "w", day(0)), viewed(1, "w", day(6.9)), viewed(2, "w", day(7)), viewed(3, "w", day(-1)), viewed(4, "w", day(-1), day(1)),
            viewed(5, "w", day(-8)), viewed(6, "w", day(-8), day(-6)), viewed(7, "w", day(-15)), viewed(8, None, day(1))]
    events = decode_events(spark.createDataFrame(rows, MESSAGES), keep=["broker_time"])
    (row,) = forecast.weekly_views(events, CUTOFF).collect()
    assert row.asDict() == {"artwork_id": "w", "actual_views": 2, "last_week": 1, "week_before": 2, "earlier_last_week": 1, "earlier_week_before": 1}


def test_forecast_is_accurate_and_knows_nothing_later(spark, sf):
    got = forecast.engagement_forecast_job(spark, sf).cache()
    errors = got.agg(F.avg((F.col("predicted_views") - F.col("actual_views")) ** 2), F.var_pop("actual_views"), F.min("predicted_views")).first()
    assert errors[0] <= 0.5 * errors[1] and errors[2] >= 0
    messages, subs, profs = (tables.read_table(spark, sf, n) for n in (tables.MESSAGES, tables.SUBMISSIONS, tables.PROFILES))
    known = decode_events(messages.where(F.col("broker_time") < F.lit(CUTOFF)), keep=["broker_time"])
    subs, profs = (df.where(F.col("ingestion_date") < F.lit(CUTOFF.date())) for df in (subs, profs))
    again = {r.artwork_id: r.predicted_views for r in forecast.forecast_views(known, subs, profs, CUTOFF).collect()}
    assert again == pytest.approx({r.artwork_id: r.predicted_views for r in got.collect()}, abs=2e-6)
    early = forecast.forecast_views(known, subs, profs, dt.datetime(2026, 4, 3))  # no artwork is a week old
    assert early.count() > 0 and early.where("predicted_views != 0").count() == 0
