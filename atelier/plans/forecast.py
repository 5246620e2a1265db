"""Forecast each artwork's views in the coming week from its history and its artist's features."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import utc_literal
from atelier.operators.windows import VIEW
from atelier.plans import lakehouse as L
from atelier.session import use_utc
from atelier.sources import tables
from atelier.sources.messages import decode_events
from atelier.sources.raw import DATE_COLUMN

WEEK = dt.timedelta(days=7)

# The moment up to which the recorded data is known when the forecast is replayed.
REPLAY_CUTOFF = dt.datetime(2026, 5, 25)

ARTIST_INPUTS = ["age", "total_submissions", "publication_rate", "avg_moderation_score", "unique_categories"]
INPUTS = ["last_week", "week_before", *ARTIST_INPUTS]


def weekly_views(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Views per artwork in the weeks around ``cutoff``, in one pass over ``events`` (with broker_time).

    actual_views follow the cutoff. last_week and week_before are as known at the
    cutoff, and their earlier_ forms as known a week before it.
    """

    def views(first: int, known: int | None) -> Column:
        """Views in the week that starts ``first`` weeks from the cutoff, received before ``known`` weeks from it."""
        at = lambda weeks: utc_literal((cutoff + weeks * WEEK).isoformat())
        seen = (F.col("event_time") >= at(first)) & (F.col("event_time") < at(first + 1))
        return F.count_if(seen if known is None else seen & (F.col("broker_time") < at(known)))

    weeks = {
        "actual_views": views(0, None),
        "last_week": views(-1, 0),
        "week_before": views(-2, 0),
        "earlier_last_week": views(-2, -1),
        "earlier_week_before": views(-3, -1),
    }
    viewed = events.where((F.col("event_type") == VIEW) & F.col("artwork_id").isNotNull())
    return viewed.groupBy("artwork_id").agg(*[c.alias(name) for name, c in weeks.items()])


def known_artworks(submissions: DataFrame, profiles: DataFrame, day: dt.date) -> DataFrame:
    """Artworks landed before ``day``, each with its artist's features as they stood then (0 where unknown)."""
    subs, profs = (raw.where(F.col(DATE_COLUMN) < F.lit(day)) for raw in (submissions, profiles))
    artists = L.artist_features(L.silver_submissions(subs), L.silver_profiles(profs))
    newest = F.max(F.struct(DATE_COLUMN, "artist_id")).getField("artist_id")
    works = subs.where("artwork_id IS NOT NULL").groupBy("artwork_id").agg(newest.alias("artist_id"))
    known = works.join(artists.where("artist_id IS NOT NULL"), "artist_id", "left")
    return known.select("artwork_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ARTIST_INPUTS])


def forecast_views(events: DataFrame, submissions: DataFrame, profiles: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per artwork landed before ``cutoff`` (UTC): its actual and predicted views in the week from then on.

    The model is trained on the week before the cutoff, from what was known before
    that week, and nothing later reaches a prediction. Without any artwork to train
    on, the last week's views are the forecast.
    """
    views = weekly_views(events, cutoff)
    past = known_artworks(submissions, profiles, (cutoff - WEEK).date()).join(views, "artwork_id", "left").na.fill(0)
    past = past.select(
        "artwork_id",
        *ARTIST_INPUTS,
        F.col("earlier_last_week").alias("last_week"),
        F.col("earlier_week_before").alias("week_before"),
        F.col("last_week").cast("double").alias("label"),
    )
    now = known_artworks(submissions, profiles, cutoff.date()).join(views, "artwork_id", "left").na.fill(0)
    inputs = VectorAssembler(inputCols=INPUTS, outputCol="features")
    if past.isEmpty():
        predicted = now.withColumn("prediction", F.col("last_week"))
    else:
        model = LinearRegression(regParam=0.1, elasticNetParam=0.0, solver="normal").fit(inputs.transform(past))
        predicted = model.transform(inputs.transform(now))
    # Rounding hides that sums over differently dealt rows differ in their last digits.
    forecast = F.round(F.greatest(F.col("prediction").cast("double"), F.lit(0.0)), 6)
    return predicted.select("artwork_id", "actual_views", forecast.alias("predicted_views"))


def engagement_forecast_job(spark: SparkSession, root: str, cutoff: dt.datetime = REPLAY_CUTOFF) -> DataFrame:
    use_utc(spark)
    read = lambda name: tables.read_table(spark, root, name)
    events = decode_events(read(tables.MESSAGES), keep=["broker_time"])
    return forecast_views(events, read(tables.SUBMISSIONS), read(tables.PROFILES), cutoff)
