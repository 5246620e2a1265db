"""Dashboard screens answered from the stored tables, reading only the days they show.

The stored windows lie in folders by day, and so does the engagement mart here. A
screen asks for its newest day first, which costs a look at the folders, then reads
the days it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import utc_literal
from atelier.plans import occupancy as rooms
from atelier.plans.engagement import EXHIBITION_OVERVIEW_SQL, MART_KEYS, build_mart, exhibition_overview
from atelier.plans.served import rebuild_serving
from atelier.schemas import ENGAGEMENT_MART
from atelier.session import fresh_dir, use_utc
from atelier.streaming.occupancy import DAY_COLUMN, SERVING_STORED, read_serving

WEEK_DAYS = 7


def trailing_windows(spark: SparkSession, serving_path: str, starts: int = rooms.TRAILING_STARTS) -> DataFrame:
    """Stored windows among the newest ``starts`` whole-minute starts; none if nothing is stored."""
    day = spark.read.schema(SERVING_STORED).parquet(serving_path).agg(F.max(DAY_COLUMN)).first()[0]
    if day is None:
        return read_serving(spark, serving_path)
    newest_day = read_serving(spark, serving_path, since=dt.datetime.combine(day, dt.time()))
    # As text, since a timestamp would reach Python in the machine's own time zone.
    newest = newest_day.agg(F.date_format(F.max("window_start"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    return read_serving(spark, serving_path, since=dt.datetime.fromisoformat(newest) - dt.timedelta(minutes=starts - 1))


def store_mart(mart: DataFrame, path: str) -> None:
    """Write the engagement mart in folders by event date, each sorted by the mart's key."""
    mart.orderBy(*MART_KEYS).write.partitionBy("event_date").parquet(path)


def newest_days(spark: SparkSession, mart_path: str, days: int = WEEK_DAYS) -> DataFrame:
    """The stored mart's rows of the ``days`` calendar days up to its newest; those without a date belong to none."""
    stored = spark.read.schema(ENGAGEMENT_MART).parquet(mart_path).select(*ENGAGEMENT_MART.fieldNames())
    newest = stored.agg(F.max("event_date")).first()[0]
    return stored.where(F.col("event_date") > F.lit(newest - dt.timedelta(days=days))) if newest else stored.limit(0)


def stored_visitor_series_job(spark: SparkSession, root: str, as_of: str = rooms.REPLAY_NOW) -> DataFrame:
    """The last hour's visitors of every room, from the rebuilt serving table."""
    return rooms.visitor_series(trailing_windows(spark, rebuild_serving(spark, root)), utc_literal(as_of))


def stored_recent_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    """The last hour's views and likes of every exhibition, from the rebuilt serving table."""
    return rooms.recent_engagement(trailing_windows(spark, rebuild_serving(spark, root)))


def week_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """The overview of all exhibitions over the mart's newest week, from the stored mart."""
    path = fresh_dir(use_utc(spark), "mart")
    store_mart(build_mart(spark, root), path)
    return exhibition_overview(newest_days(spark, path))


# --- equivalent SQL (DuckDB dialect) -------------------------------------------------------------

WEEK_OVERVIEW_SQL = EXHIBITION_OVERVIEW_SQL.replace(
    "FROM mart", "FROM (SELECT * FROM mart WHERE event_date > (SELECT max(event_date) FROM mart) - INTERVAL 7 DAY)"
)
