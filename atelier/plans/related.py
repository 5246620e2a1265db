"""Suggest related artworks: those that visitors saw in the same visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.dedup import top_per_key
from atelier.plans.occupancy import DECODED_EVENTS_CTE, events_from

SUGGESTIONS = 10


def related_artworks(events: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` artworks that shared most sessions with each artwork, as ranks from 1.

    An artwork seen several times in a session counts once. Of artworks with
    equally many shared sessions the one seen in fewer sessions comes first, as
    popular ones are found anyway, then the smaller id. Views without a session
    or artwork take no part. A session gives a row for each pair of artworks in
    it; sessions are single visits, so these stay few.
    """
    views = events.where("event_type = 'artwork_viewed' AND session_id IS NOT NULL AND artwork_id IS NOT NULL")
    seen = views.select("session_id", "artwork_id").distinct()
    other = seen.select("session_id", F.col("artwork_id").alias("related_artwork_id"))
    pairs = (
        seen.join(other, "session_id")
        .where("artwork_id < related_artwork_id")
        .groupBy("artwork_id", "related_artwork_id")
        .agg(F.count("*").alias("shared_sessions"))
    )
    # Counted in one direction, and told in both.
    back = F.struct(F.col("related_artwork_id").alias("artwork_id"), F.col("artwork_id").alias("related_artwork_id"))
    ways = F.array(F.struct("artwork_id", "related_artwork_id"), back)
    both = pairs.select(F.explode(ways).alias("pair"), "shared_sessions").select("pair.*", "shared_sessions")
    sessions = seen.groupBy(F.col("artwork_id").alias("related_artwork_id")).agg(F.count("*").alias("sessions"))
    order = [F.desc("shared_sessions"), F.asc("sessions"), F.asc("related_artwork_id")]
    ranked = top_per_key(both.join(sessions, "related_artwork_id"), ["artwork_id"], order, k)
    return ranked.select("artwork_id", "rank", "related_artwork_id", "shared_sessions")


def related_artworks_job(spark: SparkSession, root: str) -> DataFrame:
    return related_artworks(events_from(spark, root))


# --- equivalent SQL (DuckDB dialect) over event_messages -----------------------------------------

RELATED_ARTWORKS_SQL = (
    DECODED_EVENTS_CTE
    + """, seen AS (
  SELECT DISTINCT session_id, artwork_id FROM decoded
  WHERE event_type = 'artwork_viewed' AND session_id IS NOT NULL AND artwork_id IS NOT NULL
), sessions AS (SELECT artwork_id, count(*) AS sessions FROM seen GROUP BY artwork_id
), pairs AS (
  SELECT a.artwork_id, b.artwork_id AS related_artwork_id, count(*) AS shared_sessions
  FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.artwork_id <> b.artwork_id GROUP BY ALL
)
SELECT p.artwork_id, CAST(row_number() OVER (PARTITION BY p.artwork_id
         ORDER BY shared_sessions DESC, sessions, related_artwork_id) AS INTEGER) AS rank, related_artwork_id, shared_sessions
FROM pairs p JOIN sessions s ON s.artwork_id = related_artwork_id
QUALIFY rank <= 10"""
)
