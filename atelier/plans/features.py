"""The artist feature view: online snapshot, lookup, history and point-in-time retrieval.

Gold ``artist_features`` holds one row per artist as of the latest build. The
online snapshot keeps each artist's newest row within a 365-day time-to-live;
the history keeps the features as they stood after every landing date, so a
request can be answered as of its own time without leaking later data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.timefmt import parse_iso_instant, utc_literal
from atelier.operators.asof import asof_join
from atelier.operators.dedup import in_range, latest_per_key, tie_break
from atelier.plans import lakehouse as L
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.lakehouse_tables import replace_table
from atelier.sources.raw import DATE_COLUMN

TTL_DAYS = 365
FEATURES = [
    "age",
    "age_group",
    "region",
    "mentor_type",
    "total_submissions",
    "published_submissions",
    "publication_rate",
    "avg_moderation_score",
    "unique_categories",
]

# The end of the materialization run when the recorded data is replayed.
REPLAY_RUN_END = "2026-06-01T00:00:00Z"


def ttl() -> Column:
    return F.make_dt_interval(days=F.lit(TTL_DAYS))


def feature_view(features: DataFrame) -> DataFrame:
    """The served types: 64-bit age, 32-bit floats for the two rates."""
    return features.select(
        "artist_id",
        "event_timestamp",
        F.col("age").cast("long").alias("age"),
        "age_group",
        "region",
        "mentor_type",
        "total_submissions",
        "published_submissions",
        F.col("publication_rate").cast("float").alias("publication_rate"),
        F.col("avg_moderation_score").cast("float").alias("avg_moderation_score"),
        "unique_categories",
    )


def materialize(view: DataFrame, end: Column) -> DataFrame:
    """Newest row per artist with ``end - 365 days <= event_timestamp <= end``."""
    recent = view.where(
        F.col("artist_id").isNotNull() & F.col("event_timestamp").between(end - ttl(), end)
    )
    order = [F.col("event_timestamp").desc()] + tie_break(recent, exclude=["artist_id", "event_timestamp"])
    return latest_per_key(recent, ["artist_id"], order)


def lookup_features(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each request with the snapshot's features of its artist (exact text match), NULL when none."""
    return requests.select("request_id", "artist_id").join(
        snapshot.select("artist_id", *FEATURES), "artist_id", "left"
    ).select("request_id", "artist_id", *FEATURES)


def features_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For each request, the newest history row not after ``requested_at`` and at most 365 days older.

    Ties on the feature time go to the latest snapshot date.
    """
    return asof_join(
        requests.select("request_id", "artist_id", "requested_at"),
        history,
        key="artist_id",
        entity_time="requested_at",
        history_time="event_timestamp",
        values=FEATURES,
        ttl=ttl(),
        history_order=["snapshot_date"],
    )


# --- feature history: artist features as of every landing date ---------------------------------


def _dates_from(dates: Column, start: Column, end: Column) -> Column:
    """The snapshot dates ``d`` with ``start <= d < end`` (``end`` NULL means open)."""
    return F.filter(dates, lambda d: (d >= start) & (end.isNull() | (d < end)))


def feature_snapshots(raw_subs: DataFrame, raw_profs: DataFrame) -> DataFrame:
    """``artist_features`` as computed from the Raw rows landed up to each submission landing date.

    Rather than recomputing the features once per date, every landed version
    of a submission is valid from its landing date until the same key lands
    again. Counts and sums change only at those dates, so they are carried as
    running sums of +/- changes per artist; distinct categories are counted
    through per-category presence changes; the latest submission time is a
    running maximum of versions never replaced, plus a day-by-day expansion of
    the few versions that were. Window partitions hold one artist's change
    dates, which the calendar bounds whatever the data volume. The list of
    snapshot dates is likewise bounded by the calendar, not the data.
    """
    # One row holding the sorted snapshot dates, broadcast to the rows that expand over them.
    dates = F.broadcast(raw_subs.agg(F.sort_array(F.collect_set(DATE_COLUMN)).alias("_dates")))
    on_dates = F.col("_dates")

    # One version per submission and landing date, valid until the key lands again.
    versions = L.newest_landing_per_date(raw_subs, "submission_id")
    by_key = Window.partitionBy("submission_id").orderBy(DATE_COLUMN)
    versions = versions.withColumn("_until", F.lead(DATE_COLUMN).over(by_key))
    valid = versions.where(
        in_range(F.col("artist_age"), *L.AGE_RANGE) & in_range(F.col("moderation_score"), *L.SCORE_RANGE)
    ).select(
        "artist_id",
        F.col(DATE_COLUMN).alias("_from"),
        "_until",
        F.col("submission_id").isNotNull().cast("long").alias("_ids"),
        F.col("is_published").cast("long").alias("_pub"),
        # Exact decimal sums: adding and later removing a score leaves no rounding residue.
        F.col("moderation_score").cast("decimal(38,18)").alias("_score"),
        "category",
        parse_iso_instant(F.col("submitted_at")).alias("_ts"),
    )

    # Additive measures change by +v on the landing date and -v when replaced.
    def signed(date_col: str, added: bool) -> DataFrame:
        rows = valid if added else valid.where(F.col("_until").isNotNull())

        def sign(c: Column) -> Column:
            # Negation keeps the decimal type exact; multiplying by -1 would widen and round it.
            return c if added else -c

        open_ts = F.when(F.col("_until").isNull(), F.col("_ts")) if added else F.lit(None).cast("timestamp")
        return rows.select(
            "artist_id",
            F.col(date_col).alias("_d"),
            sign(F.lit(1).cast("long")).alias("_rows"),
            sign(F.col("_ids")).alias("_ids"),
            sign(F.coalesce(F.col("_pub"), F.lit(0).cast("long"))).alias("_pub"),
            sign(F.col("_pub").isNotNull().cast("long")).alias("_pubs"),
            sign(F.col("_score")).alias("_score"),
            F.lit(0).cast("long").alias("_cats"),
            open_ts.alias("_open_ts"),
        )

    # Distinct categories: a category counts while at least one valid version carries it.
    cat_changes = (
        valid.where(F.col("category").isNotNull())
        .select("artist_id", "category", F.col("_from").alias("_d"), F.lit(1).alias("_n"))
        .unionByName(
            valid.where(F.col("category").isNotNull() & F.col("_until").isNotNull()).select(
                "artist_id", "category", F.col("_until").alias("_d"), F.lit(-1).alias("_n")
            )
        )
        .groupBy("artist_id", "category", "_d")
        .agg(F.sum("_n").alias("_n"))
    )
    per_cat = Window.partitionBy("artist_id", "category").orderBy("_d")
    present = (F.sum("_n").over(per_cat) > 0).cast("int")
    cat_flips = (
        cat_changes.withColumn("_present", present)
        .withColumn("_flip", F.col("_present") - F.coalesce(F.lag("_present").over(per_cat), F.lit(0)))
        .where(F.col("_flip") != 0)
        .select(
            "artist_id",
            "_d",
            *[F.lit(0).cast("long").alias(c) for c in ["_rows", "_ids", "_pub", "_pubs"]],
            F.lit(0).cast("decimal(38,18)").alias("_score"),
            F.col("_flip").cast("long").alias("_cats"),
            F.lit(None).cast("timestamp").alias("_open_ts"),
        )
    )

    changes = (
        signed("_from", True)
        .unionByName(signed("_until", False))
        .unionByName(cat_flips)
        .groupBy("artist_id", "_d")
        .agg(
            *[F.sum(c).alias(c) for c in ["_rows", "_ids", "_pub", "_pubs", "_score", "_cats"]],
            F.max("_open_ts").alias("_open_ts"),
        )
    )
    per_artist = Window.partitionBy("artist_id").orderBy("_d")
    running = per_artist.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = changes.select(
        "artist_id",
        "_d",
        F.lead("_d").over(per_artist).alias("_next"),
        *[F.sum(c).over(running).alias(c) for c in ["_rows", "_ids", "_pub", "_pubs", "_score", "_cats"]],
        F.max("_open_ts").over(running).alias("_open_ts"),
    )
    grid = (
        state.where(F.col("_rows") > 0)
        .crossJoin(dates)
        .select("*", F.explode(_dates_from(on_dates, F.col("_d"), F.col("_next"))).alias("snapshot_date"))
        .drop("_dates")
    )

    # Replaced versions: their submission time counts only on the dates they were current.
    closed_ts = (
        valid.where(F.col("_until").isNotNull() & F.col("_ts").isNotNull())
        .groupBy("artist_id", "_from", "_until")
        .agg(F.max("_ts").alias("_ts"))
        .crossJoin(dates)
        .select("artist_id", "_ts", F.explode(_dates_from(on_dates, F.col("_from"), F.col("_until"))).alias("snapshot_date"))
        .groupBy("artist_id", "snapshot_date")
        .agg(F.max("_ts").alias("_closed_ts"))
    )
    with_ts = grid.join(
        closed_ts.withColumnRenamed("artist_id", "_a").withColumnRenamed("snapshot_date", "_sd"),
        grid["artist_id"].eqNullSafe(F.col("_a")) & (grid["snapshot_date"] == F.col("_sd")),
        "left",
    )

    published = F.when(F.col("_pubs") > 0, F.col("_pub"))
    aggregates = with_ts.select(
        "snapshot_date",
        "artist_id",
        F.greatest("_open_ts", "_closed_ts").alias("event_timestamp"),
        F.col("_ids").alias("total_submissions"),
        published.alias("published_submissions"),
        F.try_divide(published.cast("double"), F.col("_ids")).alias("publication_rate"),
        (F.col("_score").cast("double") / F.col("_rows")).alias("avg_moderation_score"),
        F.col("_cats").alias("unique_categories"),
    )
    return attach_profiles_as_of(aggregates, raw_profs, dates)


def attach_profiles_as_of(aggregates: DataFrame, raw_profs: DataFrame, dates: DataFrame) -> DataFrame:
    """Profile attributes as Silver would give them on each snapshot date.

    Each export version of an artist is current from its export date until the
    next export; a current version with an age out of range hides the artist's
    attributes, as Silver drops it.
    """
    versions = L.newest_landing_per_date(raw_profs, "artist_id")
    by_artist = Window.partitionBy("artist_id").orderBy(DATE_COLUMN)
    current = (
        versions.withColumn("_until", F.lead(DATE_COLUMN).over(by_artist))
        .where(in_range(F.col("age"), *L.AGE_RANGE))
        .crossJoin(dates)
        .select(
            F.col("artist_id").alias("_pa"),
            F.explode(_dates_from(F.col("_dates"), F.col(DATE_COLUMN), F.col("_until"))).alias("_sd"),
            "age",
            "age_group",
            "region",
            "mentor_type",
        )
    )
    joined = aggregates.join(
        current,
        (aggregates["artist_id"] == F.col("_pa")) & (aggregates["snapshot_date"] == F.col("_sd")),
        "left",
    )
    return joined.select("snapshot_date", *L.FEATURE_COLUMNS)


# --- jobs over a folder of tables ---------------------------------------------------------------


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, root, name)


def feature_materialize_job(spark: SparkSession, root: str, end: str = REPLAY_RUN_END) -> DataFrame:
    """Materialize the online snapshot into a fresh store, replacing the previous one, and read it back."""
    snapshot = materialize(feature_view(L.artist_features_job(spark, root)), utc_literal(end))
    replace_table(snapshot, fresh_dir(spark, "online-store"), "artist_online_features")
    return spark.table("artist_online_features")


def feature_lookup_job(spark: SparkSession, root: str, end: str = REPLAY_RUN_END) -> DataFrame:
    snapshot = materialize(feature_view(L.artist_features_job(spark, root)), utc_literal(end))
    return lookup_features(_raw(spark, root, tables.FEATURE_REQUESTS), snapshot)


def artist_feature_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Compute the feature history and append it to a fresh history table, then read it back."""
    history = feature_snapshots(_raw(spark, root, tables.SUBMISSIONS), _raw(spark, root, tables.PROFILES))
    path = fresh_dir(spark, "feature-history")
    history.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date").parquet(path)
    return spark.read.parquet(path).select("snapshot_date", *L.FEATURE_COLUMNS)


def features_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    history = feature_snapshots(_raw(spark, root, tables.SUBMISSIONS), _raw(spark, root, tables.PROFILES))
    return features_as_of(_raw(spark, root, tables.FEATURE_REQUESTS), history)


# --- equivalent SQL (DuckDB dialect): brute force, one full recomputation per snapshot date ------

_ISO = "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})'"

FEATURE_SNAPSHOTS_CTE = f"""
WITH snapshot_dates AS (SELECT DISTINCT ingestion_date AS snapshot_date FROM artwork_submissions),
sub_ranked AS (
  SELECT d.snapshot_date, s.*, row_number() OVER (
      PARTITION BY d.snapshot_date, s.submission_id
      ORDER BY s.ingestion_date DESC, {L.SUBMISSION_TIE_ORDER_SQL}) AS rn
  FROM snapshot_dates d JOIN artwork_submissions s ON s.ingestion_date <= d.snapshot_date
), sub_silver AS (
  SELECT *, CASE WHEN regexp_full_match(submitted_at, {_ISO})
                 THEN timezone('UTC', TRY_CAST(submitted_at AS TIMESTAMPTZ)) END AS submitted_at_ts
  FROM sub_ranked
  WHERE rn = 1 AND artist_age BETWEEN 6 AND 17
    AND moderation_score BETWEEN 0 AND 100 AND NOT isnan(moderation_score)
), prof_ranked AS (
  SELECT d.snapshot_date, p.*, row_number() OVER (
      PARTITION BY d.snapshot_date, p.artist_id
      ORDER BY p.ingestion_date DESC, {L.PROFILE_TIE_ORDER_SQL}) AS rn
  FROM snapshot_dates d JOIN artist_profiles p ON p.ingestion_date <= d.snapshot_date
), prof_silver AS (
  SELECT * FROM prof_ranked WHERE rn = 1 AND age BETWEEN 6 AND 17
), agg AS (
  SELECT snapshot_date, artist_id, max(submitted_at_ts) AS event_timestamp,
         CAST(count(submission_id) AS BIGINT) AS total_submissions,
         CAST(sum(CAST(is_published AS BIGINT)) AS BIGINT) AS published_submissions,
         avg(moderation_score) AS avg_moderation_score,
         CAST(count(DISTINCT category) AS BIGINT) AS unique_categories
  FROM sub_silver GROUP BY snapshot_date, artist_id
), history AS (
  SELECT a.snapshot_date, a.artist_id, a.event_timestamp, p.age, p.age_group, p.region, p.mentor_type,
         a.total_submissions, a.published_submissions,
         CASE WHEN a.total_submissions > 0
              THEN CAST(a.published_submissions AS DOUBLE) / a.total_submissions END AS publication_rate,
         a.avg_moderation_score, a.unique_categories
  FROM agg a LEFT JOIN prof_silver p ON a.snapshot_date = p.snapshot_date AND a.artist_id = p.artist_id
)"""

ARTIST_FEATURE_SNAPSHOTS_SQL = FEATURE_SNAPSHOTS_CTE + "\nSELECT * FROM history"

FEATURES_AS_OF_SQL = (
    FEATURE_SNAPSHOTS_CTE
    + """, candidates AS (
  SELECT r.request_id, h.*, row_number() OVER (
      PARTITION BY r.request_id ORDER BY h.event_timestamp DESC, h.snapshot_date DESC) AS rn
  FROM feature_requests r JOIN history h
    ON h.artist_id = r.artist_id
   AND h.event_timestamp <= timezone('UTC', r.requested_at)
   AND h.event_timestamp >= timezone('UTC', r.requested_at) - INTERVAL 365 DAY
)
SELECT r.request_id, r.artist_id, timezone('UTC', r.requested_at) AS requested_at, c.event_timestamp,
       c.age, c.age_group, c.region, c.mentor_type, c.total_submissions, c.published_submissions,
       c.publication_rate, c.avg_moderation_score, c.unique_categories
FROM feature_requests r LEFT JOIN candidates c ON c.request_id = r.request_id AND c.rn = 1"""
)

_ONLINE = (
    L.ARTIST_FEATURES_CTE
    + f""", online AS (
  SELECT artist_id, event_timestamp, CAST(age AS BIGINT) AS age, age_group, region, mentor_type,
         total_submissions, published_submissions,
         CAST(publication_rate AS FLOAT) AS publication_rate,
         CAST(avg_moderation_score AS FLOAT) AS avg_moderation_score, unique_categories
  FROM artist_features
  WHERE artist_id IS NOT NULL
    AND event_timestamp BETWEEN TIMESTAMP '{REPLAY_RUN_END[:19].replace("T", " ")}' - INTERVAL 365 DAY
                            AND TIMESTAMP '{REPLAY_RUN_END[:19].replace("T", " ")}'
)"""
)

FEATURE_MATERIALIZE_SQL = _ONLINE + "\nSELECT * FROM online"

FEATURE_LOOKUP_SQL = (
    _ONLINE
    + """
SELECT r.request_id, r.artist_id, o.age, o.age_group, o.region, o.mentor_type, o.total_submissions,
       o.published_submissions, o.publication_rate, o.avg_moderation_score, o.unique_categories
FROM feature_requests r LEFT JOIN online o ON o.artist_id = r.artist_id"""
)
