"""Erase an artist from everything the platform stores, as a family may demand.

Raw is rewritten only in the landing dates that hold rows of the artist. What is
derived from Raw, the lakehouse and the online features, is built anew, and its
old versions are deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.timefmt import utc_literal
from atelier.plans.features import REPLAY_RUN_END, feature_view, materialize
from atelier.plans.lakehouse import LAKEHOUSE_TABLES, build_lakehouse
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.lakehouse_tables import replace_table, table_rows
from atelier.sources.raw import DATE_COLUMN, land_raw
from atelier.streaming.archive import archive_rows

SUBMISSIONS, PROFILES, EVENTS = "raw_artwork_submissions", "raw_artist_profiles", "raw_events"
ONLINE = "online_artist_features"
DEFAULT_ARTIST = "artist_0000002"


def artworks_of(submissions: DataFrame, artist: str) -> DataFrame:
    """The artwork_ids that ``artist`` submitted."""
    return submissions.where((F.col("artist_id") == artist) & F.col("artwork_id").isNotNull()).select("artwork_id").distinct()


def split_rows(rows: DataFrame, artist: str, artworks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of ``artist`` and all others, unchanged.

    A row belongs to the artist whose artist_id it has. Without one it belongs to
    the artist whose artwork it names, if ``artworks`` are given.
    """
    named = F.col("artist_id") == artist
    if artworks is None:
        return rows.where(named), rows.where(~F.coalesce(named, F.lit(False)))
    # Only rows without an artist but with an artwork have to be looked up.
    open_rows = F.col("artist_id").isNull() & F.col("artwork_id").isNotNull()
    unnamed = rows.where(open_rows)
    theirs = rows.where(named).unionByName(unnamed.join(artworks, "artwork_id", "left_semi"))
    others = rows.where(~open_rows & ~F.coalesce(named, F.lit(False)))
    return theirs, others.unionByName(unnamed.join(artworks, "artwork_id", "left_anti"))


class Platform:
    """Raw, the lakehouse and the online features, in a folder of their own that this object makes.

    As it made them, it may delete files there; it deletes none elsewhere.
    """

    def __init__(self, spark: SparkSession, submissions: DataFrame, profiles: DataFrame, events: DataFrame, end: str = REPLAY_RUN_END):
        self.spark, self.end, self.built = use_utc(spark), end, None
        self.path = fresh_dir(spark, "platform")
        self.schemas = {SUBMISSIONS: submissions.schema, PROFILES: profiles.schema, EVENTS: events.schema}
        for name, rows in zip(self.schemas, (submissions, profiles, events)):
            land_raw(rows, self._raw(name))
        self.build()

    def _raw(self, name: str) -> str:
        return os.path.join(self.path, "raw", name)

    def _fresh(self, name: str) -> str:
        return os.path.join(self.path, f"{name}-{uuid.uuid4().hex[:12]}")

    def _delete(self, path: str) -> None:
        """Delete a folder under this object's own."""
        if not path.startswith(self.path + "/"):
            raise ValueError(f"{path} is not part of this platform")
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self._raw(name))

    def build(self) -> None:
        """Build the lakehouse and the online features from Raw, then delete what they were before."""
        old, self.built = self.built, self._fresh("build")
        build_lakehouse(self.spark, self.read(SUBMISSIONS), self.read(PROFILES), self.built)
        online = materialize(feature_view(self.spark.table("gold_artist_features")), utc_literal(self.end))
        replace_table(online, self.built, ONLINE)
        if old:
            self._delete(old)

    def counts(self) -> dict[str, int]:
        """The number of rows of each dataset."""
        out = {name: self.read(name).count() for name in self.schemas}
        return out | {name: table_rows(self.spark, name).first()["row_count"] for name in [*LAKEHOUSE_TABLES, ONLINE]}

    def _erase_from(self, name: str, artist: str, artworks: DataFrame | None = None) -> None:
        theirs, _ = split_rows(self.read(name), artist, artworks)
        dates = [r[0] for r in theirs.select(DATE_COLUMN).distinct().collect()]  # bounded by the calendar
        if not dates:
            return
        _, others = split_rows(self.read(name).where(F.col(DATE_COLUMN).isin(dates)), artist, artworks)
        left = {r[0] for r in others.select(DATE_COLUMN).distinct().collect()}
        # The old files of a date go when its new ones are complete.
        writer = others.hint("rebalance", DATE_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DATE_COLUMN).parquet(self._raw(name))
        for date in set(dates) - left:
            self._delete(os.path.join(self._raw(name), f"{DATE_COLUMN}={date}"))

    def erase(self, artist: str) -> None:
        """Erase ``artist`` everywhere. Again, or for an unknown artist, it changes no row.

        Submissions go last, since they tell which artworks are the artist's, and
        what follows from Raw is always built anew: so an erasure that was
        interrupted can be started again.
        """
        path = self._fresh("artworks")
        artworks_of(self.read(SUBMISSIONS), artist).write.parquet(path)
        artworks = self.spark.read.schema("artwork_id string").parquet(path)
        self._erase_from(EVENTS, artist, artworks)
        self._erase_from(PROFILES, artist)
        self._erase_from(SUBMISSIONS, artist, artworks)
        self._delete(path)
        self.build()


def artist_erasure_job(spark: SparkSession, root: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Store the tables under ``root`` as a platform, erase ``artist``, and report each dataset's rows before and after."""
    use_utc(spark)
    submissions, profiles, messages = (tables.read_table(spark, root, n) for n in (tables.SUBMISSIONS, tables.PROFILES, tables.MESSAGES))
    platform = Platform(spark, submissions, profiles, archive_rows(messages))
    before = platform.counts()
    platform.erase(artist)
    after = platform.counts()
    return spark.createDataFrame([(n, before[n], after[n]) for n in before], "dataset string, rows_before long, rows_after long")
