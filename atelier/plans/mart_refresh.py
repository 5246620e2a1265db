"""Keep the stored engagement mart current day by day, and report what each day changed.

A refresh computes the mart anew from views and likes already reduced to a row per
date, exhibition and artwork, compares it with the stored one, and rewrites only the
event dates that differ. New scores and profiles reach most dates of a busy gallery,
so one pass over the reduced views costs less than finding out which ones first.
Nothing is overwritten: a rewritten date is appended under its refresh date, and the
newest one counts.

To catch up on many days, the landed rows are turned once into a history that tells
Silver as of any day. The marts of the days follow from it independently, so a few are
computed at a time, while each refresh compares its own with the stored one in order.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.plans import lakehouse as L
from atelier.plans.engagement import MART_KEYS, artwork_attributes, mart_of, views_per_artwork
from atelier.schemas import ENGAGEMENT_MART
from atelier.session import fresh_dir, use_utc
from atelier.sources import tables
from atelier.sources.messages import decode_events
from atelier.sources.raw import DATE_COLUMN

MEASURES = [c for c in ENGAGEMENT_MART.fieldNames() if c not in MART_KEYS]
TOLERANCE = 1e-9
BUILDS = 3  # marts computed at a time

_ATTRIBUTES = ["category", "moderation_score", "submission_artist_id", "age_group"]
_REDUCED = "event_date date, exhibition_id string, artwork_id string, views long, likes long, broker_date date, part string"
_STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ENGAGEMENT_MART.fields)}, refresh_date date"


def _date() -> Column:
    """The event date as text; events without a readable time have the date ''."""
    return F.coalesce(F.col("event_date").cast("string"), F.lit(""))


def _dates(rows: DataFrame) -> list[str]:
    return [r.date for r in rows.select(_date().alias("date")).distinct().collect()]  # bounded by the calendar


def _same(a: str, b: str) -> Column:
    """Whether all measures agree; means may differ in their last digits."""
    mean = "avg_moderation_score"
    close = F.abs(F.col(f"{a}.{mean}") - F.col(f"{b}.{mean}")) <= TOLERANCE * F.abs(F.col(f"{b}.{mean}"))
    out = F.col(f"{a}.{mean}").eqNullSafe(F.col(f"{b}.{mean}")) | F.coalesce(close, F.lit(False))
    for m in MEASURES:
        if m != mean:
            out &= F.col(f"{a}.{m}").eqNullSafe(F.col(f"{b}.{m}"))
    return out


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to insert, update or delete so that the mart rows ``old`` become ``new``; deletes have NULL measures."""
    # Equal keys are found by a join on a struct, in which NULL is a value.
    keyed = lambda df, name: df.select(F.struct(*MART_KEYS).alias("key"), F.struct(*MEASURES).alias(name))
    both = keyed(old, "old").join(keyed(new, "new"), "key", "full")
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~_same("new", "old"), "update")
    return both.withColumn("change", kind).where("change IS NOT NULL").select("change", "key.*", *[f"new.{m}" for m in MEASURES])


class StoredMart:
    """The mart and what its refreshes need, under the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        names = ("mart", "reduced", "changes", "built")
        self.spark, (self.mart, self.reduced, self.log, self.built) = spark, (os.path.join(path, n) for n in names)
        spark.createDataFrame([], _STORED).write.mode("append").partitionBy("refresh_date").parquet(self.mart)
        spark.createDataFrame([], _REDUCED).write.mode("append").partitionBy("broker_date", "part").parquet(self.reduced)
        self.parts = self._parts(F.lit(True))

    def _parts(self, which: Column) -> dict[dt.date, str]:
        """The part that counts of each day received."""
        rows = self.spark.read.schema(_REDUCED).parquet(self.reduced).where(which)
        return {r.broker_date: r.part for r in rows.groupBy("broker_date").agg(F.max("part").alias("part")).collect()}  # a row a day

    def read(self) -> DataFrame:
        """The mart as of its last refresh."""
        rows = self.spark.read.schema(_STORED).parquet(self.mart).withColumn("date", _date())
        newest = rows.groupBy("date").agg(F.max("refresh_date").alias("refresh_date"))
        return rows.join(newest, ["date", "refresh_date"]).select(*ENGAGEMENT_MART.fieldNames())

    def _views(self, day: dt.date) -> DataFrame:
        """Views and likes of the messages received up to ``day``; of a day reduced twice one part counts."""
        dates, received = defaultdict(list), F.lit(False)
        for date, part in self.parts.items():
            if date <= day:
                dates[part].append(date)
        for part, of_part in dates.items():  # a part may hold later days too
            received |= (F.col("part") == part) & F.col("broker_date").isin(of_part)
        rows = self.spark.read.schema(_REDUCED).parquet(self.reduced).where(received)
        # Dealt by artwork once, the rows are summed up and find their attributes where they are.
        totals = rows.repartition("artwork_id").groupBy("event_date", "exhibition_id", "artwork_id")
        return totals.agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))

    def receive(self, messages: DataFrame, day: Column) -> None:
        """Reduce and store messages of one or many days; ``day`` gives the date on which each was received."""
        part = uuid.uuid4().hex
        rows = views_per_artwork(decode_events(messages.withColumn("broker_date", day), keep=["broker_date"]), "broker_date")
        # Each day lies in few files, and a large one in several.
        rows = rows.withColumn("part", F.lit(part)).hint("rebalance", "broker_date")
        rows.write.mode("append").partitionBy("broker_date", "part").parquet(self.reduced)
        self.parts |= self._parts(F.col("part") == part)

    def refresh(self, day: dt.date, messages: DataFrame, submissions: DataFrame, profiles: DataFrame) -> DataFrame | None:
        """Bring the mart to the end of ``day`` (UTC); returns the rows changed, None if there are none.

        ``messages`` hold those received on ``day``, the other two tables all landed
        rows. Refreshing a day again changes nothing.
        """
        self.receive(messages, F.lit(day))
        return self.update(day, _attributes(submissions, profiles, day))

    def update(self, day: dt.date, attributes: DataFrame) -> DataFrame | None:
        """As :meth:`refresh`, from messages already received and the artworks' ``attributes`` as of ``day``."""
        return self.replace(day, self.build(day, attributes))

    def build(self, day: dt.date, attributes: DataFrame) -> DataFrame:
        """The mart at the end of ``day``, computed anew and stored beside the one in use."""
        # There are far more views than artworks, and a hash join spares sorting them.
        return self._stored(mart_of(self._views(day), attributes.hint("shuffle_hash")), self.built, day)

    def replace(self, day: dt.date, new: DataFrame) -> DataFrame | None:
        """Store the dates on which ``new`` differs from the mart; returns the rows changed, None if there are none."""
        found = self._stored(changes(self.read(), new).select(F.lit(day).alias("refresh_date"), "*"), self.log, day)
        dates = _dates(found)
        if not dates:
            return None
        rows = new.where(_date().isin(dates)).withColumn("refresh_date", F.lit(day))
        rows.coalesce(1).write.mode("append").partitionBy("refresh_date").parquet(self.mart)
        return found

    def _stored(self, rows: DataFrame, folder: str, day: dt.date) -> DataFrame:
        path = os.path.join(folder, f"{day}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


class SilverHistory:
    """Silver as of any day, stored under the folder ``path``: each landed row counts until its key lands again."""

    def __init__(self, submissions: DataFrame, profiles: DataFrame, path: str):
        subs = L.accepted_submissions(_landings(submissions, "submission_id")).where("artwork_id IS NOT NULL")
        profs = L.accepted_profiles(_landings(profiles, "artist_id"))
        subs = subs.select("submission_id", "artwork_id", "artist_id", "category", "moderation_score", "submitted_at_ts", DATE_COLUMN, "until")
        self.tables = []
        for name, rows in (("submissions", subs), ("profiles", profs.select("artist_id", "age_group", DATE_COLUMN, "until"))):
            rows.write.parquet(os.path.join(path, name))
            self.tables.append(rows.sparkSession.read.schema(rows.schema).parquet(os.path.join(path, name)))

    def attributes(self, day: dt.date) -> DataFrame:
        """What was known of every artwork at the end of ``day``."""
        current = (F.col(DATE_COLUMN) <= F.lit(day)) & (F.col("until").isNull() | (F.col("until") > F.lit(day)))
        return artwork_attributes(*(rows.where(current) for rows in self.tables)).select("artwork_id", *_ATTRIBUTES)


def _landings(raw: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` and landing date, with the date ``until`` which it is the newest."""
    rows = L.newest_landing_per_date(raw.where(F.col(DATE_COLUMN).isNotNull()), key)
    return rows.withColumn("until", F.lead(DATE_COLUMN).over(Window.partitionBy(key).orderBy(DATE_COLUMN)))


def _attributes(submissions: DataFrame, profiles: DataFrame, until: dt.date) -> DataFrame:
    """What is known of every artwork from rows landed up to ``until``."""
    subs, profs = (raw.where(F.col(DATE_COLUMN) <= F.lit(until)) for raw in (submissions, profiles))
    return artwork_attributes(L.silver_submissions(subs), L.silver_profiles(profs)).select("artwork_id", *_ATTRIBUTES)


def engagement_mart_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh an empty mart for every day on which something landed or was received; every change of every day."""
    use_utc(spark)
    messages, subs, profs = (tables.read_table(spark, root, n) for n in (tables.MESSAGES, tables.SUBMISSIONS, tables.PROFILES))
    received = F.to_date("broker_time")
    days = subs.select(DATE_COLUMN).union(profs.select(DATE_COLUMN)).union(messages.select(received)).distinct().collect()
    run = fresh_dir(spark, "stored-mart")
    mart, found = StoredMart(spark, run), None
    first = messages.agg(F.min(received)).first()[0]
    days = sorted(r[0] for r in days if first is not None and r[0] >= first)  # without a message the mart is empty
    with ThreadPoolExecutor(BUILDS) as pool:
        history = pool.submit(SilverHistory, subs, profs, os.path.join(run, "silver"))
        mart.receive(messages, received)
        silver = history.result()
        built = [pool.submit(lambda day: mart.build(day, silver.attributes(day)), day) for day in days]
        for day, new in zip(days, built):
            changed = mart.replace(day, new.result())
            found = found.unionByName(changed) if found is not None and changed is not None else found or changed
    if found is None:
        return changes(mart.read(), mart.read()).select(F.lit(None).cast("date").alias("refresh_date"), "*")
    return found
