import datetime as dt
import os

from atelier.plans import erasure
from atelier.sources import tables
from atelier.streaming.archive import archive_rows

ARTIST = "artist_0000002"


def test_split_rows(spark):
    rows = spark.createDataFrame(
        [("a", "w1", 1), (None, "w1", 2), (None, "w2", 3), (None, None, 4), ("b", "w1", 5), ("A", None, 6)], "artist_id string, artwork_id string, n int"
    )
    theirs, others = erasure.split_rows(rows, "a", erasure.artworks_of(rows, "a"))
    assert sorted(r.n for r in theirs.collect()) == [1, 2]
    assert sorted(r.n for r in others.collect()) == [3, 4, 5, 6]


def test_nothing_of_the_artist_is_left(spark, sf):
    submissions, profiles, messages = (tables.read_table(spark, sf, n) for n in (tables.SUBMISSIONS, tables.PROFILES, tables.MESSAGES))
    # A landing date that holds nothing but this artist's row.
    alone = submissions.where(submissions.artist_id == ARTIST).limit(1).collect()[0].asDict() | {"ingestion_date": dt.date(2026, 3, 1)}
    submissions = submissions.unionByName(spark.createDataFrame([alone], submissions.schema))
    platform = erasure.Platform(spark, submissions, profiles, archive_rows(messages))
    before = platform.counts()
    assert before[erasure.SUBMISSIONS] == submissions.count()
    kept = {}
    artworks = {r[0] for r in erasure.artworks_of(submissions, ARTIST).collect()}
    for name in (erasure.SUBMISSIONS, erasure.PROFILES, erasure.EVENTS):
        rows = platform.read(name).collect()
        theirs = lambda r: r.artist_id == ARTIST or (r.artist_id is None and name != erasure.PROFILES and r.artwork_id in artworks - {None})
        kept[name] = sorted((repr(r) for r in rows if not theirs(r)))
        assert 0 < len(kept[name]) < len(rows)
    platform.erase(ARTIST)
    after = platform.counts()
    assert len(after) == 10 and all(after[n] <= before[n] for n in before)
    assert after["gold_artist_features"] == before["gold_artist_features"] - 1
    for name, rows in kept.items():
        assert sorted(repr(r) for r in platform.read(name).collect()) == rows
    files = [os.path.join(folder, f) for folder, _, names in os.walk(platform.path) for f in names if f.endswith(".parquet")]
    for file in files:
        rows = spark.read.parquet(file)
        assert "artist_id" not in rows.columns or rows.where(rows.artist_id == ARTIST).isEmpty()
    platform.erase(ARTIST)
    platform.erase("nobody")
    assert platform.counts() == after
