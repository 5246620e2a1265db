import datetime as dt

from atelier.plans import history
from tests.oracle import assert_same

SCHEMA = "artist_id string, display_name string, age long, age_group string, region string, mentor_type string, ingestion_date date"


def day(n):
    return dt.date(2026, 4, n)


def test_matches_equivalent_sql(spark, data_root):
    for sf in ["sf0.001", "odd"]:
        assert_same(history.profile_history_job(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", history.PROFILE_HISTORY_SQL)


def test_periods(spark):
    rows = [
        ("a", "x", 9, "6-9", "north", None, day(1)),
        ("a", "renamed", 9, "6-9", "north", None, day(5)),
        ("a", "x", 10, "6-9", "north", None, day(13)),  # the export of the 9th lacks the artist
        ("a", "x", 10, "6-9", None, "parent", day(13)),  # the row with a region counts
        ("a", "x", 9, "6-9", "north", None, day(17)),  # values return: a new period
        ("b", "x", 170, None, None, None, day(5)),
    ]
    exports = spark.createDataFrame(rows, SCHEMA)
    expected = [
        ("a", 9, "6-9", "north", None, day(1), day(13)),
        ("a", 10, "6-9", "north", None, day(13), day(17)),
        ("a", 9, "6-9", "north", None, day(17), None),
        ("b", 170, None, None, None, day(5), None),
    ]
    for repeated in (exports, exports.union(exports)):
        got = history.profile_history(repeated).orderBy("artist_id", "valid_from").collect()
        assert [tuple(r) for r in got] == expected
