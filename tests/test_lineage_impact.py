import datetime as dt

from atelier.plans import lineage
from tests.oracle import assert_same

SCHEMA = "event_time timestamp, inputs array<string>, outputs array<string>"


def day(n):
    return dt.datetime(2026, 5, n)


def impact(spark, *records):
    return {(r[0], r[1]): r[2].day for r in lineage.lineage_impact(spark.createDataFrame(list(records), SCHEMA)).collect()}


def test_matches_equivalent_sql(spark, data_root):
    for sf in ["sf0.001", "odd"]:
        assert assert_same(lineage.lineage_impact_job(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", lineage.LINEAGE_IMPACT_SQL)


def test_follows_time(spark):
    got = impact(
        spark,
        (day(1), ["b"], ["c"]),  # before a's data came to b
        (day(2), ["a", None], ["b", None]),
        (day(2), ["b"], ["d"]),  # at the same time
        (day(3), ["b"], ["c", "a"]),
        (day(4), ["c"], ["d"]),
        (day(5), [], ["x"]),
    )
    assert {k: v for k, v in got.items() if k[0] == "a"} == {("a", "b"): 2, ("a", "c"): 3, ("a", "a"): 3, ("a", "d"): 4}
    assert got["b", "c"] == 1 and got["b", "d"] == 2 and not any("x" in k for k in got)


def test_reads_folders(spark):
    got = impact(spark, (day(1), ["s3://raw/x"], ["lake/silver/t"]), (day(2), ["lake/silver"], ["gold"]), (day(3), ["lake/sil", "s3://raw/x/y"], ["z"]))
    assert {k: v for k, v in got.items() if k[0] == "s3://raw/x"} == {("s3://raw/x", "lake/silver/t"): 1, ("s3://raw/x", "gold"): 2}
    assert got["s3://raw/x/y", "gold"] == 2 and got["s3://raw/x/y", "z"] == 3


def test_no_records(spark):
    assert lineage.lineage_impact(spark.createDataFrame([], SCHEMA)).isEmpty()
