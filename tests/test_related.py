import pytest

from atelier.plans import related
from tests.oracle import assert_same

SCHEMA = "event_type string, session_id string, artwork_id string"


def test_matches_equivalent_sql(spark, data_root):
    for sf in ["sf0.001", "odd"]:
        assert assert_same(related.related_artworks_job(spark, f"{data_root}/{sf}"), f"{data_root}/{sf}", related.RELATED_ARTWORKS_SQL)


def test_ranks(spark):
    visits = {"s1": "abca", "s2": "ab", "s3": "c", "s4": "d", None: "ad"}
    rows = [("artwork_viewed", s, w) for s, works in visits.items() for w in works] + [("artwork_liked", "s4", "a"), ("artwork_viewed", "s4", None)]
    got = related.related_artworks(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    # c was seen in two sessions, as often as a and b, so ids decide between these
    assert sorted(map(tuple, got)) == [("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 2), ("b", 2, "c", 1), ("c", 1, "a", 1), ("c", 2, "b", 1)]


@pytest.mark.parametrize("k", [1, 3])
def test_keeps_the_first(spark, k):
    # the first artwork is seen in every session, so the rarer ones come first
    rows = [("artwork_viewed", f"s{i}", w) for i in range(5) for w in ("a", f"w{i}", "x")]
    got = [r for r in related.related_artworks(spark.createDataFrame(rows, SCHEMA), k).collect() if r.artwork_id == "w3"]
    assert [r.related_artwork_id for r in got] == ["a", "x"][:k]
