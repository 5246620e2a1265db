from threading import Barrier

from atelier.session import ROCKSDB_STATE_STORE, cluster_settings, fresh_dir, run_together, shared_root, use_utc


def test_fresh_dirs_live_under_the_shared_folder(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_utc_and_cluster_settings(spark):
    assert use_utc(spark).conf.get("spark.sql.session.timeZone") == "UTC"
    conf = cluster_settings(shuffle_partitions=123)
    assert conf["spark.sql.shuffle.partitions"] == "123"
    assert conf["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_STATE_STORE
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_independent_steps_run_at_the_same_time(spark):
    both = Barrier(2, timeout=30)
    run_together(spark, both.wait, both.wait)  # each step waits for the other
    assert not both.broken
