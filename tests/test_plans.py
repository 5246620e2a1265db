"""Physical plans: filters reach the scan and no row is evaluated in Python."""

import pytest

from atelier.plans import derived, engagement, features, lakehouse, lineage, occupancy, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    lakehouse.silver_submissions_job,
    lakehouse.daily_submissions_job,
    lakehouse.artist_features_job,
    occupancy.occupancy_batch_job,
    occupancy.occupancy_visitors_approx_job,
    occupancy.visitor_series_job,
    engagement.event_attribution_job,
    engagement.exhibition_overview_job,
    quality.contract_check_job,
    quality.quality_fail_fast_job,
    derived.assigned_keys_job,
    lineage.lineage_edges_job,
    features.features_as_of_job,
    features.feature_lookup_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf, job):
    plan = _plan(job(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_run_date_filter_reaches_the_scan(spark, sf):
    plan = _plan(lakehouse.bronze_scan_job(spark, sf, "2026-05-20"))
    assert "PushedFilters: [IsNotNull(ingestion_date), EqualTo(ingestion_date,2026-05-20)]" in plan


def test_partitioned_raw_is_pruned(spark, sf, tmp_path):
    from atelier.sources.raw import land_raw, scan_raw

    land_raw(spark.read.parquet(f"{sf}/artwork_submissions.parquet"), str(tmp_path / "raw"))
    df = scan_raw(spark, str(tmp_path / "raw"), "2026-05-20")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert df.count() == spark.read.parquet(f"{sf}/artwork_submissions.parquet").where(
        "ingestion_date = DATE'2026-05-20'"
    ).count()


def test_narrow_projection_reads_few_columns(spark, sf):
    from pyspark.sql import functions as F

    events = occupancy.events_from(spark, sf).select("event_time")
    plan = _plan(events.agg(F.max("event_time")))
    assert "ReadSchema: struct<payload:string>" in plan
