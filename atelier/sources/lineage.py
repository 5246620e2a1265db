"""The lineage log: one record per job run, appended, never replaced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.schemas import LINEAGE


def lineage_records(
    runs: DataFrame,
    job_name: str,
    inputs: Column,
    outputs: Column,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """One lineage record per row of ``runs``: a fresh id, the UTC time, the job and its datasets."""
    tags = F.create_map(*[x for k, v in (extra or {}).items() for x in (F.lit(k), F.lit(v))]) if extra else None
    return runs.select(
        F.expr("uuid()").alias("event_id"),
        F.current_timestamp().alias("event_time"),
        F.lit(job_name).alias("job_name"),
        inputs.alias("inputs"),
        outputs.alias("outputs"),
        (tags if tags is not None else F.create_map().cast("map<string,string>")).alias("extra"),
    )


def ensure_log(spark: SparkSession, log_path: str) -> None:
    """Create the lineage log with its schema, so it can be read before any run records into it."""
    spark.createDataFrame([], LINEAGE).write.mode("append").parquet(log_path)


def append_lineage(records: DataFrame, log_path: str) -> None:
    records.select(*[F.col(f.name).cast(f.dataType) for f in LINEAGE.fields]).write.mode("append").parquet(log_path)


def record_lineage(
    spark: SparkSession,
    log_path: str,
    job_name: str,
    inputs: Sequence[str],
    outputs: Sequence[str],
    extra: Mapping[str, str] | None = None,
) -> None:
    """Append a single record for one run."""
    one = spark.range(1)
    rec = lineage_records(
        one,
        job_name,
        F.array(*[F.lit(i) for i in inputs]).cast("array<string>"),
        F.array(*[F.lit(o) for o in outputs]).cast("array<string>"),
        extra,
    )
    append_lineage(rec, log_path)


def read_lineage(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LINEAGE).parquet(log_path)
