"""Lakehouse tables that are replaced whole on every build.

Each build writes a new version folder ``<warehouse>/<table>/<version>`` and then
points the catalog's view of that name at it, data and schema together. Readers of the table name see the old version
until the pointer moves, a rerun never deletes files, and earlier versions stay
readable until an operator expires them, as snapshot tables do.
With a catalog that supports atomic replacement (Iceberg, Delta) the same call
can be swapped for ``df.writeTo(name).createOrReplace()``.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the name ``name`` read the Parquet folder ``path`` from now on, with that folder's columns."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM parquet.`{path}`")


def replace_table(
    df: DataFrame,
    warehouse: str,
    name: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> str:
    """Write ``df`` as the new version of table ``name``; returns the version folder."""
    version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(warehouse, name, version)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if partition_by and df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        # No row, no folder: one empty file tells the columns.
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)
    point_table(df.sparkSession, name, path)
    return path


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> DataFrame:
    """Create an empty typed table at ``path`` unless ``name`` already exists."""
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], schema).write.format("parquet").save(path)
        point_table(spark, name, path)
    return spark.table(name)


def table_rows(spark: SparkSession, name: str) -> DataFrame:
    """One row ``(table_name, row_count)`` for the current version of a table."""
    from pyspark.sql import functions as F

    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )
