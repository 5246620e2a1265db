"""Named Parquet tables under one root folder.

A gallery deployment keeps each dataset as ``<root>/<name>.parquet`` (a file or a
folder of part files). Reads go through Spark's Parquet source, so filters and
column selections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SUBMISSIONS = "artwork_submissions"
PROFILES = "artist_profiles"
MESSAGES = "event_messages"
FEATURE_REQUESTS = "feature_requests"
LINEAGE_LOG = "lineage_log"
SERVED_WINDOWS = "served_windows"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the dataset ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))
