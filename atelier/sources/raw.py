"""The Raw zone: dated Parquet partitions of landed records."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_COLUMN = "ingestion_date"
_DAY = re.compile(r"\d{4}-\d{2}-\d{2}([T ].*)?")
#: Digits and hyphens with at least one wildcard, set or choice.
_GLOB = re.compile(r"(?=.*[*?\[{])([\d*?-]|\[[!^]?[\d-]+\]|\{[\d*?,-]+\})+")


def _glob_pattern(glob: str) -> str:
    """A path glob over dates as a regular expression."""
    out = glob.replace("[!", "[^").replace("?", ".").replace("*", ".*").replace("{", "(").replace("}", ")")
    return f"^{out.replace(',', '|')}$"


def run_date_filter(run_date: str, column: str = DATE_COLUMN) -> Column | None:
    """Predicate for a run-date selector: '*' (all), one date, or a glob such as '2026-05-{18,19}' or '2026-05-1[89]'.

    A date may carry a time, which is ignored. Any other text is an error, so that
    a mistyped run date never reads as a day without records.

    An exact date compares the date column directly, so Spark prunes the
    ``ingestion_date=`` folders of a partitioned Raw root, or pushes the filter
    into the Parquet scan of an unpartitioned one.
    """
    if run_date in (None, "", "*"):
        return None
    if _DAY.fullmatch(run_date):
        return F.col(column) == F.lit(dt.date.fromisoformat(run_date[:10]))
    if not _GLOB.fullmatch(run_date):
        raise ValueError(f"{run_date!r} is neither a date nor a pattern of dates")
    return F.date_format(F.col(column), "yyyy-MM-dd").rlike(_glob_pattern(run_date))


def scan_raw(spark: SparkSession, path: str, run_date: str = "*", schema: T.StructType | None = None) -> DataFrame:
    """Read Raw records under ``path`` for a run-date selector, keeping ``ingestion_date``.

    ``path`` may be a folder partitioned by ``ingestion_date=<day>`` or a Parquet
    dataset that carries the column; reading the root (not a glob of folders)
    keeps the landing date as a column.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    cond = run_date_filter(run_date)
    return df if cond is None else df.where(cond)


def land_raw(df: DataFrame, root: str) -> None:
    """Append records under their ``ingestion_date`` folder, each day in few files; a rerun adds new ones."""
    df.hint("rebalance", DATE_COLUMN).write.mode("append").partitionBy(DATE_COLUMN).parquet(root)


def normalize_run_date(run_date: str | None) -> Column:
    """The first ten characters of a run date as a date, or today's UTC date when missing."""
    if run_date is None or run_date == "":
        return F.current_date()
    return F.lit(run_date[:10]).cast(T.DateType())
