"""Headered CSV exports and JSON-lines records, always read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keep text exactly: no trimming, NULL written as an empty field, empty text as "".
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
}


# On read, an unquoted empty field is NULL and a quoted "" is empty text. Spark maps
# unquoted empty fields to the reader's null token, so the token must be one that
# real text never equals.
_READ_NULL_TOKEN = "\u0000"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files (no index column) that :func:`read_csv` reads back unchanged."""
    df.write.options(**_CSV_TEXT_OPTIONS).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read headered CSV with a fixed schema; timestamps given as text stay text.

    ``multi_line`` keeps quoted values with line breaks intact; it splits work by
    file rather than by byte range, which suits exports written as many part files.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_TEXT_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", _READ_NULL_TOKEN)
        .option("emptyValue", "")
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def export_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON-lines records, NULL fields included."""
    df.write.option("ignoreNullFields", "false").json(path)


def scan_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON-lines records with a fixed schema, never inferred.

    A field whose JSON type does not fit the schema reads as NULL instead of
    failing the job; NaN scores written as ``NaN`` read back as NaN.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )
