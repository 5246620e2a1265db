"""Time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the submission API sends it: date, 'T', time with an
# optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Window bounds travel as text in this form, in UTC with no zone mark.
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_iso_instant(text: Column) -> Column:
    """The UTC instant of an ISO-8601 date-time with offset; NULL for any other text."""
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN),
        # Timestamps hold microseconds; longer fractions are cut to them.
        F.try_to_timestamp(F.regexp_replace(text, r"(\.\d{6})\d+", "$1"), F.lit(ISO_INSTANT_FORMAT)),
    )


def window_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC in every job)."""
    return F.date_format(ts, WINDOW_TEXT_FORMAT)


def parse_window_text(text: Column) -> Column:
    """Inverse of :func:`window_text`; NULL for text in any other form."""
    return F.try_to_timestamp(text, F.lit(WINDOW_TEXT_FORMAT))


def utc_literal(value: str) -> Column:
    """A timestamp literal from ISO text such as '2026-06-01T00:00:00Z'."""
    return F.to_timestamp(F.lit(value))


def end_of_day(day: Column) -> Column:
    """The instant a calendar day ends: the next midnight."""
    return F.to_timestamp(F.date_add(day, 1))
