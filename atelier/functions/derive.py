"""Columns derived from submission and profile values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISH_THRESHOLD = 65

# The RFC 4122 URL namespace, used for name-based (version 5) submission keys.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def age_band(age: Column) -> Column:
    """'6-9' up to 9, '10-13' up to 13, else '14-17'; NULL stays NULL, out-of-range ages still get a band."""
    return F.when(age.isNull(), F.lit(None)).when(age <= 9, "6-9").when(age <= 13, "10-13").otherwise("14-17")


def published(score: Column, threshold: float = PUBLISH_THRESHOLD) -> Column:
    """Score rounded to two decimals, then compared with the threshold; NaN is not published."""
    return F.when(F.isnan(score), F.lit(False)).otherwise(F.round(score, 2) >= F.lit(threshold))


def uuid5(name: Column, namespace_hex: str = URL_NAMESPACE_HEX) -> Column:
    """Name-based UUID (version 5): SHA-1 of namespace bytes and UTF-8 name, version and variant bits set.

    Equal to Python's ``uuid.uuid5`` and computed JVM-side; NULL when ``name`` is NULL.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    variant_nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        F.lower(F.hex(variant_nibble)),
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def submission_key(ingestion_date: Column, artwork_id: Column, artist_id: Column) -> Column:
    """Repeatable key from '<yyyy-MM-dd>-<artwork_id>-<artist_id>'."""
    return uuid5(F.concat(F.date_format(ingestion_date, "yyyy-MM-dd"), F.lit("-"), artwork_id, F.lit("-"), artist_id))
