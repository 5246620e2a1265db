"""Latest row per key and inclusive range filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    NULL keys form one group, like any other value. Spark plans
    ``row_number() == 1`` as a window group limit: each map task keeps only its
    own best row per key before the shuffle, so a key holding a large share of
    the rows is reduced before it reaches one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per ``keys`` under ``order``, with their ``rank`` from 1; reduced before the shuffle too."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def tie_break(df: DataFrame, exclude: Sequence[str], digest: Sequence[str] = ()) -> list[Column]:
    """A total order over the remaining columns, so that ties resolve the same way every run.

    Columns named in ``digest`` (long free text) are compared by their MD5 digest,
    so a job that does not output them shuffles 32 characters instead of the text.
    """
    return [
        (F.md5(F.col(c)) if c in digest else F.col(c)).desc_nulls_last()
        for c in df.columns
        if c not in exclude
    ]


def in_range(col: Column, lo, hi) -> Column:
    """Inclusive bounds; NULL and NaN fail (Spark would let NaN pass a lower bound)."""
    cond = col.between(lo, hi)
    return F.coalesce(cond & ~F.isnan(col), F.lit(False))
