"""Point-in-time (as-of) join without a pairwise blow-up.

For each entity row, pick the newest history row of the same key whose time is
not after the entity's time and at most ``ttl`` older.

History is first reduced to one row per key and time, and each row is given
the interval until the key's next history time, so the intervals of a key do
not overlap. The join is then an equi-join on the key with an interval
condition: every entity row matches at most one history row, so the output
never exceeds the input. A key that holds a large share of the entity rows is
handled by adaptive execution, which splits that side of a skewed join while
the few history rows of the key are copied to each split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.dedup import latest_per_key


def history_intervals(
    history: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    history_order: Sequence[str] = (),
) -> DataFrame:
    """One row per key and time (the last under ``history_order`` wins), valid until the key's next time."""
    rows = history.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, time, *history_order, *values
    )
    newest = latest_per_key(
        rows,
        [key, time],
        [F.col(c).desc_nulls_last() for c in history_order] + [F.col(c).desc_nulls_last() for c in values],
    )
    per_key = Window.partitionBy(key).orderBy(time)
    return newest.withColumn("_until", F.lead(time).over(per_key)).drop(*history_order)


def asof_join(
    entities: DataFrame,
    history: DataFrame,
    key: str,
    entity_time: str,
    history_time: str,
    values: Sequence[str],
    ttl: Column | None = None,
    history_order: Sequence[str] = (),
) -> DataFrame:
    """Entities with the chosen history row's ``history_time`` and ``values`` (NULL without a match).

    Among history rows with equal time, the last under ``history_order`` wins.
    A history row exactly ``ttl`` older than the entity time matches.
    """
    hist = history_intervals(history, key, history_time, values, history_order)
    h = hist.select(
        F.col(key).alias("_hk"),
        F.col(history_time).alias("_ht"),
        "_until",
        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(values)],
    )
    t = F.col(entity_time)
    cond = (
        (F.col(key) == F.col("_hk"))
        & (F.col("_ht") <= t)
        & (F.col("_until").isNull() | (t < F.col("_until")))
    )
    if ttl is not None:
        cond = cond & (F.col("_ht") >= t - ttl)
    joined = entities.join(h, cond, "left")
    return joined.select(
        *[entities[c] for c in entities.columns],
        F.col("_ht").alias(history_time),
        *[F.col(f"_v{i}").alias(c) for i, c in enumerate(values)],
    )
