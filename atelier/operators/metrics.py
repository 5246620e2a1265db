"""Metric models: named measures and dimensions over one table, queried by name.

A request names measures, dimensions, equality filters and an order; the
answer is one grouped DataFrame that Catalyst plans like any other query, so
filters on dimensions reach the scan and only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_GRAINS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class MetricModel:
    """Measures are aggregate expressions; dimensions are row expressions; ``time`` dimensions take a grain."""

    name: str
    measures: dict[str, Callable[[], Column]]
    dimensions: dict[str, Callable[[], Column]]
    time_dimensions: frozenset[str] = field(default_factory=frozenset)


@dataclass(frozen=True)
class Filter:
    """``member`` equals one of ``values`` (the only filter operator the models use)."""

    member: str
    values: tuple


def _dimension(model: MetricModel, spec: str) -> tuple[str, Column]:
    name, _, grain = spec.partition(".")
    if name not in model.dimensions:
        raise KeyError(f"unknown dimension {name!r} of model {model.name!r}")
    col = model.dimensions[name]()
    if grain:
        if name not in model.time_dimensions or grain not in TIME_GRAINS:
            raise ValueError(f"no grain {grain!r} for dimension {name!r}")
        col = F.date_trunc(grain, col)
        if grain != "second" and grain in ("day", "week", "month", "quarter", "year"):
            col = F.to_date(col)
    return name, col


def metric_query(
    model: MetricModel,
    table: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str] = (),
    filters: Sequence[Filter] = (),
    order: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Aggregate ``measures`` by ``dimensions`` (``"event_date.month"`` picks a time grain).

    A dimension asked for at several grains gives a column for each, such as event_date_month.

    Filters apply to rows before aggregation. ``order`` lists ``(member, "asc"|"desc")``.
    """
    for m in measures:
        if m not in model.measures:
            raise KeyError(f"unknown measure {m!r} of model {model.name!r}")
    df = table
    for f in filters:
        _, col = _dimension(model, f.member)
        df = df.where(col.isin(list(f.values)))
    dims = [_dimension(model, d) for d in dimensions]
    repeated = {name for name, _ in dims if [n for n, _ in dims].count(name) > 1}
    dims = [(spec.replace(".", "_") if name in repeated else name, col) for spec, (name, col) in zip(dimensions, dims)]
    aggs = [model.measures[m]().alias(m) for m in measures]
    if dims:
        out = df.groupBy(*[c.alias(n) for n, c in dims]).agg(*aggs)
    else:
        out = df.agg(*aggs)
    if order:
        named = set(measures) | {name for name, _ in dims}
        for member, direction in order:
            if member not in named or direction not in ("asc", "desc"):
                raise ValueError(f"cannot order by {member!r} {direction!r}: not a requested member")
        out = out.orderBy(*[F.col(m).desc() if d == "desc" else F.col(m).asc() for m, d in order])
    return out


def for_display(df: DataFrame, measures: Sequence[str], one_decimal: Sequence[str] = ()) -> DataFrame:
    """Screen values: a missing measure shows as 0 and grades as one decimal."""
    out = df
    for m in measures:
        value = F.coalesce(F.col(m), F.lit(0))
        out = out.withColumn(m, F.round(value, 1) if m in one_decimal else value)
    return out
