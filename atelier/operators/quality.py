"""Rule suites for landed data.

A suite is an ordered list of rules of five kinds. A whole suite is evaluated
in one aggregation pass (optionally per batch, e.g. per landing date), and
only the few per-rule outcomes ever reach the driver.

NULL handling is deliberate: a missing value (NULL, or NaN in a floating
column) fails not-null, range and set rules, and in a uniqueness rule two
missing values are a repeat while one is not.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_COUNT = "expect_table_row_count_to_be_between"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
RULE_TYPES = (ROW_COUNT, NOT_NULL, UNIQUE, BETWEEN, IN_SET)


@dataclass(frozen=True)
class Rule:
    """One expectation: its type and keyword arguments, in the order they are written."""

    kind: str
    args: tuple[tuple[str, object], ...]

    @classmethod
    def of(cls, kind: str, **kwargs) -> Rule:
        return cls(kind, tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in kwargs.items()))

    @property
    def kwargs(self) -> dict:
        return {k: list(v) if isinstance(v, tuple) else v for k, v in self.args}

    @property
    def label(self) -> str:
        """The rule as it is reported: type plus its arguments, e.g. ``..._be_unique({'column': 'x'})``."""
        return f"{self.kind}({self.kwargs!r})"


# The arguments each rule type reads, in the order labels list them; others are ignored.
RULE_ARGUMENTS = {
    ROW_COUNT: ("min_value", "max_value"),
    NOT_NULL: ("column",),
    UNIQUE: ("column",),
    BETWEEN: ("column", "min_value", "max_value"),
    IN_SET: ("column", "value_set"),
}


def suite_from_json(document: str) -> list[Rule]:
    """Rules from a suite document: ``{"expectations": [{"expectation_type": ..., "kwargs": {...}}]}``.

    Order is kept. An unknown rule type raises ``ValueError``; arguments a rule
    type does not read are ignored.
    """
    rules = []
    for item in json.loads(document).get("expectations", []):
        kind = item["expectation_type"]
        if kind not in RULE_ARGUMENTS:
            raise ValueError(f"unknown rule type {kind!r}")
        kwargs = item.get("kwargs", {})
        rules.append(Rule.of(kind, **{k: kwargs[k] for k in kwargs if k in RULE_ARGUMENTS[kind]}))
    return rules


def _is_float(schema: T.StructType, column: str) -> bool:
    return isinstance(schema[column].dataType, (T.FloatType, T.DoubleType))


def _missing(schema: T.StructType, column: str) -> Column:
    c = F.col(column)
    return c.isNull() | F.isnan(c) if _is_float(schema, column) else c.isNull()


def failures(rule: Rule, schema: T.StructType) -> Column:
    """An aggregate expression counting what violates ``rule`` (rows, or the row count itself)."""
    kw = rule.kwargs
    if rule.kind == ROW_COUNT:
        n = F.count(F.lit(1))
        bad = F.lit(False)
        if kw.get("min_value") is not None:
            bad = bad | (n < F.lit(kw["min_value"]))
        if kw.get("max_value") is not None:
            bad = bad | (n > F.lit(kw["max_value"]))
        return F.when(bad, F.lit(1)).otherwise(F.lit(0)).cast("long")
    column = kw["column"]
    c = F.col(column)
    if rule.kind == NOT_NULL:
        return F.count_if(_missing(schema, column))
    if rule.kind == UNIQUE:
        # NaN and NULL are one missing value; wrapping in a struct lets missing values count as a value.
        value = F.when(F.isnan(c), F.lit(None)).otherwise(c) if _is_float(schema, column) else c
        return F.count(F.lit(1)) - F.count_distinct(F.struct(value.alias("v")))
    if rule.kind == BETWEEN:
        lo, hi = kw.get("min_value"), kw.get("max_value")
        if lo is None and hi is None:
            return F.lit(0).cast("long")
        bad = _missing(schema, column)
        if lo is not None:
            bad = bad | (c < F.lit(lo))
        if hi is not None:
            bad = bad | (c > F.lit(hi))
        return F.count_if(bad)
    if rule.kind == IN_SET:
        values = list(kw["value_set"])
        listed = [v for v in values if v is not None]
        null_ok = len(listed) != len(values)
        member = c.isin(listed) if listed else F.lit(False)
        return F.count_if(~F.coalesce(member, F.lit(null_ok)))
    raise ValueError(f"unknown rule type {rule.kind!r}")


def suite_outcomes(df: DataFrame, suite: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """One aggregation over ``df`` (per ``by`` group): a boolean column ``_ok<i>`` per rule."""
    aggs = [(failures(rule, df.schema) == 0).alias(f"_ok{i}") for i, rule in enumerate(suite)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rule_rows(outcomes: DataFrame, suite: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """One row per rule: ``rule_index`` (from 1), ``label`` and ``success``."""
    entries = [
        F.struct(
            F.lit(i + 1).alias("rule_index"),
            F.lit(rule.label).alias("label"),
            F.col(f"_ok{i}").alias("success"),
        )
        for i, rule in enumerate(suite)
    ]
    return outcomes.select(*by, F.inline(F.array(*entries)))


def summary(outcomes: DataFrame, suite: Sequence[Rule], by: Sequence[str] = (), fail_fast: bool = False) -> DataFrame:
    """``success`` and the labels of failed rules in suite order (only the first with ``fail_fast``)."""
    labels = F.array(*[F.when(~F.col(f"_ok{i}"), F.lit(rule.label)) for i, rule in enumerate(suite)])
    failed = F.filter(labels, lambda x: x.isNotNull())
    if fail_fast:
        failed = F.slice(failed, 1, 1)
    return outcomes.select(*by, (F.size(failed) == 0).alias("success"), failed.alias("failed_expectations"))


def validate(df: DataFrame, suite: Sequence[Rule], fail_fast: bool = False) -> DataFrame:
    """Evaluate ``suite`` over all of ``df``: one row with ``success`` and ``failed_expectations``."""
    return summary(suite_outcomes(df, suite), suite, fail_fast=fail_fast)


class ValidationError(ValueError):
    """A batch failed its rule suite; nothing was written for it."""


def gate(df: DataFrame, suite: Sequence[Rule], dataset: str) -> None:
    """Raise :class:`ValidationError` naming the dataset and failed rules, before any write."""
    row = validate(df, suite).first()
    if not row.success:
        raise ValidationError(f"{dataset} failed validation: {list(row.failed_expectations)}")
