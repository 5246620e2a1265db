"""Rule outcomes against a brute-force evaluation in plain Python on random columns."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from atelier.operators.quality import BETWEEN, IN_SET, NOT_NULL, ROW_COUNT, UNIQUE, Rule, validate

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 5.0, 17.0, 100.0, 100.5])),
    max_size=12,
)


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute(rule: Rule, column: list) -> bool:
    kw = rule.kwargs
    if rule.kind == ROW_COUNT:
        return kw["min_value"] <= len(column) <= kw["max_value"]
    if rule.kind == NOT_NULL:
        return not any(_missing(v) for v in column)
    if rule.kind == UNIQUE:
        seen = ["<missing>" if _missing(v) else v for v in column]
        return len(seen) == len(set(seen))
    if rule.kind == BETWEEN:
        return all(not _missing(v) and kw["min_value"] <= v <= kw["max_value"] for v in column)
    if rule.kind == IN_SET:
        return all(not _missing(v) and v in kw["value_set"] for v in column)
    raise AssertionError(rule.kind)


SUITE = [
    Rule.of(ROW_COUNT, min_value=1, max_value=8),
    Rule.of(NOT_NULL, column="x"),
    Rule.of(UNIQUE, column="x"),
    Rule.of(BETWEEN, column="x", min_value=0, max_value=100),
    Rule.of(IN_SET, column="x", value_set=[0.0, 5.0, 17.0]),
]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(column=values)
def test_suite_matches_brute_force(spark, column):
    df = spark.createDataFrame([(v,) for v in column], "x double")
    row = validate(df, SUITE).first()
    want = [r.label for r in SUITE if not brute(r, column)]
    assert list(row.failed_expectations) == want
    assert row.success is (not want)
