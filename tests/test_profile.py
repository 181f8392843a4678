"""Profile operators on small hand-built tables."""

from __future__ import annotations

import math

from eventlearn.operators.profile import numeric_summary, top_values, value_counts


def test_numeric_summary_handles_empty_and_single_values(spark):
    a = spark.createDataFrame([(1.0, None), (3.0, None), (None, 5)], "x double, y int")
    b = spark.createDataFrame([(2.0, 7)], "x double, y int")
    rows = {(r.source, r.column_name): r for r in numeric_summary({"a": a, "b": b}, ["x", "y"]).collect()}
    assert rows[("a", "x")].n == 2 and rows[("a", "x")].mean == 2.0
    assert math.isclose(rows[("a", "x")].stddev, math.sqrt(2.0))
    assert rows[("a", "y")].n == 1 and rows[("a", "y")].stddev is None and rows[("a", "y")].min == 5.0
    assert rows[("b", "x")].stddev is None and rows[("b", "y")].max == 7.0


def test_top_values_break_ties_by_value_at_the_cut(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None, "d", "d"]], "v string")
    got = [(r.rank, r.v, r.occurrences) for r in top_values(df, "v", 3).collect()]
    assert got == [(1, "c", 2), (2, "d", 2), (3, "a", 1)]
    counts = {r.v: r.rows for r in value_counts(df, "v").collect()}
    assert counts[None] == 3 and counts["c"] == 2
