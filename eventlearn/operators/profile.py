"""Table profiles: numeric summaries, value counts and most frequent values.

Each is one aggregation with partial (map-side) combining, so a column
dominated by one value costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numeric_summary(tables: Mapping[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """``source, column_name, n, mean, stddev, min, max`` per table and column.

    Statistics are over non-null values as doubles; ``stddev`` is the sample
    standard deviation (null below two values), and mean, min and max are
    null without values. All tables and columns are summarised in one
    aggregation.
    """
    parts = []
    for source, df in tables.items():
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
        )
        parts.append(df.select(F.lit(source).alias("source"), F.inline(cells)))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    return values.groupBy("source", "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def value_counts(df: DataFrame, col: str | Column, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``col`` (compared exactly; null is one value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_values(values: DataFrame, col: str, k: int, count_name: str = "occurrences") -> DataFrame:
    """``rank, <col>, <count_name>`` for the ``k`` most frequent non-null values.

    Ties are broken by the value in ascending order, also at the cut. Only
    the counted values are sorted, and only their top reaches one task.
    """
    counts = values.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.desc(count_name), F.asc(col)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), col, count_name)
