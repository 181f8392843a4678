"""Running totals over tables of any size, also where one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.llm.components import store

# A running total is taken over runs of 2 ** RUN_BITS neighbouring rows.
RUN_BITS = 13


def running_totals(table: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """The table with three more columns: `before`, `total` and `row`.

    `before` is the sum of `value` over the rows of the group that come earlier
    in the order, `total` the sum over the whole group, and `row` a number of
    its own for every row. `group` and `value` hold no nulls; the value of a
    row may be zero, and nulls in the order come first.

    The rows are dealt out by ranges of group and order, so a large group lies
    in many tasks. Each run of neighbours is summed by itself, and the sums of
    the runs, one row for each, say where a run begins. `table` is read twice.
    """
    dealt = table.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = store(dealt.withColumn("row", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("run", F.shiftright("row", RUN_BITS))
    runs = ordered.groupBy(group, "run").agg(F.sum(value).alias("run_total"))
    whole = Window.partitionBy(group)
    so_far = whole.orderBy("run")
    starts = store(
        runs.select(
            group,
            "run",
            (F.sum("run_total").over(so_far) - F.col("run_total")).alias("start"),
            F.sum("run_total").over(whole).alias("total"),
        ),
        "runs",
    )
    inside = F.sum(value).over(Window.partitionBy(group, "run").orderBy("row")) - F.col(value)
    placed = ordered.withColumn("before", inside).join(starts, [group, "run"])
    return placed.withColumn("before", F.col("before") + F.col("start")).drop("run", "start")
