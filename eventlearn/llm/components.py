"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.session import scratch_path


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(table: DataFrame, purpose: str, batch_bytes: str | None = None) -> DataFrame:
    """The table written to the shared folder and read again, so that losing an executor loses none of it.

    `batch_bytes` bounds what Python workers get at a time while it is written,
    for tables with several texts in a row.
    """
    spark = table.sparkSession
    path, usual = scratch_path(spark, purpose), spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, batch_bytes or usual)
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(BATCH_BYTES, usual)
    return spark.read.schema(table.schema).parquet(path)


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connect(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node with an edge that is not the smallest itself.

    `edges` has the long columns a and b. Large and small stars alternate
    until every component is one star; the number of turns grows with the
    logarithm of its longest path. No component is ever held in one task.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current, state = store(pairs, "edges"), None
    while True:
        total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if tuple(total) == state or not total[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(total)
        current = store(small_star(large_star(current)), "edges")
