"""Small helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id (as a long) and the text (as UTF-8 bytes; null stays null)."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")
    )


def number_copies(table: DataFrame, key: str, window: WindowSpec) -> DataFrame:
    """The table with the column `copy`: the place of a row in its window if its key occurs more than once, else 0."""
    several = table.groupBy(key).count().where(f"count > 1 and {key} is not null").select(key)
    if not several.take(1):
        return table.withColumn("copy", F.lit(0).cast("long"))
    once = table.join(several, key, "left_anti").withColumn("copy", F.lit(0).cast("long"))
    numbered = table.join(several, key, "left_semi").withColumn("copy", F.row_number().over(window).cast("long") - 1)
    return once.unionByName(numbered)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The values of a binary column, with an empty value for each null."""
    return [b"" if value is None else value for value in column.to_pylist()]


def each_text(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column one after the other, so that only one is copied at a time."""
    for value in column:
        yield value.as_py() or b""


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of so many rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def key_runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[np.ndarray]]:
    """Columns of batches sorted by the first one, cut anew so that no value of it is cut in two."""
    rest = None
    for batch in batches:
        own = [batch[name].to_numpy(zero_copy_only=False) for name in columns]
        if rest is not None:
            own = [np.concatenate(pair) for pair in zip(rest, own, strict=True)]
        if not len(own[0]):
            continue
        cut = np.searchsorted(own[0], own[0][-1])
        if cut:
            yield [column[:cut] for column in own]
        rest = [column[cut:] for column in own]
    if rest is not None and len(rest[0]):
        yield rest
