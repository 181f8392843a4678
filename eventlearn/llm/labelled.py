"""The labelled rows that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: about a fifth, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts with their quality label: at most `max_rows` rows, none of them held out.

    The rows are those with the smallest hash of the id, so their choice
    depends on neither the order nor the partitions of the tables. Being
    bounded, they can be broadcast to the documents.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
