"""Tables of which a stream writes only the rows that changed.

Every batch lands its changed rows in its own ``batch_id=N`` folder, which a
replay of the batch overwrites. The current table is the latest row per key.
Every so many batches it is stored as a snapshot, so a reader takes the last
snapshot and the batches after it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.sources.files import finished_folders

SNAPSHOT_EVERY = 100


def _latest(spark: SparkSession, path: str, schema: str, keys: list[str], value: str, before: int | None) -> DataFrame:
    schema += ", batch_id bigint"
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    snapshots = [int(name) for name in finished_folders(spark, f"{path}/_snapshots")]
    last = max((number for number in snapshots if before is None or number < before), default=None)
    if last is not None:
        merged = spark.read.schema(schema).parquet(f"{path}/_snapshots/{last}")
        table = table.where(F.col("batch_id") > last).unionByName(merged)
    latest = F.max_by(value, "batch_id").alias(value)
    return table.groupBy(*keys).agg(latest, F.max("batch_id").alias("batch_id"))


def write_changes(
    batch: DataFrame, batch_id: int, path: str, keys: list[str], value: str, snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Land the changed rows of one batch, and a snapshot where one is due."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    if (batch_id + 1) % snapshot_every == 0:
        schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in batch.schema)
        # A replay merges anew from the snapshot before, never from the one that it overwrites.
        current = _latest(batch.sparkSession, path, schema, keys, value, batch_id)
        current.write.mode("overwrite").parquet(f"{path}/_snapshots/{batch_id}")


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str], value: str) -> DataFrame:
    """The current table: the latest ``value`` of every key."""
    return _latest(spark, path, schema, keys, value, None).drop("batch_id")
