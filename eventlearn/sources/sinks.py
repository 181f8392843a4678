"""Writers for job outputs.

Writes run in parallel, one part per partition. A single output file is
available on request (``single_file=True``), at the price of one task doing
the whole last stage, so it is meant only for small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlearn.session import scratch_path

# Text formats keep timestamps to the microsecond, as Spark stores them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Reading also accepts whole seconds and shorter fractions (2015-01-01T15:00:00Z).
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False, **options: str
) -> str:
    """Write CSV with a header; quotes inside values are escaped by doubling.

    Nulls are written as empty fields and empty strings as ``""``; blanks
    around a value are kept.
    """
    if single_file:
        df = df.repartition(1)
    opts = {"header": "true", "escape": '"', "timestampFormat": TIMESTAMP_FORMAT}
    opts |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    opts.update(options)
    df.write.mode(mode).options(**opts).csv(path)
    return path


def write_json(
    df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False, **options: str
) -> str:
    """Write JSON lines, one object per row (``compression="gzip"`` and other options pass through)."""
    if single_file:
        df = df.repartition(1)
    opts = {"timestampFormat": TIMESTAMP_FORMAT}
    opts.update(options)
    df.write.mode(mode).options(**opts).json(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a new folder below the shared one and read again.

    Used for tables that several steps read: they are computed once, a lost
    executor costs none of them, and nothing stays in the cluster's memory.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)
    return path
