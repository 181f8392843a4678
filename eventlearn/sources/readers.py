"""Readers for the raw inputs: the nested event log, issue corpora and passengers.

Every reader takes an explicit schema. The format is taken from the argument
or, failing that, from the path's extension, so the same job reads Parquet
tables, JSON-lines dumps (gzipped or not) and CSV exports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlearn.sources import schemas
from eventlearn.sources.sinks import TIMESTAMP_READ_FORMAT

# Stands for an unquoted empty CSV field while parsing; a value that is
# exactly this one control character would also read as null.
CSV_NULL_MARK = "\u0000"

_EXTENSIONS = {
    ".parquet": "parquet",
    ".json": "json",
    ".jsonl": "json",
    ".ndjson": "json",
    ".csv": "csv",
}


def _format_of_name(name: str) -> str | None:
    base = name.rstrip("/")
    for suffix in (".gz", ".bz2", ".zst", ".snappy", ".lz4"):
        if base.endswith(suffix):
            base = base[: -len(suffix)]
    return _EXTENSIONS.get(os.path.splitext(base)[1].lower())


def infer_format(path: str) -> str:
    """Guess the storage format from a path, looking through a compression suffix.

    A local folder without an extension (as Spark writes them) is judged by
    its first data file; anything else defaults to Parquet, so remote folders
    of text files need an explicit format.
    """
    fmt = _format_of_name(path)
    if fmt:
        return fmt
    if os.path.isdir(path):
        for name in sorted(os.listdir(path)):
            if not name.startswith(("_", ".")):
                fmt = _format_of_name(name)
                if fmt:
                    return fmt
    return "parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    **options: str,
) -> DataFrame:
    """Read one table with a declared schema.

    CSV is read with a header and with doubled quotes as the escape, so that
    names such as ``Doe, "Jo", Jr.`` stay one field. An unquoted empty field
    is null and a quoted one (``""``) is the empty string, as the CSV writer
    of ``sinks`` writes them. JSON is read as lines.
    """
    fmt = fmt or infer_format(path)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # The parser reports an unquoted empty field as CSV_NULL_MARK, which
        # then reads as null; a quoted empty field stays "".
        opts = {
            "header": "true",
            "escape": '"',
            "mode": "FAILFAST",
            "nullValue": CSV_NULL_MARK,
            "timestampFormat": TIMESTAMP_READ_FORMAT,
        }
        opts.update(options)
        return reader.options(**opts).csv(path)
    if fmt == "json":
        opts = {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_READ_FORMAT}
        opts.update(options)
        return reader.options(**opts).json(path)
    return reader.options(**options).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read CSV with a header; types are inferred (one extra pass) unless a schema is given."""
    if schema is not None:
        return read_table(spark, path, schema, "csv", **options)
    opts = {"header": "true", "escape": '"', "inferSchema": "true", "timestampFormat": TIMESTAMP_READ_FORMAT}
    opts.update(options)
    return spark.read.options(**opts).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read JSON lines (gzipped or not); one schema is inferred over all rows unless given."""
    if schema is not None:
        return read_table(spark, path, schema, "json", **options)
    opts = {"timestampFormat": TIMESTAMP_READ_FORMAT}
    opts.update(options)
    return spark.read.options(**opts).json(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_events(
    spark: SparkSession, path: str, fmt: str | None = None, full: bool = False, **options: str
) -> DataFrame:
    """Read the nested event log.

    By default only the fields the jobs use are declared, which lets a
    columnar scan skip everything else, nested fields included. Malformed
    text rows fail the read unless ``mode="PERMISSIVE"`` is passed.
    """
    schema = schemas.REPO_EVENTS if full else schemas.REPO_EVENTS_USED
    return read_table(spark, path, schema, fmt, **options)


def read_corpus(spark: SparkSession, path: str, fmt: str | None = None, **options: str) -> DataFrame:
    """Read a labelled issue corpus of ``text, label`` rows."""
    return read_table(spark, path, schemas.ISSUE_CORPUS, fmt, **options)


def read_passengers(
    spark: SparkSession, path: str, labelled: bool, fmt: str | None = None, **options: str
) -> DataFrame:
    """Read passenger records, with the ``survived`` label when ``labelled``."""
    schema = schemas.PASSENGERS_TRAIN if labelled else schemas.PASSENGERS_SCORE
    return read_table(spark, path, schema, fmt, **options)
