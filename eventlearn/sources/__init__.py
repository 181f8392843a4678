"""Schemas, readers and writers."""

from eventlearn.sources.readers import (
    infer_format,
    read_corpus,
    read_csv,
    read_events,
    read_json,
    read_passengers,
    read_table,
    table_path,
)
from eventlearn.sources.sinks import write_csv, write_json, write_parquet

__all__ = [
    "infer_format",
    "read_corpus",
    "read_csv",
    "read_events",
    "read_json",
    "read_passengers",
    "read_table",
    "table_path",
    "write_csv",
    "write_json",
    "write_parquet",
]
