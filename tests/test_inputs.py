"""Inputs stored as folders, values with blanks and line breaks, and tables that change."""

from __future__ import annotations

import os
import shutil

from eventlearn.plans import issues, passengers
from eventlearn.operators.events import activity_matrix
from eventlearn.plans.activity import refined_event_type_counts, load_events
from eventlearn.streaming import jobs
from tests.compare import rows_of


def test_streams_read_tables_stored_as_folders(spark, tables_dir, workdir):
    events = spark.read.parquet(f"{tables_dir}/repo_events.parquet")
    events.repartition(4).write.parquet(f"{workdir}/repo_events.parquet")
    events.limit(5).write.parquet(f"{workdir}/repo_events_old.parquet")
    landed, expected = jobs.stream_event_ingest(spark, workdir), issues.event_log_ingest(spark, workdir)
    assert landed.count() == events.count()
    assert rows_of(landed.toPandas()) == rows_of(expected.toPandas())
    counts = jobs.stream_refined_type_counts(spark, workdir).select("event_type", "events")
    assert rows_of(counts.toPandas()) == rows_of(refined_event_type_counts(spark, tables_dir).toPandas())


def test_csv_keeps_blanks_and_line_breaks(spark, tables_dir, workdir):
    train = spark.read.parquet(f"{tables_dir}/passengers_train.parquet").limit(3).toPandas()
    train["name"] = ["  Doe, Mr. A ", 'Roe, Mrs. "B"\nsecond line', ","]  # made up for the test
    schema = spark.read.parquet(f"{tables_dir}/passengers_train.parquet").schema
    rows = spark.createDataFrame(train.astype(object).where(train.notna(), None), schema)
    rows.write.parquet(f"{workdir}/passengers_train.parquet")
    back = passengers.passenger_csv_roundtrip(spark, workdir)
    assert rows_of(back.toPandas()) == rows_of(rows.toPandas())


def test_an_empty_log_gives_an_empty_matrix(spark, tables_dir):
    matrix = activity_matrix(load_events(spark, tables_dir).limit(0))
    assert matrix.types == [] and matrix.frame.count() == 0
