"""Streaming jobs over a folder of tables: the event log is read as a stream,
processed until all available input is done, and the landed result is read
back. Output and checkpoint folders are new folders below the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from eventlearn.plans.activity import EVENTS_TABLE
from eventlearn.plans.issue_models import saved_label_model
from eventlearn.plans.segmentation import DEFAULT_K, _sweep
from eventlearn.session import scratch_path
from eventlearn.sources import read_events, table_path, write_json
from eventlearn.sources.files import input_version, is_folder
from eventlearn.streaming.events import (
    distinct_ingest_stream,
    event_stream,
    ingest_stream,
    label_prediction_stream,
    labelled_issue_stream,
    read_ingested,
    read_label_predictions,
    read_labelled_issues,
    read_running_totals,
    read_segment_assignments,
    running_counts_stream,
    segment_assignment_stream,
)

# Batches in which a delivery of gzipped files is read, or a few more.
DELIVERY_BATCHES = 5


def _events(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    """The event table as a stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, EVENTS_TABLE)
    if is_folder(spark, path):
        return event_stream(spark, path, full=full)
    return event_stream(spark, tables_dir, path.rpartition("/")[2], full=full)


def stream_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log landed as a flat table by a stream."""
    out, ck = scratch_path(spark, "stream-ingest"), scratch_path(spark, "stream-ingest-checkpoint")
    ingest_stream(_events(spark, tables_dir, full=True), out, ck)
    return read_ingested(spark, out)


def stream_json_event_dedup(spark: SparkSession, tables_dir: str, least_files: int = 8) -> DataFrame:
    """The event log delivered as gzipped JSON lines and landed by a stream, each event once.

    The delivery has at least ``least_files`` files, which are read in several batches. A gzipped
    file is read by one task, so there are enough files for every batch to keep all cores busy.
    """
    delivered = scratch_path(spark, "event-delivery")
    events = read_events(spark, table_path(tables_dir, EVENTS_TABLE), full=True)
    n_files = max(least_files, events.rdd.getNumPartitions(), DELIVERY_BATCHES * spark.sparkContext.defaultParallelism)
    write_json(events.repartition(n_files), delivered, compression="gzip")
    per_batch = max(1, len(input_version(spark, delivered)) // DELIVERY_BATCHES)
    out, ck = scratch_path(spark, "stream-distinct"), scratch_path(spark, "stream-distinct-checkpoint")
    distinct_ingest_stream(
        event_stream(spark, delivered, max_files_per_trigger=per_batch, full=True, fmt="json"), out, ck
    )
    return read_ingested(spark, out)


def stream_labelled_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled issue corpus appended by a stream."""
    out, ck = scratch_path(spark, "stream-issues"), scratch_path(spark, "stream-issues-checkpoint")
    labelled_issue_stream(_events(spark, tables_dir), out, ck)
    return read_labelled_issues(spark, out)


def stream_refined_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running event counts per refined type, once all input is processed."""
    out, ck = scratch_path(spark, "stream-type-counts"), scratch_path(spark, "stream-type-counts-checkpoint")
    running_counts_stream(_events(spark, tables_dir), ["event_type"], out, ck)
    return read_running_totals(spark, out, ["event_type"])


def stream_user_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running event counts per user and refined type, once all input is processed."""
    out, ck = scratch_path(spark, "stream-user-counts"), scratch_path(spark, "stream-user-counts-checkpoint")
    running_counts_stream(_events(spark, tables_dir), ["login", "event_type"], out, ck)
    return read_running_totals(spark, out, ["login", "event_type"])


def stream_hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour and refined type, each event once and in the hour in which it happened, however late it comes."""
    out, ck = scratch_path(spark, "stream-hourly-counts"), scratch_path(spark, "stream-hourly-counts-checkpoint")
    keys = ["hour", "event_type"]
    running_counts_stream(_events(spark, tables_dir).dropDuplicates(["event_id"]), keys, out, ck)
    return read_running_totals(spark, out, keys)


def stream_issue_label_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label for every streamed issue event, from a model fitted once on the corpus and saved."""
    model_path = saved_label_model(spark, tables_dir)
    out, ck = scratch_path(spark, "stream-labels"), scratch_path(spark, "stream-labels-checkpoint")
    label_prediction_stream(_events(spark, tables_dir), PipelineModel.load(model_path), out, ck)
    return read_label_predictions(spark, out)


def stream_user_segment_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users assigned to the three activity clusters as their events stream in.

    The centres are those of the three-cluster model of the whole log; each
    user's latest assignment is returned.
    """
    seg = _sweep(spark, tables_dir)
    out, ck = scratch_path(spark, "stream-segments"), scratch_path(spark, "stream-segments-checkpoint")
    segment_assignment_stream(_events(spark, tables_dir), seg.types, seg.centres[DEFAULT_K], out, ck)
    return read_segment_assignments(spark, out)
