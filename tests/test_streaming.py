"""Streams restarted from their checkpoint lose and double no row.

The event log is cut into parts that arrive in two rounds; the stream is
stopped after the first round and restarted on the same checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlearn.plans import activity
from eventlearn.streaming import jobs
from eventlearn.streaming.events import (
    distinct_ingest_stream,
    event_stream,
    ingest_stream,
    labelled_issue_stream,
    read_ingested,
    read_labelled_issues,
    read_running_totals,
    running_counts_stream,
)
from eventlearn.operators.events import extract_labelled_issues, flatten_events
from eventlearn.sources import read_events, table_path, write_json
from tests.compare import rows_of


@pytest.fixture()
def landing(tables_dir, workdir):
    """The event log split into four parts; the first two are in the landing folder."""
    table = pq.read_table(table_path(tables_dir, "repo_events"))
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    src = os.path.join(workdir, "landing")
    os.makedirs(src)

    def drop(i):
        pq.write_table(parts[i], os.path.join(src, f"repo_events-{i}.parquet"))

    drop(0)
    drop(1)
    return src, drop


def _two_rounds(spark, landing, workdir, start):
    src, drop = landing
    start(event_stream(spark, src, "repo_events*.parquet", max_files_per_trigger=1))
    drop(2)
    drop(3)
    start(event_stream(spark, src, "repo_events*.parquet", max_files_per_trigger=1))


def test_ingest_restarts_without_loss_or_doubles(spark, tables_dir, landing, workdir):
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _two_rounds(spark, landing, workdir, lambda ev: ingest_stream(ev.select(*ev.columns), out, ck))
    batch = flatten_events(read_events(spark, table_path(tables_dir, "repo_events")))
    got = read_ingested(spark, out)
    assert rows_of(got.toPandas()) == rows_of(batch.toPandas())


def test_labelled_issues_restart(spark, tables_dir, landing, workdir):
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _two_rounds(spark, landing, workdir, lambda ev: labelled_issue_stream(ev, out, ck))
    batch = extract_labelled_issues(read_events(spark, table_path(tables_dir, "repo_events")))
    assert rows_of(read_labelled_issues(spark, out).toPandas()) == rows_of(batch.toPandas())


@pytest.mark.parametrize("keys", [["event_type"], ["login", "event_type"]])
def test_running_counts_restart(spark, tables_dir, landing, workdir, keys):
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _two_rounds(spark, landing, workdir, lambda ev: running_counts_stream(ev, keys, out, ck))
    got = read_running_totals(spark, out, keys)
    if keys == ["event_type"]:
        expected = activity.refined_event_type_counts(spark, tables_dir)
    else:
        expected = activity.user_activity_long(spark, tables_dir)
    assert rows_of(got.select(*keys, "events").toPandas()) == rows_of(expected.select(*keys, "events").toPandas())


def test_running_counts_across_snapshots(spark, tables_dir, landing, workdir):
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _two_rounds(spark, landing, workdir, lambda ev: running_counts_stream(ev, ["login"], out, ck, snapshot_every=2))
    assert {"1", "3"} <= set(os.listdir(f"{out}/_snapshots"))
    expected = activity.user_activity_long(spark, tables_dir).groupBy("login").agg(F.sum("events").alias("events"))
    assert rows_of(read_running_totals(spark, out, ["login"]).toPandas()) == rows_of(expected.toPandas())
    os.rename(f"{out}/_snapshots/3", f"{workdir}/last")  # the snapshot before it serves as well
    assert rows_of(read_running_totals(spark, out, ["login"]).toPandas()) == rows_of(expected.toPandas())


def test_repeated_events_land_once(spark, tables_dir, workdir):
    events = read_events(spark, table_path(tables_dir, "repo_events"), full=True)
    source, out, ck = (os.path.join(workdir, name) for name in ("source", "out", "ck"))
    for part in range(3):  # every part repeats some events of the others
        write_json(events.where(f"event_id % 3 = {part} or event_id % 5 = 0"), source, mode="append", compression="gzip")
        stream = event_stream(spark, source, max_files_per_trigger=1, full=True, fmt="json")
        distinct_ingest_stream(stream, out, ck)
    expected = flatten_events(events).dropDuplicates(["event_id"])
    assert rows_of(read_ingested(spark, out).toPandas()) == rows_of(expected.toPandas())


def test_batches_of_gzipped_files_keep_all_cores_busy(spark, tables_dir, monkeypatch):
    per_batch = []

    def watched(*args, **options):
        per_batch.append(options["max_files_per_trigger"])
        return event_stream(*args, **options)

    monkeypatch.setattr(jobs, "event_stream", watched)
    landed = jobs.stream_json_event_dedup(spark, tables_dir)
    events = read_events(spark, table_path(tables_dir, "repo_events"))
    assert landed.count() == events.select("event_id").distinct().count()
    assert per_batch[0] >= spark.sparkContext.defaultParallelism


def test_label_prediction_stream_restarts(spark, tables_dir, landing, workdir):
    from pyspark.ml import PipelineModel

    from eventlearn.plans.issue_models import predict_issue_labels, train_and_save_label_model
    from eventlearn.streaming.events import label_prediction_stream, read_label_predictions

    model_path = os.path.join(workdir, "model")
    train_and_save_label_model(spark, table_path(tables_dir, "issue_corpus"), model_path)
    model = PipelineModel.load(model_path)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _two_rounds(spark, landing, workdir, lambda ev: label_prediction_stream(ev, model, out, ck))
    batch = predict_issue_labels(model, read_events(spark, table_path(tables_dir, "repo_events")))
    assert rows_of(read_label_predictions(spark, out).toPandas()) == rows_of(batch.toPandas())
