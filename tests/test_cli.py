"""The command-line entry points write what they promise."""

from __future__ import annotations

import json
import os

from eventlearn.__main__ import main
from eventlearn.sources import table_path


def test_survival_writes_one_prediction_per_passenger(spark, tables_dir, workdir):
    out = os.path.join(workdir, "survival")
    main(["survival", table_path(tables_dir, "passengers_train"), table_path(tables_dir, "passengers_score"), out], spark)
    written = spark.read.options(header="true").csv(out)
    assert written.columns == ["passenger_id", "survived"]
    assert written.count() == spark.read.parquet(table_path(tables_dir, "passengers_score")).count()


def test_activity_matrix_header_lists_types_in_name_order(spark, tables_dir, workdir):
    out = os.path.join(workdir, "matrix")
    main(["activity-matrix", table_path(tables_dir, "repo_events"), out], spark)
    header = next(
        open(os.path.join(out, f)).readline().strip() for f in sorted(os.listdir(out)) if f.endswith(".csv")
    )
    names = header.split(",")
    assert names == sorted(names, key=lambda n: n.encode("utf-8"))
    assert "login" not in names


def test_segment_users_reports_costs_centres_and_assignments(spark, tables_dir, workdir):
    out = os.path.join(workdir, "segments")
    main(["segment-users", table_path(tables_dir, "repo_events"), out, "--ks", "3-4"], spark)
    costs_dir = os.path.join(out, "costs")
    lines = [json.loads(line) for f in os.listdir(costs_dir) if f.endswith(".json") for line in open(os.path.join(costs_dir, f))]
    assert sorted(r["k"] for r in lines) == [3, 4]
    assert spark.read.parquet(os.path.join(out, "assignments")).select("k").distinct().count() == 2


def test_stream_segments_use_the_written_centres(spark, tables_dir, workdir):
    from eventlearn.streaming.events import read_segment_assignments

    segments = os.path.join(workdir, "segments")
    main(["segment-users", table_path(tables_dir, "repo_events"), segments, "--ks", "3"], spark)
    out, ck = os.path.join(workdir, "assigned"), os.path.join(workdir, "ck")
    main(["stream-segments", tables_dir, out, ck, "--pattern", "repo_events*.parquet", "--centres", segments], spark)
    streamed = {r.login: r.cluster for r in read_segment_assignments(spark, out).collect()}
    batch = spark.read.parquet(os.path.join(segments, "assignments")).filter("k = 3").collect()
    assert streamed == {r.login: r.cluster for r in batch}


def test_prepared_corpus_folder_feeds_the_classifier(spark, tables_dir, workdir):
    corpus = os.path.join(workdir, "corpus")
    main(["prepare-issues", table_path(tables_dir, "repo_events"), corpus], spark)
    report = os.path.join(workdir, "report")
    main(["classify-issues", corpus, report, "--model", "tree"], spark)
    accuracy = [json.loads(line) for f in os.listdir(os.path.join(report, "accuracy")) if f.endswith(".json")
                for line in open(os.path.join(report, "accuracy", f))]
    assert len(accuracy) == 1 and 0.0 <= accuracy[0]["accuracy"] <= 1.0
    assert spark.read.parquet(os.path.join(report, "predictions")).count() == accuracy[0]["test_rows"]
