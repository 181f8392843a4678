"""Command-line entry points, one per job.

    python -m eventlearn <command> [args]
    spark-submit --py-files eventlearn.zip eventlearn/__main__.py <command> [args]

Commands:

- ``survival TRAIN SCORE OUT``: fit the passenger survival tree and write
  ``passenger_id, survived`` as CSV.
- ``prepare-issues EVENTS OUT``: extract the labelled issue corpus from an
  event log as JSON lines.
- ``classify-issues CORPUS OUT [--model tree|forest]``: tune and test a
  TF-IDF classifier; writes predictions, accuracy, grid scores and rules.
- ``activity-matrix EVENTS OUT``: write the user by refined-type count matrix
  as CSV.
- ``segment-users EVENTS OUT [--ks 3-8]``: build the matrix, fit k-means per
  k and write costs, centres and assignments, and those of the best
  separated clustering with its silhouettes.
- ``ingest-events EVENTS OUT``: land the event log as a flat Parquet table.
- ``train-label-model CORPUS MODEL``: tune and save a text-to-label model.
- ``stream-labelled-issues SOURCE OUT CHECKPOINT``, ``stream-ingest ...``,
  ``stream-distinct-events ...`` (each event once), ``stream-user-counts ...``, ``stream-type-counts ...``: run a stream over
  the event files in SOURCE until no input is left (``--continuous`` keeps
  it running).
- ``stream-label-prediction SOURCE OUT CHECKPOINT --model MODEL``: score
  streamed issue events with a model saved by ``train-label-model``.
- ``stream-segments SOURCE OUT CHECKPOINT --centres SEGMENTS``: assign
  streamed users to the three-cluster centres written by ``segment-users``.
"""

from __future__ import annotations

import argparse
import sys

from eventlearn.session import build_session


def _ks(text: str) -> list[int]:
    if "-" in text:
        lo, hi = text.split("-", 1)
        return list(range(int(lo), int(hi) + 1))
    return [int(k) for k in text.split(",")]


def _read_centres(spark, segments_dir: str, k: int) -> tuple[list[str], list[list[float]]]:
    """Type names and centres of one k from the ``centres`` output of ``segment-users``.

    The table holds k times the number of types rows, so it is model-sized.
    """
    rows = spark.read.json(f"{segments_dir}/centres").filter(f"k = {k}").collect()
    types = sorted({r.event_type for r in rows}, key=lambda t: t.encode("utf-8"))
    position = {t: i for i, t in enumerate(types)}
    centres = [[0.0] * len(types) for _ in range(k)]
    for r in rows:
        centres[r.cluster][position[r.event_type]] = r.value
    return types, centres


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one command; a session passed in is used and left running."""
    parser = argparse.ArgumentParser(prog="eventlearn", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("survival")
    p.add_argument("train")
    p.add_argument("score")
    p.add_argument("output")

    p = sub.add_parser("prepare-issues")
    p.add_argument("events")
    p.add_argument("--format", choices=["parquet", "json"], help="event log format (default: from the path)")
    p.add_argument("output")

    p = sub.add_parser("classify-issues")
    p.add_argument("corpus")
    p.add_argument("output")
    p.add_argument("--model", choices=["tree", "forest"], default="tree")
    p.add_argument("--format", choices=["parquet", "json", "csv"], help="corpus format (default: from the path)")

    p = sub.add_parser("activity-matrix")
    p.add_argument("events")
    p.add_argument("--format", choices=["parquet", "json"], help="event log format (default: from the path)")
    p.add_argument("output")

    p = sub.add_parser("segment-users")
    p.add_argument("events")
    p.add_argument("--format", choices=["parquet", "json"], help="event log format (default: from the path)")
    p.add_argument("output")
    p.add_argument("--ks", type=_ks, default=list(range(3, 9)))

    p = sub.add_parser("ingest-events")
    p.add_argument("events")
    p.add_argument("--format", choices=["parquet", "json"], help="event log format (default: from the path)")
    p.add_argument("output")

    p = sub.add_parser("train-label-model")
    p.add_argument("corpus")
    p.add_argument("model")
    p.add_argument("--format", choices=["parquet", "json", "csv"], help="corpus format (default: from the path)")

    stream_commands = (
        "stream-labelled-issues",
        "stream-ingest",
        "stream-distinct-events",
        "stream-user-counts",
        "stream-type-counts",
        "stream-label-prediction",
        "stream-segments",
    )
    for name in stream_commands:
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument("output")
        p.add_argument("checkpoint")
        p.add_argument("--format", choices=["parquet", "json"], default="parquet")
        p.add_argument("--pattern", help="names of the files to read (default: all)")
        p.add_argument("--continuous", action="store_true")
        p.add_argument("--interval", default="1 minute")
        if name == "stream-label-prediction":
            p.add_argument("--model", required=True)
        if name == "stream-segments":
            p.add_argument("--centres", required=True, help="output folder of segment-users")
            p.add_argument("--k", type=int, default=3)

    args = parser.parse_args(argv)
    owned = spark is None
    if owned:
        spark = build_session(f"eventlearn {args.command}")

    if args.command == "survival":
        from eventlearn.plans.passengers import predict_survival

        predict_survival(spark, args.train, args.score, args.output)
    elif args.command == "prepare-issues":
        from eventlearn.plans.issues import prepare_issues

        prepare_issues(spark, args.events, args.output, args.format)
    elif args.command == "classify-issues":
        from eventlearn.plans.issue_models import classify_issues
        from eventlearn.sources import write_json, write_parquet

        report = classify_issues(spark, args.corpus, args.model, fmt=args.format)
        write_parquet(report.predictions, f"{args.output}/predictions")
        write_json(report.accuracy, f"{args.output}/accuracy", single_file=True)
        write_json(report.grid_scores, f"{args.output}/grid_scores", single_file=True)
        write_json(report.rules, f"{args.output}/rules")
    elif args.command == "activity-matrix":
        from eventlearn.plans.activity import build_activity_matrix

        build_activity_matrix(spark, args.events, args.output, fmt=args.format)
    elif args.command == "segment-users":
        from eventlearn.plans.segmentation import segment_users, select_segments
        from eventlearn.sources import write_json, write_parquet

        seg = segment_users(spark, args.events, f"{args.output}/matrix", args.ks, fmt=args.format)
        write_json(seg.costs(), f"{args.output}/costs", single_file=True)
        write_json(seg.centres_frame(), f"{args.output}/centres", single_file=True)
        write_parquet(seg.assignments(), f"{args.output}/assignments")
        best = select_segments(seg)
        write_json(best.scores, f"{args.output}/scores", single_file=True)
        write_json(best.centres, f"{args.output}/best_centres", single_file=True)
        write_parquet(best.users, f"{args.output}/best_assignments")
    elif args.command == "ingest-events":
        from eventlearn.plans.issues import ingest_event_log

        ingest_event_log(spark, args.events, args.output, args.format)
    elif args.command == "train-label-model":
        from eventlearn.plans.issue_models import train_and_save_label_model

        train_and_save_label_model(spark, args.corpus, args.model, fmt=args.format)
    else:
        from eventlearn.streaming import events as streams

        full = args.command in ("stream-ingest", "stream-distinct-events")
        source = streams.event_stream(spark, args.source, args.pattern, full=full, fmt=args.format)
        common = dict(available_now=not args.continuous, interval=args.interval)
        if args.command == "stream-labelled-issues":
            streams.labelled_issue_stream(source, args.output, args.checkpoint, **common)
        elif args.command == "stream-ingest":
            streams.ingest_stream(source, args.output, args.checkpoint, **common)
        elif args.command == "stream-distinct-events":
            streams.distinct_ingest_stream(source, args.output, args.checkpoint, **common)
        elif args.command == "stream-user-counts":
            streams.running_counts_stream(source, ["login", "event_type"], args.output, args.checkpoint, **common)
        elif args.command == "stream-type-counts":
            streams.running_counts_stream(source, ["event_type"], args.output, args.checkpoint, **common)
        elif args.command == "stream-label-prediction":
            from pyspark.ml import PipelineModel

            model = PipelineModel.load(args.model)
            streams.label_prediction_stream(source, model, args.output, args.checkpoint, **common)
        else:
            types, centres = _read_centres(spark, args.centres, args.k)
            streams.segment_assignment_stream(source, types, centres, args.output, args.checkpoint, **common)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
