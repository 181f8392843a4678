"""Structured Streaming versions of the event jobs.

The event log is read as a file stream with an explicit nested schema: new
files dropped into the source folder are picked up batch by batch. Every
job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off, with no input row lost or counted twice.

- Row-wise jobs (ingest, issue extraction, label prediction) append to a
  file sink, which commits each batch exactly once.
- Running counts are a stateful streaming aggregation in update mode. Each
  batch's changed totals are written by ``foreachBatch`` to their own
  ``batch_id=N`` folder, overwritten if the batch is replayed; the current
  totals are the latest row per key (see ``eventlearn.streaming.totals``).
- Events delivered more than once are landed once: the ids seen so far are
  the stream's state.

Event time plays no part in these results, so late rows count like any
other and no watermark is needed: state is bounded by the number of
distinct keys (users and types, or event ids), not by time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlearn.functions.events import refine_event_type
from eventlearn.operators.cluster import nearest_centre
from eventlearn.operators.events import extract_labelled_issues, flatten_events
from eventlearn.sources.schemas import FLAT_EVENTS, ISSUE_CORPUS, REPO_EVENTS, REPO_EVENTS_USED
from eventlearn.sources.sinks import TIMESTAMP_READ_FORMAT
from eventlearn.streaming.totals import SNAPSHOT_EVERY, read_latest, write_changes


# Files per micro-batch: a large backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def event_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    full: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """The event log in ``source_dir`` as a stream of Parquet or JSON-lines files, in file order.

    ``file_pattern`` restricts the files read (for example
    ``repo_events*.parquet``); ``max_files_per_trigger`` bounds a batch.
    ``fmt`` is ``parquet`` or ``json`` (gzipped or not); a malformed line
    fails the stream.
    """
    reader = spark.readStream.schema(REPO_EVENTS if full else REPO_EVENTS_USED)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("timestampFormat", TIMESTAMP_READ_FORMAT)
    return reader.format(fmt).load(source_dir)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_stream(
    events: DataFrame, output_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    wait: bool = True,
) -> StreamingQuery:
    """Append every event as a flat row to a Parquet table."""
    writer = flatten_events(events).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_path).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def distinct_ingest_stream(
    events: DataFrame, output_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    wait: bool = True,
) -> StreamingQuery:
    """Append every event as a flat row to a Parquet table, once per ``event_id``.

    A copy may come in any later file, so the state keeps every id that was
    landed. It is spread over the shuffle partitions; set their number for
    the ids to come before the first run, since the checkpoint fixes it.
    """
    writer = flatten_events(events).dropDuplicates(["event_id"]).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_path).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """The flat table written by ``ingest_stream`` or ``distinct_ingest_stream``."""
    return spark.read.schema(FLAT_EVENTS).parquet(output_path)


def labelled_issue_stream(
    events: DataFrame, output_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    wait: bool = True,
) -> StreamingQuery:
    """Append the labelled issue rows of every event as JSON lines."""
    writer = extract_labelled_issues(events).writeStream.format("json").outputMode("append")
    writer = writer.option("path", output_path).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def read_labelled_issues(spark: SparkSession, output_path: str) -> DataFrame:
    """The corpus written by ``labelled_issue_stream``."""
    return spark.read.schema(ISSUE_CORPUS).json(output_path)


def label_prediction_stream(
    events: DataFrame,
    model: PipelineModel,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    wait: bool = True,
) -> StreamingQuery:
    """Append ``event_id, text, predicted_label`` for every issue event, scored by a saved model."""
    from eventlearn.plans.issue_models import predict_issue_labels

    scored = predict_issue_labels(model, events)
    writer = scored.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_path).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def read_label_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema("event_id bigint, text string, predicted_label string").parquet(output_path)


# ------------------------------------------------------------ running totals


def running_counts_stream(
    events: DataFrame,
    keys: list[str],
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    wait: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep running event counts per ``keys``: any of ``login``, ``event_type`` (refined) and ``hour`` (in UTC).

    The aggregation state lives in the checkpoint; each batch writes the
    totals that changed in it, and every ``snapshot_every``-th one all totals.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, output_path, keys, "events", snapshot_every)

    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    columns = {
        "login": F.col("actor.login").alias("login"),
        "event_type": refine_event_type().alias("event_type"),
        "hour": hour.alias("hour"),
    }
    counts = events.select(*[columns[k] for k in keys]).groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def read_running_totals(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """The current totals: for every key, the row of the latest batch that changed it."""
    schema = ", ".join([f"{key} {'timestamp' if key == 'hour' else 'string'}" for key in keys] + ["events bigint"])
    return read_latest(spark, output_path, schema, keys, "events")


# ------------------------------------------------------------ segment assignment


def segment_assignment_stream(
    events: DataFrame,
    types: list[str],
    centres: list[list[float]],
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    wait: bool = True,
) -> StreamingQuery:
    """Assign users to fixed activity clusters as their events arrive.

    The state is each user's running count per refined type of ``types``
    (the model's coordinates, in order; other types do not move a user). In
    update mode a batch emits the full count vector of every user it
    changed, which is placed at the nearest of ``centres`` and written as
    ``login, cluster`` to ``output_path/batch_id=N``.
    """
    refined = refine_event_type()
    counts = (
        events.select(F.col("actor.login").alias("login"), refined.alias("event_type"))
        .groupBy("login")
        .agg(
            *[
                F.sum(F.when(F.col("event_type") == F.lit(name), 1).otherwise(0)).cast("double").alias(f"_t{i}")
                for i, name in enumerate(types)
            ]
        )
    )
    features = F.array(*[F.col(f"_t{i}") for i in range(len(types))])

    def assign(batch: DataFrame, batch_id: int) -> None:
        assigned = batch.select("login", nearest_centre(features, centres)["cluster"].cast("int").alias("cluster"))
        write_changes(assigned, batch_id, output_path, ["login"], "cluster")

    writer = counts.writeStream.outputMode("update").foreachBatch(assign).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait)


def read_segment_assignments(spark: SparkSession, output_path: str) -> DataFrame:
    """Every user's latest cluster."""
    return read_latest(spark, output_path, "login string, cluster int", ["login"], "cluster")
