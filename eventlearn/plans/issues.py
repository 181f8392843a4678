"""Issue jobs: flattening the event log, extracting the labelled issue corpus
and profiling labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.events import ISSUE_EVENT, label_names
from eventlearn.operators.events import (
    extract_labelled_issues,
    flatten_events,
    issue_events,
    issue_label_lists,
    issue_texts,
)
from eventlearn.operators.profile import top_values, value_counts
from eventlearn.plans.activity import EVENTS_TABLE, load_events
from eventlearn.session import scratch_path
from eventlearn.sources import read_corpus, read_events, read_table, table_path, write_json, write_parquet
from eventlearn.sources.readers import infer_format
from eventlearn.sources.schemas import FLAT_EVENTS, ISSUE_CORPUS, REPO_EVENTS

CORPUS_TABLE = "issue_corpus"


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled issue corpus of a folder of tables."""
    return read_corpus(spark, table_path(tables_dir, CORPUS_TABLE))


def ingest_event_log(spark: SparkSession, events_path: str, output_path: str, fmt: str | None = None) -> DataFrame:
    """Read a raw event log with the full nested schema and store it as a flat Parquet table."""
    events = read_table(spark, events_path, REPO_EVENTS, fmt or infer_format(events_path))
    write_parquet(flatten_events(events), output_path)
    return spark.read.schema(FLAT_EVENTS).parquet(output_path)


def event_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log landed as a flat table, one row per input row."""
    return ingest_event_log(spark, table_path(tables_dir, EVENTS_TABLE), scratch_path(spark, "events-flat"))


def event_log_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log stored as gzipped JSON lines, as such logs arrive, and landed from there as a flat table."""
    delivered = scratch_path(spark, "events-json")
    events = read_table(spark, table_path(tables_dir, EVENTS_TABLE), REPO_EVENTS)
    write_json(events, delivered, compression="gzip")
    return ingest_event_log(spark, delivered, scratch_path(spark, "events-flat"), "json")


def issue_event_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue events with their title, body and label names."""
    return issue_events(load_events(spark, tables_dir))


def issue_text_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue event's flat text."""
    return issue_texts(load_events(spark, tables_dir))


def issue_allowed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue event's labels that are one of the three classes."""
    return issue_label_lists(load_events(spark, tables_dir))


def prepare_issues(spark: SparkSession, events_path: str, output_path: str, fmt: str | None = None) -> DataFrame:
    """Extract the labelled issue corpus from a raw event log and write it as JSON lines.

    Returns the corpus read back from ``output_path``.
    """
    events = read_events(spark, events_path, fmt or infer_format(events_path))
    write_json(extract_labelled_issues(events), output_path)
    return read_corpus(spark, output_path, "json")


def labelled_issue_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus extracted from the event log, written and read back."""
    return prepare_issues(spark, table_path(tables_dir, EVENTS_TABLE), scratch_path(spark, "issues-json"))


def extracted_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows per label, extracted from the event log."""
    return value_counts(extract_labelled_issues(load_events(spark, tables_dir)), "label")


def labelled_issue_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as JSON lines and read back with its schema."""
    out = scratch_path(spark, "corpus-json")
    write_json(load_corpus(spark, tables_dir), out)
    return spark.read.schema(ISSUE_CORPUS).json(out)


def top_label_names(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent raw label names on issue events.

    Every occurrence counts, repeats within a list included; ties are broken
    by name in binary order.
    """
    names = events.filter(F.col("type") == F.lit(ISSUE_EVENT)).select(
        F.explode(label_names("payload.issue.labels")).alias("label_name")
    )
    return top_values(names, "label_name", k)


def top_issue_label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent raw label names on issue events."""
    return top_label_names(load_events(spark, tables_dir))


def corpus_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows per label."""
    return value_counts(load_corpus(spark, tables_dir), "label")


# The same results stated in SQL over the same tables (DuckDB dialect), one
# constant per query; the tests compare each query with its statement.

ISSUE_TEXT_SQL = """
translate(coalesce(payload.issue.title, '') || ' ' || coalesce(payload.issue.body, ''), chr(13) || chr(10), '  ')"""

LABEL_NAMES_SQL = "list_transform(payload.issue.labels, lambda l: l.name)"

EVENT_LOG_INGEST_SQL = f"""
SELECT event_id, type AS event_type, actor.id AS actor_id, actor.login AS login,
       repo.id AS repo_id, repo.name AS repo_name, payload.action AS action, payload.ref_type AS ref_type,
       payload.issue.title AS issue_title, payload.issue.body AS issue_body,
       {LABEL_NAMES_SQL} AS label_names, created_at
FROM repo_events
"""

DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT ON (event_id) * FROM ({EVENT_LOG_INGEST_SQL})
"""

ISSUE_EVENT_FILTER_SQL = f"""
SELECT event_id, payload.issue.title AS title, payload.issue.body AS body, {LABEL_NAMES_SQL} AS label_names
FROM repo_events WHERE type = 'IssuesEvent'
"""

ISSUE_TEXT_ASSEMBLY_SQL = f"""
SELECT event_id, {ISSUE_TEXT_SQL} AS text FROM repo_events WHERE type = 'IssuesEvent'
"""

ISSUE_ALLOWED_LABELS_SQL = f"""
SELECT event_id,
       coalesce(list_filter({LABEL_NAMES_SQL}, lambda n: n IN ('enhancement', 'bug', 'question')),
                CAST([] AS VARCHAR[])) AS labels
FROM repo_events WHERE type = 'IssuesEvent'
"""

LABELLED_ISSUE_EXTRACTION_SQL = f"""
SELECT {ISSUE_TEXT_SQL} AS text, unnest(list_filter({LABEL_NAMES_SQL},
       lambda n: n IN ('enhancement', 'bug', 'question'))) AS label
FROM repo_events WHERE type = 'IssuesEvent'
"""

EXTRACTED_LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS rows FROM ({LABELLED_ISSUE_EXTRACTION_SQL}) GROUP BY label
"""

LABELLED_ISSUE_JSON_ROUNDTRIP_SQL = """
SELECT text, label FROM issue_corpus
"""

TOP_ISSUE_LABEL_NAMES_SQL = f"""
WITH names AS (
  SELECT unnest({LABEL_NAMES_SQL}) AS label_name FROM repo_events WHERE type = 'IssuesEvent'
), counts AS (
  SELECT label_name, count(*) AS occurrences FROM names WHERE label_name IS NOT NULL GROUP BY label_name
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, label_name) AS INTEGER) AS rank, label_name, occurrences
FROM counts ORDER BY occurrences DESC, label_name LIMIT 5
"""

CORPUS_LABEL_COUNTS_SQL = """
SELECT label, count(*) AS rows FROM issue_corpus GROUP BY label
"""
