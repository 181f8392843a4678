"""User activity jobs: refined event types, per-user counts and the activity matrix.

The jobs take the folder that holds the ``repo_events`` table (or, for the
command-line style entry points, explicit input and output locations) and
return DataFrames; nothing but the list of refined types reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlearn.functions.events import refine_event_type
from eventlearn.operators.events import (
    MAX_EVENT_TYPES,
    ActivityMatrix,
    activity_matrix,
    refined_types,
    user_event_counts,
)
from eventlearn.session import case_sensitive, scratch_path
from eventlearn.sources import read_events, table_path, write_csv
from eventlearn.sources.readers import infer_format

EVENTS_TABLE = "repo_events"


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log of a folder of tables, read with the narrow nested schema."""
    return read_events(spark, table_path(tables_dir, EVENTS_TABLE))


def raw_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per raw type as stored; types are compared exactly."""
    events = load_events(spark, tables_dir)
    return events.groupBy(F.col("type").alias("event_type")).agg(F.count(F.lit(1)).alias("events"))


def event_refined_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's id and refined type."""
    return refined_types(load_events(spark, tables_dir))


def refined_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per refined type, re-deliveries included."""
    events = load_events(spark, tables_dir)
    return events.groupBy(refine_event_type().alias("event_type")).agg(F.count(F.lit(1)).alias("events"))


def user_activity_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user and refined type, only for pairs that occur."""
    return user_event_counts(load_events(spark, tables_dir))


def build_activity_matrix(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    keep_user: bool = False,
    fmt: str | None = None,
    max_types: int = MAX_EVENT_TYPES,
) -> ActivityMatrix:
    """Read an event log, build the user by refined-type count matrix and write it as CSV.

    The CSV has a header and one count column per refined type in name
    order; the user column is left out unless ``keep_user``. A log with more
    than ``max_types`` refined types is refused.
    """
    events = read_events(spark, events_path, fmt or infer_format(events_path))
    matrix = activity_matrix(events, max_types).stored()
    with case_sensitive(spark):
        write_csv(matrix.named(keep_user), output_path)
    return matrix


def user_activity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user by type matrix with zeros, written as CSV and returned in long form."""
    out = scratch_path(spark, "activity-matrix")
    return build_activity_matrix(spark, table_path(tables_dir, EVENTS_TABLE), out).long()


def read_activity_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read a written activity matrix back, inferring the column types.

    Returns the rows with positional column names (``_t0``, ...) and the
    header names, which may differ only in case: the inferred schema is
    renamed by position and the files are read again with it.
    """
    options = {"header": "true", "escape": '"'}
    with case_sensitive(spark):
        inferred = spark.read.options(inferSchema="true", **options).csv(path).schema
    names = [f.name for f in inferred.fields]
    positional = T.StructType(
        [T.StructField(f"_t{i}", f.dataType, f.nullable) for i, f in enumerate(inferred.fields)]
    )
    return spark.read.schema(positional).options(enforceSchema="true", **options).csv(path), names


def activity_matrix_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the matrix CSV, read it back and list every cell with its row total."""
    out = scratch_path(spark, "activity-matrix")
    build_activity_matrix(spark, table_path(tables_dir, EVENTS_TABLE), out)
    back, names = read_activity_matrix(spark, out)
    cells = [F.col(c).cast("long") for c in back.columns]
    row_sum = F.aggregate(F.array(*cells), F.lit(0).cast("long"), lambda acc, v: acc + v)
    pairs = F.array(*[F.struct(F.lit(n).alias("event_type"), cell.alias("events")) for n, cell in zip(names, cells)])
    return back.select(row_sum.alias("row_sum"), F.inline(pairs))


def activity_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's counts as one ``array<double>`` in refined-type name order."""
    return activity_matrix(load_events(spark, tables_dir)).features()


def approx_distinct_users_per_type(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct logins per refined type (HyperLogLog++, relative error ``rsd``)."""
    events = load_events(spark, tables_dir)
    return events.groupBy(refine_event_type().alias("event_type")).agg(
        F.approx_count_distinct(F.col("actor.login"), rsd).alias("users")
    )


def approx_user_activity_quantiles(
    spark: SparkSession, tables_dir: str, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of events per user; each value is an actual per-user total."""
    events = load_events(spark, tables_dir)
    totals = events.groupBy(F.col("actor.login")).agg(F.count(F.lit(1)).alias("events"))
    probs = list(probabilities)
    q = totals.agg(F.percentile_approx("events", probs, accuracy).alias("q"))
    p_values = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(F.posexplode("q").alias("i", "events")).select(
        F.element_at(p_values, F.col("i") + 1).alias("p"), F.col("events").cast("long").alias("events")
    )


# The same results stated in SQL over the same tables (DuckDB dialect), one
# constant per query; the tests compare each query with its statement.

REFINED_TYPE_SQL = """
CASE
  WHEN type IN ('CreateEvent', 'DeleteEvent')
    THEN coalesce(upper(substr(payload.ref_type, 1, 1)) || substr(payload.ref_type, 2), 'null') || type
  WHEN type IN ('IssuesEvent', 'PullRequestEvent', 'IssueCommentEvent',
                'PullRequestReviewCommentEvent', 'RepositoryEvent')
    THEN coalesce(upper(substr(payload.action, 1, 1)) || substr(payload.action, 2), 'null') || type
  WHEN type = 'WatchEvent' THEN 'StarEvent'
  ELSE type
END"""

RAW_EVENT_TYPE_COUNTS_SQL = """
SELECT type AS event_type, count(*) AS events FROM repo_events GROUP BY type
"""

EVENT_REFINED_TYPES_SQL = f"""
SELECT event_id, {REFINED_TYPE_SQL} AS event_type FROM repo_events
"""

REFINED_EVENT_TYPE_COUNTS_SQL = f"""
SELECT {REFINED_TYPE_SQL} AS event_type, count(*) AS events FROM repo_events GROUP BY 1
"""

HOURLY_TYPE_COUNTS_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, {REFINED_TYPE_SQL} AS event_type, count(DISTINCT event_id) AS events
FROM repo_events GROUP BY 1, 2
"""

USER_ACTIVITY_LONG_SQL = f"""
SELECT actor.login AS login, {REFINED_TYPE_SQL} AS event_type, count(*) AS events
FROM repo_events GROUP BY 1, 2
"""

USER_ACTIVITY_MATRIX_SQL = f"""
WITH counts AS ({USER_ACTIVITY_LONG_SQL}),
     users AS (SELECT DISTINCT login FROM counts),
     types AS (SELECT DISTINCT event_type FROM counts)
SELECT u.login, t.event_type, coalesce(c.events, 0) AS events
FROM users u CROSS JOIN types t
LEFT JOIN counts c ON c.login IS NOT DISTINCT FROM u.login AND c.event_type = t.event_type
"""

ACTIVITY_MATRIX_CSV_ROUNDTRIP_SQL = f"""
WITH cells AS ({USER_ACTIVITY_MATRIX_SQL})
SELECT sum(events) OVER (PARTITION BY login) AS row_sum, event_type, events FROM cells
"""

ACTIVITY_FEATURE_VECTORS_SQL = f"""
WITH cells AS ({USER_ACTIVITY_MATRIX_SQL})
SELECT login, list(CAST(events AS DOUBLE) ORDER BY event_type) AS features FROM cells GROUP BY login
"""
