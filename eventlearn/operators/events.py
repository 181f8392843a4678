"""Operators over the nested event log: flattening, issue extraction and
per-user activity counts.

Everything here is a composition of built-in DataFrame operations. The only
value that reaches the driver is the sorted list of refined event types,
which the wide activity matrix needs as its column list; its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.events import (
    ALLOWED_LABELS,
    ISSUE_EVENT,
    allowed_labels,
    issue_text,
    label_names,
    refine_event_type,
)
from eventlearn.sources.sinks import stored

# Most refined types a wide matrix may have; it matches Spark's own limit on
# pivot values. Real logs have a few dozen.
MAX_EVENT_TYPES = 10_000


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once, however often it was delivered; copies of an event are equal."""
    return events.dropDuplicates(["event_id"])


def flatten_events(events: DataFrame) -> DataFrame:
    """One flat row per event with the fields the jobs use.

    A null struct makes its fields null; label names keep their stored order
    and repeats, and are null when the list or a parent is null.
    """
    return events.select(
        F.col("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("payload.action").alias("action"),
        F.col("payload.ref_type").alias("ref_type"),
        F.col("payload.issue.title").alias("issue_title"),
        F.col("payload.issue.body").alias("issue_body"),
        label_names("payload.issue.labels").alias("label_names"),
        F.col("created_at"),
    )


def refined_types(events: DataFrame) -> DataFrame:
    """``event_id`` and the refined ``event_type`` of every event."""
    return events.select("event_id", refine_event_type().alias("event_type"))


def issue_events(events: DataFrame) -> DataFrame:
    """Issue events (type exactly ``IssuesEvent``) with the issue fields the corpus needs."""
    return events.filter(F.col("type") == F.lit(ISSUE_EVENT)).select(
        "event_id",
        F.col("payload.issue.title").alias("title"),
        F.col("payload.issue.body").alias("body"),
        label_names("payload.issue.labels").alias("label_names"),
    )


def issue_texts(events: DataFrame) -> DataFrame:
    """``event_id`` and the flat issue text of every issue event."""
    return events.filter(F.col("type") == F.lit(ISSUE_EVENT)).select("event_id", issue_text().alias("text"))


def issue_label_lists(events: DataFrame, allowed=ALLOWED_LABELS) -> DataFrame:
    """``event_id`` and the allowed label names of every issue event, empty when none."""
    names = allowed_labels(label_names("payload.issue.labels"), allowed)
    empty = F.array().cast("array<string>")
    return events.filter(F.col("type") == F.lit(ISSUE_EVENT)).select(
        "event_id", F.coalesce(names, empty).alias("labels")
    )


def extract_labelled_issues(events: DataFrame, allowed=ALLOWED_LABELS) -> DataFrame:
    """Turn raw events into a labelled corpus of ``text, label`` rows.

    Each allowed label occurrence of an issue event gives one row; issues
    without one give none. Re-delivered events are not removed.
    """
    names = allowed_labels(label_names("payload.issue.labels"), allowed)
    return events.filter(F.col("type") == F.lit(ISSUE_EVENT)).select(
        issue_text().alias("text"), F.explode(names).alias("label")
    )


def user_event_counts(events: DataFrame) -> DataFrame:
    """Events per user (``actor.login``, a null login being one user) and refined type.

    Only pairs that occur are listed. The aggregation is partial before the
    shuffle, so a very active account costs one row per map task.
    """
    return (
        events.select(F.col("actor.login").alias("login"), refine_event_type().alias("event_type"))
        .groupBy("login", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def event_type_values(
    events: DataFrame, type_col: str = "event_type", max_types: int = MAX_EVENT_TYPES
) -> list[str | None]:
    """The distinct values of ``type_col`` in ascending order.

    Fails when there are more than ``max_types``: the result becomes a
    column list, so its size must stay bounded.
    """
    rows = events.select(type_col).distinct().limit(max_types + 1).collect()
    if len(rows) > max_types:
        raise ValueError(f"more than {max_types} distinct event types; raise max_types to allow them")
    values = [r[0] for r in rows]
    return sorted(values, key=lambda v: (v is not None, v.encode("utf-8") if v is not None else b""))


class ActivityMatrix:
    """A user by refined-type count matrix.

    Type names are data and differ in case only (``ReOpened`` and
    ``Reopened``), while Spark resolves column names ignoring case. The frame
    therefore keeps its count columns by position (``_t0``, ``_t1``, ...) and
    the names alongside; ``named()`` applies them for writing.
    """

    def __init__(self, frame: DataFrame, types: list[str], key: str = "login"):
        self.frame = frame
        self.types = types
        self.key = key

    def stored(self) -> ActivityMatrix:
        """The same matrix, pivoted once and read from its stored rows from then on."""
        return ActivityMatrix(stored(self.frame, "activity"), self.types, self.key)

    @property
    def count_columns(self) -> list[str]:
        return [f"_t{i}" for i in range(len(self.types))]

    def named(self, keep_user: bool = True) -> DataFrame:
        """The matrix with its type names as column names.

        Name-based operations on the result need ``spark.sql.caseSensitive``
        (see ``eventlearn.session.case_sensitive``).
        """
        if keep_user:
            return self.frame.select(self.key, *self.count_columns).toDF(self.key, *self.types)
        return self.frame.select(*self.count_columns).toDF(*self.types)

    def long(self) -> DataFrame:
        """``key, event_type, events`` for every user and type, zeros kept."""
        cells = F.array(
            *[F.struct(F.lit(t).alias("event_type"), F.col(c).alias("events")) for t, c in zip(self.types, self.count_columns)]
        )
        return self.frame.select(self.key, F.inline(cells))

    def features(self) -> DataFrame:
        """``key`` and the row's counts as one ``array<double>`` in type order."""
        return self.frame.select(
            self.key, F.array(*[F.col(c).cast("double") for c in self.count_columns]).alias("features")
        )


def pivot_counts(counts: DataFrame, types: list[str], key: str = "login") -> DataFrame:
    """One row per user with one count column per type, by position, 0 where none.

    A single aggregation on the user, partial before the shuffle.
    """
    if not types:
        return counts.select(key).distinct()
    t = F.col("event_type")
    cols = [
        F.sum(F.when(t.eqNullSafe(F.lit(v)), F.col("events")).otherwise(F.lit(0))).cast("long").alias(f"_t{i}")
        for i, v in enumerate(types)
    ]
    return counts.groupBy(key).agg(*cols)


def activity_matrix(events: DataFrame, max_types: int = MAX_EVENT_TYPES) -> ActivityMatrix:
    """The user by refined-type count matrix, types in name order.

    The types, the columns to be, come from a first scan of the few fields
    that name them; ``max_types`` is the most columns allowed. Use ``stored()``
    on the result where more than one step reads it.
    """
    types = event_type_values(events.select(refine_event_type().alias("event_type")), max_types=max_types)
    return ActivityMatrix(pivot_counts(user_event_counts(events), types), types)
