"""Column expressions over the nested event log.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types whose subtype is the payload's ref_type (branch, tag, repository).
REF_TYPE_EVENTS = ("CreateEvent", "DeleteEvent")

# Event types whose subtype is the payload's action (opened, closed, ...).
ACTION_EVENTS = (
    "IssuesEvent",
    "PullRequestEvent",
    "IssueCommentEvent",
    "PullRequestReviewCommentEvent",
    "RepositoryEvent",
)

# Starring a repository is delivered as a WatchEvent.
WATCH_EVENT = "WatchEvent"
STAR_EVENT = "StarEvent"

# The issue type that carries issue text and labels.
ISSUE_EVENT = "IssuesEvent"

# The three issue labels the text classifiers learn.
ALLOWED_LABELS = ("enhancement", "bug", "question")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(s: str | Column) -> Column:
    """Upper-case the first character and keep the rest as it is.

    Unlike ``initcap`` this leaves later characters alone: ``reOpened``
    becomes ``ReOpened``. Null stays null and the empty string stays empty.
    """
    s = _col(s)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 2147483647))


def _subtype(value: Column) -> Column:
    # A missing subtype is spelled out as 'null', as string concatenation
    # of a null value would print it.
    return F.coalesce(capitalize_first(value), F.lit("null"))


def refine_event_type(
    event_type: str | Column = "type",
    action: str | Column = "payload.action",
    ref_type: str | Column = "payload.ref_type",
) -> Column:
    """Split a coarse event type into a finer one using its payload.

    Create and delete events are prefixed with their capitalized ref type
    (``BranchCreateEvent``), issue, pull request, comment and repository
    events with their capitalized action (``OpenedIssuesEvent``), watch
    events become ``StarEvent``, and every other type is kept. Types are
    compared exactly.
    """
    t = _col(event_type)
    return (
        F.when(t.isin(*REF_TYPE_EVENTS), F.concat(_subtype(_col(ref_type)), t))
        .when(t.isin(*ACTION_EVENTS), F.concat(_subtype(_col(action)), t))
        .when(t == F.lit(WATCH_EVENT), F.lit(STAR_EVENT))
        .otherwise(t)
    )


def issue_text(title: str | Column = "payload.issue.title", body: str | Column = "payload.issue.body") -> Column:
    """Title, one space and body, with each CR and LF turned into a space.

    A missing title or body counts as empty. Nothing is trimmed or
    collapsed, so CRLF becomes two spaces.
    """
    joined = F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))
    return F.translate(joined, "\r\n", "  ")


def label_names(labels: str | Column = "payload.issue.labels") -> Column:
    """The ``name`` of every label struct, in stored order with repeats."""
    return F.transform(_col(labels), lambda label: label["name"])


def allowed_labels(names: str | Column, allowed: Iterable[str] = ALLOWED_LABELS) -> Column:
    """Keep the names equal to one of ``allowed`` (case and blanks matter).

    Repeats are kept, so ``[bug, question, Bug, bug]`` gives
    ``[bug, question, bug]``. A null list gives null.
    """
    allowed = list(allowed)
    return F.filter(_col(names), lambda n: n.isin(*allowed))
