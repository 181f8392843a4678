"""Property checks of the event expressions against plain-Python statements
of the same rules, on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlearn.functions.events import issue_text, refine_event_type

TYPES = [
    "CreateEvent", "DeleteEvent", "IssuesEvent", "PullRequestEvent", "IssueCommentEvent",
    "PullRequestReviewCommentEvent", "RepositoryEvent", "WatchEvent", "PushEvent", "issuesEvent", "Watchevent",
]
WORDS = st.one_of(st.none(), st.sampled_from(["", "opened", "reOpened", "branch", "Branch", "tag", "é", "ß", "x y"]))


def refine(t, action, ref_type):
    def cap(s):
        return "null" if s is None else s[:1].upper() + s[1:]

    if t in ("CreateEvent", "DeleteEvent"):
        return cap(ref_type) + t
    if t in ("IssuesEvent", "PullRequestEvent", "IssueCommentEvent", "PullRequestReviewCommentEvent", "RepositoryEvent"):
        return cap(action) + t
    if t == "WatchEvent":
        return "StarEvent"
    return t


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(TYPES), WORDS, WORDS), min_size=1, max_size=40))
def test_refined_type_matches_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "type string, action string, ref_type string")
    got = [r[0] for r in df.select(refine_event_type("type", "action", "ref_type")).collect()]
    assert got == [refine(*r) for r in rows]


TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\r\nü")), max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=40))
def test_issue_text_matches_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "title string, body string")
    got = [r[0] for r in df.select(issue_text("title", "body")).collect()]
    expected = [((t or "") + " " + (b or "")).replace("\r", " ").replace("\n", " ") for t, b in rows]
    assert got == expected
