"""Column expressions and text stages on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from eventlearn.functions.events import capitalize_first, issue_text, refine_event_type
from eventlearn.functions.text import ENGLISH_STOP_WORDS, featurize_terms, idf, tokenizer
from eventlearn.operators.events import extract_labelled_issues, issue_label_lists
from eventlearn.operators.features import category_indexer, fold_column, split_flag
from eventlearn.sources.schemas import REPO_EVENTS_USED


def _events(spark, rows):
    return spark.createDataFrame(rows, REPO_EVENTS_USED)


def _event(event_id, type_, login="u", action=None, ref_type=None, title=None, body=None, labels=None, payload=True):
    issue = None if title is None and body is None and labels is None else (title, body, labels)
    return (
        event_id,
        type_,
        (1, login),
        (1, "o/r"),
        (action, ref_type, issue) if payload else None,
        None,
    )


def test_capitalize_only_first_character(spark):
    df = spark.createDataFrame([("reOpened",), ("",), (None,), ("branch",)], "s string")
    got = [r[0] for r in df.select(capitalize_first("s")).collect()]
    assert got == ["ReOpened", "", None, "Branch"]


def test_refined_types(spark):
    rows = [
        _event(1, "CreateEvent", ref_type="branch"),
        _event(2, "IssuesEvent", action="reOpened"),
        _event(3, "DeleteEvent", ref_type=None),
        _event(4, "WatchEvent", action="started"),
        _event(5, "PushEvent"),
        _event(6, "issuesEvent", action="opened"),
        _event(7, "IssuesEvent", payload=False),
        _event(8, "PullRequestEvent", action=""),
    ]
    df = _events(spark, rows).select("event_id", refine_event_type().alias("t")).orderBy("event_id")
    assert [r.t for r in df.collect()] == [
        "BranchCreateEvent",
        "ReOpenedIssuesEvent",
        "nullDeleteEvent",
        "StarEvent",
        "PushEvent",
        "issuesEvent",
        "nullIssuesEvent",
        "PullRequestEvent",
    ]


def test_issue_text_keeps_blanks_and_turns_line_breaks_into_spaces(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("t", "a\r\nb")], "title string, body string")
    got = [r[0] for r in df.select(issue_text("title", "body")).collect()]
    assert got == ["a ", " ", "t a  b"]


def test_labels_repeat_and_are_matched_exactly(spark):
    def lab(*names):
        return [(n,) for n in names]

    rows = [
        _event(1, "IssuesEvent", title="x", labels=lab("bug", "question", "Bug", "bug")),
        _event(2, "IssuesEvent", title="y", labels=[]),
        _event(3, "IssuesEvent", title="z", labels=lab("wontfix", " bug")),
        _event(4, "IssuesEvent", title="w"),
        _event(5, "issuesEvent", title="v", labels=lab("bug")),
    ]
    events = _events(spark, rows)
    got = sorted((r.text, r.label) for r in extract_labelled_issues(events).collect())
    assert got == [("x ", "bug"), ("x ", "bug"), ("x ", "question")]
    lists = {r.event_id: r.labels for r in issue_label_lists(events).collect()}
    assert lists == {1: ["bug", "question", "bug"], 2: [], 3: [], 4: []}


def test_tokenizer_is_ascii_and_lower_case(spark):
    df = spark.createDataFrame([("Don't FIX a_b C++ café",)], "text string")
    assert tokenizer("text", "w").transform(df).first().w == ["don", "fix", "a_b", "caf"]


def test_stop_word_list_is_sparks_default():
    assert ENGLISH_STOP_WORDS == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(ENGLISH_STOP_WORDS) == 181


def test_idf_is_zero_below_ten_documents(spark):
    texts = [("alpha beta",)] * 9 + [("gamma beta",)] + [("delta",)] * 10
    counted = featurize_terms(spark.createDataFrame(texts, "text string"))
    model = idf().fit(counted)
    weights = model.idf.toArray()

    def bucket(word):
        return featurize_terms(spark.createDataFrame([(word,)], "text string")).first().hashed_words.indices[0]

    assert weights[bucket("alpha")] == 0.0
    assert math.isclose(weights[bucket("beta")], math.log(21 / 11))
    assert math.isclose(weights[bucket("delta")], math.log(21 / 11))


def test_indexer_orders_by_falling_frequency_then_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = category_indexer(["v"], ["code"]).fit(df)
    assert list(model.labelsArray[0]) == ["c", "a", "b"]


def test_keyed_split_and_folds_are_stable_and_balanced(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("text"))
    a = df.select(split_flag(["text"]).alias("s"), fold_column(["text"]).alias("f"))
    b = df.repartition(7).select("text", split_flag(["text"]).alias("s")).orderBy("text")
    share = a.agg(F.avg(F.col("s").cast("double"))).first()[0]
    assert abs(share - 0.8) < 3 / math.sqrt(20000)
    folds = {r.f: r["count"] for r in a.groupBy("f").count().collect()}
    assert sorted(folds) == [0, 1, 2, 3, 4]
    assert all(abs(n / 20000 - 0.2) < 3 / math.sqrt(20000) for n in folds.values())
    again = df.orderBy("text").select("text", split_flag(["text"]).alias("s"))
    assert [r.s for r in b.collect()] == [r.s for r in again.collect()]


def test_fill_constants_and_keyed_split(spark):
    from eventlearn.operators.features import fill_constants, train_test_split

    df = spark.createDataFrame([(i, None if i % 3 == 0 else "C") for i in range(300)], "id long, port string")
    filled = fill_constants(df, {"port": "S"})
    assert filled.filter("port IS NULL").count() == 0
    assert filled.filter("port = 'S'").count() == 100
    train, test = train_test_split(df, ["id"], 0.8)
    ids_train = {r.id for r in train.collect()}
    ids_test = {r.id for r in test.collect()}
    assert not ids_train & ids_test and len(ids_train | ids_test) == 300


def test_fit_and_score_applies_fitted_stages(spark):
    from pyspark.ml.feature import StringIndexer

    from eventlearn.operators.classify import fit_and_score

    train = spark.createDataFrame([("a",), ("b",), ("b",)], "v string")
    other = spark.createDataFrame([("b",), ("a",)], "v string")
    scored = fit_and_score([StringIndexer(inputCol="v", outputCol="code")], train, other)
    assert [(r.v, r.code) for r in scored.collect()] == [("b", 0.0), ("a", 1.0)]
