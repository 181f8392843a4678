"""Physical plans: no Python in the hot path, pushed-down filters, pruned scans."""

from __future__ import annotations

from eventlearn.plans import activity, corpus, issues, passengers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_jobs_run_without_python(spark, tables_dir):
    for query in (
        activity.refined_event_type_counts,
        activity.user_activity_long,
        issues.issue_text_assembly,
        issues.extracted_label_counts,
        corpus.corpus_term_buckets,
        passengers.passenger_column_summary,
    ):
        plan = _plan(query(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, query.__name__


def test_issue_filter_is_pushed_to_the_scan_and_reads_few_columns(spark, tables_dir):
    plan = _plan(issues.issue_event_filter(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,IssuesEvent)]" in plan
    assert "actor" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_counts_aggregate_partially_before_the_shuffle(spark, tables_dir):
    plan = _plan(activity.user_activity_long(spark, tables_dir))
    assert "partial_count" in plan


def test_tfidf_weights_join_a_broadcast_bucket_table(spark, tables_dir):
    plan = _plan(corpus.issue_tfidf_features(spark, tables_dir))
    assert "BroadcastExchange" in plan
    assert "partial_count" in plan


def test_activity_matrix_pivot_aggregates_partially(spark, tables_dir):
    from eventlearn.operators.events import activity_matrix

    matrix = activity_matrix(activity.load_events(spark, tables_dir))
    plan = _plan(matrix.long())
    assert "partial_sum" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
