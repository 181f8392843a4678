"""Reports on single accounts on small logs made for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from eventlearn.plans.accounts import daily_user_sketches, login_versions, split_sessions, users_by_range
from eventlearn.plans.activity import load_events

START = datetime(2024, 3, 1, 23, 0)


def test_sessions_end_after_the_gap(spark):
    minutes = [0, 30, 61, 61, 200]
    rows = [("ada", START + timedelta(minutes=m), repo) for m, repo in zip(minutes, [1, 2, None, 2, 1], strict=True)]
    events = spark.createDataFrame([*rows, (None, START, 1)], "login string, created_at timestamp, repo_id long")
    sessions = split_sessions(events).orderBy("session_start").collect()
    assert [(s.events, s.repos) for s in sessions] == [(2, 2), (2, 1), (1, 1)]
    assert [s.session_end - s.session_start for s in sessions] == [timedelta(minutes=30), timedelta(0), timedelta(0)]


def test_a_login_taken_up_again_is_a_new_version(spark):
    logins = ["old", "old", "new", "old", "Old"]
    rows = [(1, login, START + timedelta(minutes=50 * i), str(i)) for i, login in enumerate(logins)]
    events = spark.createDataFrame(rows, "actor_id long, login string, created_at timestamp, event_id string")
    versions = login_versions(events).orderBy("version").collect()
    assert [(v.version, v.login, v.events) for v in versions] == [(1, "old", 2), (2, "new", 1), (3, "old", 1), (4, "Old", 1)]
    assert [v.valid_to for v in versions] == [*(v.valid_from for v in versions[1:]), None]


def test_users_of_days_without_events(spark):
    days = {0: ["a", "b"], 1: ["b", None], 9: ["c"]}
    rows = [((login,), START + timedelta(days=day)) for day, logins in days.items() for login in logins]
    events = spark.createDataFrame(rows, "actor struct<login: string>, created_at timestamp")
    counted = {r.day: tuple(r)[1:] for r in users_by_range(daily_user_sketches(events)).collect()}
    assert len(counted) == 10
    assert counted[date(2024, 3, 2)] == (1, 2, 2)
    assert counted[date(2024, 3, 8)] == (0, 1, 2)
    assert counted[date(2024, 3, 9)] == (0, 0, 2)
    assert counted[date(2024, 3, 10)] == (1, 1, 3)


def test_estimates_are_close_to_exact_counts(spark, tables_dir):
    events = load_events(spark, tables_dir)
    seen = events.select(F.to_date("created_at").alias("day"), "actor.login").distinct().collect()
    for row in users_by_range(daily_user_sketches(events)).collect():
        for days, estimate in zip((1, 7, 30), tuple(row)[1:], strict=True):
            exact = {r.login for r in seen if r.login and timedelta(0) <= row.day - r.day < timedelta(days=days)}
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)
