"""Influence, topics and label terms on small inputs made for the test."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlearn.plans.influence import attention_ranks, repo_influence
from eventlearn.plans.patterns import frequent_patterns, in_order


def solved_ranks(links: set[tuple[str, int]]) -> dict[int, float]:
    """The ranks of the repositories from the equations of all nodes at once."""
    nodes = sorted({("user", login) for login, _ in links}) + sorted({("repo", repo) for _, repo in links})
    place = {node: i for i, node in enumerate(nodes)}
    adjacent = np.zeros((len(nodes), len(nodes)))
    for login, repo in links:
        a, b = place["user", login], place["repo", repo]
        adjacent[a, b] = adjacent[b, a] = 1
    passed = adjacent / adjacent.sum(axis=0)
    ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))
    assert ranks.sum() == pytest.approx(1)
    return {key: ranks[i] for (kind, key), i in place.items() if kind == "repo"}


def test_influence_solves_the_rank_equations(spark):
    # One account works in every repository, one repository has most users, and one pair stands apart.
    links = {("bot", repo) for repo in range(30)} | {(f"u{i}", 0) for i in range(60)} | {(f"u{i}", i % 7) for i in range(60)}
    links |= {("alone", 99)}
    found = attention_ranks(spark.createDataFrame([*links], "login string, repo_id long")).collect()
    expected, users = solved_ranks(links), defaultdict(int)
    for _, repo in links:
        users[repo] += 1
    assert {row.repo_id: row.users for row in found} == users
    assert all(row.influence == pytest.approx(expected[row.repo_id], rel=1e-3) for row in found)
    assert attention_ranks(spark.createDataFrame([], "login string, repo_id long")).count() == 0


def test_influence_of_a_log_with_nulls_and_repeats(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/repo_events.parquet").select("actor.login", F.col("repo.id").alias("repo_id"))
    expected = solved_ranks({tuple(row) for row in events.collect() if None not in tuple(row)})
    found = {row.repo_id: row.influence for row in repo_influence(spark, odd_dir).collect()}
    assert found == pytest.approx(expected, rel=1e-3)


def test_patterns_keep_their_order(spark):
    # Made-up steps, one letter each, several of them at the same time and some on later days.
    users = {"ann": "abcab", "ben": "acbb", "cy": "ba", "dot": "zzzz", None: "abab"}
    rows = [(login, step, datetime(2024, 3, 1 + i // 2), i) for login, steps in users.items() for i, step in enumerate(steps)]
    found = frequent_patterns(spark.createDataFrame(rows, "login string, action string, created_at timestamp, event_id long"), 0.5)
    counted = {"".join(row.pattern): row.users for row in found.collect()}
    assert counted == {"a": 3, "b": 3, "c": 2, "ab": 2, "ac": 2, "ba": 2, "cb": 2, "bb": 2, "abb": 2, "acb": 2}
    assert frequent_patterns(spark.createDataFrame(rows[:0], "login string, action string, created_at timestamp, event_id long")).count() == 0


def test_steps_are_numbered_across_days(spark):
    # Made-up steps: two users, two of them at the same moment.
    rows = [("a", "x", 2, 50, 1), ("a", "y", 1, 10, 3), ("a", "z", 1, 10, 2), ("a", "x", 4, 90, 4), ("b", "x", 3, 70, 5)]
    steps = spark.createDataFrame(rows, "login string, action string, day long, second long, event_id long")
    numbered = in_order(steps.selectExpr("login", "action", "day", "struct(second, event_id) at"))
    found = [(row.login, row.at, row.action) for row in numbered.orderBy("login", "at").collect()]
    assert found == [("a", 1, "z"), ("a", 2, "y"), ("a", 3, "x"), ("a", 4, "x"), ("b", 1, "x")]
