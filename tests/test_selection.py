"""Choosing the clustering, auditing labels and recommending repositories."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from eventlearn.plans import issue_models, recommendations
from eventlearn.plans.activity import load_events


def plain_silhouette(points: np.ndarray, cluster: np.ndarray) -> list[float]:
    """The silhouettes by comparing all points pairwise."""
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = []
    for i, own in enumerate(cluster):
        inside = [apart[i, j] for j in range(len(points)) if cluster[j] == own and j != i]
        outside = [apart[i, cluster == c].mean() for c in set(cluster) - {own}]
        a, b = np.mean(inside) if inside else None, min(outside, default=None)
        scores.append(0.0 if a is None or b is None or max(a, b) == 0 else (b - a) / max(a, b))
    return scores


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_label_audit(spark, folder, request):
    tables = request.getfixturevalue(folder)
    audit = issue_models.issue_label_audit(spark, tables).toPandas()
    pairs = spark.read.parquet(f"{tables}/issue_corpus.parquet").groupBy("text", "label").count().collect()
    assert {(row.text, row.label, row["count"]) for row in pairs} == set(audit[["text", "label", "rows"]].itertuples(index=False, name=None))
    assert (audit.groupby("text")["predicted_label"].nunique() == 1).all()
    assert (audit.groupby("text")["label_share"].sum() <= 1 + 1e-9).all()
    assert (audit["suspect"] == (audit["predicted_label"] != audit["label"])).all()
    assert (audit[audit["suspect"]]["label_share"] <= 0.5 + 1e-9).all() and not audit["suspect"].all()


def test_recommendations_are_the_best_unseen(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "GROUP_FACTOR", 2)
    pairs = [(u, i, float(1 + u * i % 3)) for u in range(12) for i in range(20) if (u * 7 + i * 5) % (2 + u) == 0]
    activity = spark.createDataFrame(pairs, "user int, item int, events float")
    model = recommendations.fit_preferences(activity)
    users, items = ({row.id: np.array(row.features) for row in f.collect()} for f in (model.userFactors, model.itemFactors))
    known, found = defaultdict(set), defaultdict(list)
    for user, item, _ in pairs:
        known[user].add(item)
    for row in recommendations.recommend_unseen(model, activity, 4).orderBy("user", "rank").collect():
        found[row.user].append((row.item, row.score))
    for user, features in users.items():
        scores = sorted((float(features @ items[i]) for i in items if i not in known[user]), reverse=True)[:4]
        assert [score for _, score in found[user]] == pytest.approx(scores, abs=1e-5)
        assert not known[user] & {item for item, _ in found[user]}


def test_best_items_are_found_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK", 8)
    draw = np.random.default_rng(3)
    users, items = draw.normal(size=(30, 4)), draw.normal(size=(100, 4)) * draw.exponential(size=(100, 1))
    frames = [
        spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")
        for rows in (users, items)
    ]
    for count in (3, 200):
        found = defaultdict(list)
        for row in recommendations.best_items(*frames, count).collect():
            found[row.user].append(row.score)
        for user, scores in enumerate(users @ items.T):
            assert sorted(found[user])[-count:] == pytest.approx(sorted(scores)[-count:], abs=1e-4)


def test_every_user_gets_ten_new_repositories(spark, tables_dir):
    listed = recommendations.repo_recommendations(spark, tables_dir).toPandas()
    activity = recommendations.repo_activity(load_events(spark, tables_dir)).toPandas()
    known, repos = set(zip(activity["login"], activity["repo_id"])), activity["repo_id"].nunique()
    assert set(listed["login"]) == set(activity["login"])
    assert not known & set(zip(listed["login"], listed["repo_id"]))
    left = repos - activity.groupby("login")["repo_id"].nunique()
    for login, rows in listed.sort_values("rank").groupby("login"):
        assert list(rows["rank"]) == list(range(1, min(10, left[login]) + 1))
        assert rows["score"].is_monotonic_decreasing and rows["repo_id"].is_unique
