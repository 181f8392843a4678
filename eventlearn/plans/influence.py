"""Ranks repositories by the attention that users give them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.plans.activity import load_events
from eventlearn.sources.sinks import stored

# The share of a node's rank that it passes on to its neighbours.
DAMPING = 0.85
# What one turn, from repositories to users and back, leaves of an error at most.
CONTRACTION = DAMPING**2
# Turns between two stored tables, each with one look at the error.
TURNS = 3


def attention_ranks(links: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """``repo_id, users, influence`` for every repository of a graph of users and repositories.

    `links` has one row for each pair of ``login`` and ``repo_id``, without
    nulls. Every node's rank is 0.15 / n plus 0.85 times what its neighbours
    pass on, each dividing its rank evenly among its own neighbours. Users and
    repositories take turns, so only the ranks of repositories are kept.

    Ranks are carried beyond each turn's result by Chebyshev's weights, which
    takes about a third of the turns. Measured per neighbour, a plain turn
    leaves at most 0.85 ** 2 of any error. So its change bounds the error left,
    and the job ends once no rank can be off by more than `tolerance` of itself.
    """
    users = links.groupBy("login").agg(F.count(F.lit(1)).alias("repos"))
    repos = stored(links.groupBy("repo_id").agg(F.count(F.lit(1)).alias("users")), "repositories")
    n_links, n_repos = repos.agg(F.sum("users"), F.count(F.lit(1))).first()
    links = stored(links.join(users, "login"), "attention-links")
    base = (1 - DAMPING) / max(users.count() + n_repos, 1)
    # Without damping, ranks would be in proportion to the number of neighbours.
    start = F.col("users") / F.lit(2.0 * (n_links or 1))
    ranks = repos.select("repo_id", "users", start.alias("influence"), start.alias("before"))

    def turn(ranks: DataFrame) -> DataFrame:
        given = ranks.select("repo_id", (F.col("influence") / F.col("users")).alias("given"))
        to_users = links.join(given, "repo_id").groupBy("login", "repos")
        back = to_users.agg(((base + DAMPING * F.sum("given")) / F.col("repos")).alias("given")).drop("repos")
        received = links.join(back, "login").groupBy("repo_id").agg((base + DAMPING * F.sum("given")).alias("next"))
        return ranks.join(received, "repo_id")

    def carry_on(turned: DataFrame, weight: float) -> DataFrame:
        further = F.col("influence") + 2 / (2 - CONTRACTION) * (F.col("next") - F.col("influence"))
        ahead = F.col("before") + weight * (further - F.col("before"))
        return turned.select("repo_id", "users", ahead.alias("influence"), F.col("influence").alias("before"))

    # The errors that `further` leaves lie between plus and minus this share.
    spread = CONTRACTION / (2 - CONTRACTION)
    weight, following = 1.0, 1 / (1 - spread**2 / 2)
    while True:
        for _ in range(TURNS - 1):
            ranks = carry_on(turn(ranks), weight)
            weight, following = following, 1 / (1 - spread**2 * following / 4)
        turned = stored(turn(ranks), "attention-ranks")
        change, weakest = turned.agg(
            F.max(F.abs(F.col("next") - F.col("influence")) / F.col("users")), F.min(F.col("next") / F.col("users"))
        ).first()
        if change is None or change * CONTRACTION / (1 - CONTRACTION) <= tolerance * weakest:
            return turned.select("repo_id", "users", F.col("next").alias("influence"))
        ranks = carry_on(turned, weight)
        weight, following = following, 1 / (1 - spread**2 * following / 4)


def repo_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repository's share of attention, where a user's attention is divided among all their repositories."""
    events = load_events(spark, tables_dir).select(
        F.col("actor.login").alias("login"), F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name")
    )
    known = events.where("login is not null and repo_id is not null")
    links = stored(known.groupBy("login", "repo_id").agg(F.max("repo_name").alias("repo_name")), "attention")
    names = links.groupBy("repo_id").agg(F.max("repo_name").alias("repo_name"))
    ranks = attention_ranks(links.select("login", "repo_id"))
    return ranks.join(names, "repo_id").select("repo_id", "repo_name", "users", "influence")
