"""Repositories that users may like, learnt from who is active where in the event log.

The model is MLlib's matrix factorisation for implicit feedback: a user who
was active in a repository prefers it, the surer the more events there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.plans.activity import EVENTS_TABLE
from eventlearn.session import scratch_path
from eventlearn.sources import read_events, table_path, write_parquet
from eventlearn.sources.sinks import stored

RANK = 10
PER_USER = 10
# Users are served in groups whose numbers of known repositories differ by at most this factor.
GROUP_FACTOR = 8
# Users and items of a block, and the scores that a task keeps at most for a block of users.
BLOCK = 2_048
BLOCK_SCORES = 4_000_000


def repo_activity(events: DataFrame) -> DataFrame:
    """Events per ``login`` and ``repo_id``, with a name of the repository; rows without either are left out."""
    pairs = events.select(
        F.col("actor.login").alias("login"), F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name")
    )
    return (
        pairs.where("login is not null and repo_id is not null")
        .groupBy("login", "repo_id")
        .agg(F.count(F.lit(1)).alias("events"), F.max("repo_name").alias("repo_name"))
    )


def numbered(keys: DataFrame, number: str) -> DataFrame:
    """The rows of ``keys`` numbered from 0 without gaps, as the factorisation needs its ids.

    The rows are stored first, with their place in their partition, so that a
    repeated task cannot number them anew. Only one row per partition is sorted.
    """
    spark = keys.sparkSession
    placed = keys.withColumn("_place", F.monotonically_increasing_id())
    stored = spark.read.parquet(write_parquet(placed, scratch_path(spark, number)))
    stored = stored.withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place") - F.shiftleft("_part", 33)
    return stored.join(offsets, "_part").select(*keys.columns, (F.col("_offset") + place).cast("int").alias(number))


def fit_preferences(activity: DataFrame, seed: int = 42) -> ALSModel:
    """Factorise ``user, item, events``."""
    als = ALS(rank=RANK, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="events", seed=seed)
    return als.fit(activity)


def best_items(users: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """``user, item, score``: every user's `count` best items by the product of their ``features``, or all if there are fewer.

    Users and items meet in blocks, so a task holds one block of each and the
    best scores so far. Items come longest vector first: once the longest of a
    block cannot beat what a user has, the block is not scored for that user.
    A user whose items arrive in several runs has the best of each run.
    """
    block = max(1, min(BLOCK, BLOCK_SCORES // count))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, factors, length, best, chosen = None, None, None, None, None, None

        def finished() -> Iterator[pa.RecordBatch]:
            step = max(1, 1_000_000 // max(1, best.shape[1]))
            for start in range(0, len(ids), step):
                part = slice(start, start + step)
                listed = [np.repeat(ids[part], best.shape[1]), chosen[part].ravel(), best[part].ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in listed], ["user", "item", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if current != (key := row["user_block"].as_py()):
                    if current is not None:
                        yield from finished()
                    current, ids = key, row["users"].values.field("id").to_numpy()
                    factors = row["users"].values.field("features").flatten().to_numpy().reshape(len(ids), -1)
                    length = np.linalg.norm(factors, axis=1)
                    best, chosen = np.empty((len(ids), 0), "float32"), np.empty((len(ids), 0), "int32")
                new = row["items"].values.field("id").to_numpy()
                vectors = row["items"].values.field("features").flatten().to_numpy().reshape(len(new), -1)
                if best.shape[1] < count:
                    best = np.hstack([best, factors @ vectors.T])
                    chosen = np.hstack([chosen, np.broadcast_to(new, (len(ids), len(new)))])
                    best, chosen = largest(best, chosen, count)
                    continue
                least = best.min(axis=1)
                # A little more than the product, for rounding.
                open_ = np.flatnonzero(length * np.linalg.norm(vectors, axis=1).max() * 1.0001 > least)
                scores = factors[open_] @ vectors.T
                better = scores.max(axis=1) > least[open_] if len(open_) else []
                rows = open_[better]
                if len(rows):
                    merged = np.hstack([best[rows], scores[better]])
                    named = np.hstack([chosen[rows], np.broadcast_to(new, (len(rows), len(new)))])
                    best[rows], chosen[rows] = largest(merged, named, count)
        if current is not None:
            yield from finished()

    entry = F.struct("id", "features")
    n_blocks = max(1, -(-users.count() // block))
    placed = users.select(entry.alias("entry"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("user_block"))
    packed = placed.groupBy("user_block").agg(F.collect_list("entry").alias("users"))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    ranged = items.withColumn("length", length).repartitionByRange(max(1, -(-items.count() // BLOCK)), F.desc("length"))
    blocks = ranged.groupBy(F.spark_partition_id().alias("item_block")).agg(F.collect_list(entry).alias("items"))
    blocks = stored(blocks, "item-blocks").orderBy("item_block")
    pairs = stored(packed, "user-blocks").repartition(n_blocks, "user_block").crossJoin(F.broadcast(blocks))
    return pairs.select("user_block", "users", "items").mapInArrow(score, "user int, item int, score float")


def largest(scores: np.ndarray, items: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest scores of every row, in any order, with their items."""
    if scores.shape[1] <= count:
        return scores, items
    places = np.argpartition(scores, -count, axis=1)[:, -count:]
    return np.take_along_axis(scores, places, 1), np.take_along_axis(items, places, 1)


def recommend_unseen(model: ALSModel, activity: DataFrame, per_user: int = PER_USER) -> DataFrame:
    """``user, item, score, rank``: each user's best items among those without activity.

    A user with n known items finds the best others among the best
    ``per_user + n`` of all. Users are grouped by n, so that a very active
    account does not lengthen the lists of the others.
    """
    known = activity.groupBy("user").agg(F.count(F.lit(1)).alias("known"))
    most = known.agg(F.max("known")).first()[0] or 0
    lists, low, high = [], 0, GROUP_FACTOR
    while low < most:
        group = known.where((F.col("known") > low) & (F.col("known") <= high))
        users = model.userFactors.join(group.select(F.col("user").alias("id")), "id")
        lists.append(best_items(users, model.itemFactors, per_user + min(high, most)))
        low, high = high, high * GROUP_FACTOR
    if not lists:
        return activity.selectExpr("user", "item", "0D score", "0 rank").limit(0)
    unseen = reduce(DataFrame.union, lists).toDF("user", "item", "score").join(activity, ["user", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return unseen.select("user", "item", F.col("score").cast("double"), rank.alias("rank")).where(F.col("rank") <= per_user)


def recommend_repos(events: DataFrame, seed: int = 42) -> DataFrame:
    """``login, rank, repo_id, repo_name, score``: ten repositories per user, the best first."""
    spark = events.sparkSession
    counts = spark.read.parquet(write_parquet(repo_activity(events), scratch_path(spark, "repo-activity")))
    users = numbered(counts.select("login").distinct(), "user")
    repos = numbered(counts.groupBy("repo_id").agg(F.max("repo_name").alias("repo_name")), "item")
    pairs = counts.select("login", "repo_id", "events").join(users, "login").join(repos.select("repo_id", "item"), "repo_id")
    pairs = pairs.select("user", "item", F.col("events").cast("float").alias("events"))
    activity = spark.read.parquet(write_parquet(pairs, scratch_path(spark, "repo-preferences")))
    if activity.isEmpty():
        return counts.selectExpr("login", "0 rank", "repo_id", "repo_name", "0D score")
    best = recommend_unseen(fit_preferences(activity, seed), activity)
    return best.join(users, "user").join(repos, "item").select("login", "rank", "repo_id", "repo_name", "score")


def repo_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten repositories for every user among those they have not been active in."""
    return recommend_repos(read_events(spark, table_path(tables_dir, EVENTS_TABLE)))
