"""Finds the sequences of actions that many users go through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.functions.events import refine_event_type
from eventlearn.operators.events import distinct_events
from eventlearn.plans.activity import REFINED_TYPE_SQL, load_events
from eventlearn.sources.sinks import stored


def next_steps(steps: DataFrame, actions: list[str]) -> DataFrame:
    """``login, at, next`` with the time of the user's next step of each action after every step, null where none follows.

    Looked up within a day first, and then in the first steps of later days,
    so the days of a very active user are worked on apart.
    """
    first_of = [F.when(F.col("action") == action, F.col("at")) for action in actions]
    so_far = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("login", "day").orderBy(F.desc("at")).rowsBetween(*so_far)
    later = Window.partitionBy("login").orderBy(F.desc("day")).rowsBetween(*so_far)

    def last_seen(value: Column, window) -> Column:
        # Rows come latest first, so the one seen last is the nearest in time.
        return F.last(value, ignorenulls=True).over(window)

    days = steps.groupBy("login", "day").agg(*(F.min(at).alias(f"first_{i}") for i, at in enumerate(first_of)))
    days = days.select("login", "day", *(last_seen(F.col(f"first_{i}"), later).alias(f"later_{i}") for i in range(len(actions))))
    today = steps.select("login", "day", "at", *(last_seen(at, inside).alias(f"today_{i}") for i, at in enumerate(first_of)))
    nearest = F.array(*(F.coalesce(f"today_{i}", f"later_{i}") for i in range(len(actions))))
    return today.join(days, ["login", "day"]).select("login", "at", nearest.alias("next"))


def in_order(steps: DataFrame) -> DataFrame:
    """The steps with `at` as a number that rises with the user's steps, much smaller than the time and id it stands for.

    Steps are numbered within a day, and each day begins where the one before ended.
    """
    days = steps.groupBy("login", "day").agg(F.count(F.lit(1)).alias("steps"))
    earlier = Window.partitionBy("login").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("login", "day", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("login", "day").orderBy("at"))
    numbered = steps.withColumn("place", inside).join(days, ["login", "day"])
    return numbered.select("login", "action", "day", (F.col("before") + F.col("place")).alias("at"))


def frequent_patterns(events: DataFrame, least_share: float = 0.25) -> DataFrame:
    """``pattern, users`` for every list of actions that at least `least_share` of all users take in that order.

    `events` has the columns login, action, created_at and event_id, each event
    once; rows without a login are left out. Other steps may lie between those
    of a pattern.

    Patterns grow by one action at a time. For every user who has a pattern, only
    the time at which it is first complete is kept, and the next steps from there
    say which longer ones the user has. So no user's steps are ever gathered in one row.
    """
    spark = events.sparkSession
    known = events.where("login is not null")
    least = known.select("login").distinct().count() * least_share
    at = F.struct("created_at", "event_id").alias("at")
    dated = known.select("login", "action", F.floor(F.unix_seconds("created_at") / 86_400).alias("day"), at)
    steps = stored(in_order(stored(dated, "dated-steps")), "steps")
    begun = steps.groupBy("login", "action").agg(F.min("at").alias("at"))
    usual = begun.groupBy("action").count().where(F.col("count") >= least)
    # Few actions can each be shared by so many users.
    actions = sorted(row.action for row in usual.collect())
    if not actions:
        return spark.createDataFrame([], "pattern array<string>, users bigint")
    steps = steps.where(F.col("action").isin(actions))
    following = stored(next_steps(steps, actions), "next-steps")
    names = F.array(*map(F.lit, actions))

    reached = begun.where(F.col("action").isin(actions)).select("login", F.array("action").alias("pattern"), "at")
    found = []
    while True:
        reached = stored(reached, "patterns-reached")
        counts = stored(reached.groupBy("pattern").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least), "patterns")
        if not counts.take(1):
            break
        found.append(counts)
        longer = reached.join(counts.select("pattern"), "pattern", "left_semi").join(following, ["login", "at"])
        longer = longer.select("login", "pattern", F.posexplode("next").alias("place", "at")).where("at is not null")
        reached = longer.select("login", F.concat("pattern", F.array(names[F.col("place")])).alias("pattern"), "at")
    patterns = found[0]
    for counts in found[1:]:
        patterns = patterns.unionByName(counts)
    return patterns


def user_event_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences of refined event types that at least a quarter of all users go through."""
    events = distinct_events(load_events(spark, tables_dir))
    return frequent_patterns(
        events.select(F.col("actor.login").alias("login"), refine_event_type().alias("action"), "created_at", "event_id")
    )


# The same result stated in SQL over the same tables (DuckDB dialect).

USER_EVENT_PATTERNS_SQL = f"""
WITH RECURSIVE
steps AS (SELECT login, action, row_number() OVER (PARTITION BY login ORDER BY created_at, event_id) AS place
          FROM (SELECT DISTINCT ON (event_id) actor.login AS login, {REFINED_TYPE_SQL} AS action, created_at, event_id
                FROM repo_events) WHERE login IS NOT NULL),
least AS (SELECT count(DISTINCT login) / 4 AS users FROM steps),
reached AS (
    SELECT login, [action] AS pattern, min(place) AS place, count(*) OVER (PARTITION BY action) AS users
    FROM steps GROUP BY login, action
    UNION ALL
    SELECT login, pattern, place, count(*) OVER (PARTITION BY pattern) AS users
    FROM (SELECT r.login, list_append(r.pattern, s.action) AS pattern, min(s.place) AS place
          FROM reached r JOIN steps s ON s.login = r.login AND s.place > r.place
          WHERE r.users >= (SELECT users FROM least) GROUP BY r.login, r.pattern, s.action))
SELECT pattern, count(*) AS users FROM reached GROUP BY pattern HAVING count(*) >= (SELECT users FROM least)
"""
