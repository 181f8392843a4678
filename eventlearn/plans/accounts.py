"""Reports on single accounts: working sessions, login histories and active users over time.

One automation account can make a large part of all events. So every job
first reduces the events within short stretches of time, and only what is left,
a few rows for each account and stretch, is put in order per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.operators.events import distinct_events
from eventlearn.plans.activity import load_events
from eventlearn.sources.sinks import stored

DAY_SECONDS, HOUR_SECONDS = 86_400, 3_600
# Active users are reported over ranges of so many days, each ending with the reported day.
RANGES = (1, 7, 30)


def split_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The sessions of every user; a session ends where more than `gap_minutes` pass without an event.

    `events` has the columns login, created_at and repo_id, each event once. Two
    events in the same slot of `gap_minutes` always share a session, so slots,
    not events, are put in order.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("created_at")
    parts = (
        events.where("login is not null")
        .groupBy("login", F.floor(at / gap).alias("slot"), "repo_id")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events"))
    )
    order = Window.partitionBy("login").orderBy("slot")
    slots = parts.groupBy("login", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    started = slots.withColumn("start", F.when(begins, F.col("first")))
    started = started.select("login", "slot", F.last("start", ignorenulls=True).over(order).alias("session"))
    return (
        parts.join(started, ["login", "slot"])
        .groupBy("login", "session")
        .agg(
            F.timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("events").alias("events"),
            F.count_distinct("repo_id").alias("repos"),
        )
        .select("login", F.timestamp_micros("session").alias("session_start"), "session_end", "events", "repos")
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's working sessions, with their length, events and repositories."""
    events = distinct_events(load_events(spark, tables_dir))
    return split_sessions(events.select(F.col("actor.login").alias("login"), "created_at", F.col("repo.id").alias("repo_id")))


def login_versions(events: DataFrame) -> DataFrame:
    """The logins of every account in order, each valid until the next one.

    `events` has the columns actor_id, login, created_at and event_id, each
    event once. Unbroken runs of one login are found within hours first, and
    then joined over the hours.
    """
    known = events.where("actor_id is not null and login is not null")
    known = known.withColumn("hour", F.floor(F.unix_seconds("created_at") / HOUR_SECONDS))

    def number_runs(rows: DataFrame, window) -> DataFrame:
        changed = F.coalesce((F.col("login") != F.lag("login").over(window)).cast("int"), F.lit(1))
        return rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(window))

    inside = number_runs(known, Window.partitionBy("actor_id", "hour").orderBy("created_at", "event_id"))
    parts = inside.groupBy("actor_id", "hour", "run", "login").agg(
        F.min("created_at").alias("valid_from"), F.count(F.lit(1)).alias("events")
    )
    parts = parts.withColumnRenamed("run", "hour_run")
    joined = number_runs(parts, Window.partitionBy("actor_id").orderBy("hour", "hour_run"))
    versions = joined.groupBy("actor_id", F.col("run").cast("int").alias("version"), "login").agg(
        F.min("valid_from").alias("valid_from"), F.sum("events").alias("events")
    )
    following = F.lead("valid_from").over(Window.partitionBy("actor_id").orderBy("version"))
    return versions.select("actor_id", "version", "login", "valid_from", following.alias("valid_to"), "events")


def actor_login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which login each account used from when to when."""
    events = distinct_events(load_events(spark, tables_dir))
    return login_versions(
        events.select(F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("login"), "created_at", "event_id")
    )


def daily_user_sketches(events: DataFrame, lg_size: int = 14) -> DataFrame:
    """One summary per UTC day from which the users of any range of days can be estimated.

    The summary is a HyperLogLog sketch with 2 ** `lg_size` registers, about
    0.8 % standard error at the default. It takes no part in it how often a user occurs.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / DAY_SECONDS).cast("int"))
    return events.groupBy(day.alias("day")).agg(F.hll_sketch_agg("actor.login", lg_size).alias("users"))


def users_by_range(sketches: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Estimated users per day and range of days ending with it, from the first day of the sketches to their last."""
    days = sketches.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # A day counts in its own range and in those of the days after it.
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age")
    spread = sketches.select(F.col("day").alias("past"), "users", ages)
    spread = spread.select(F.date_add("past", F.col("age")).alias("day"), "users", "age")
    merged = spread.groupBy("day").agg(
        *(F.hll_union_agg(F.when(F.col("age") < n, F.col("users"))).alias(f"users_{n}d") for n in ranges)
    )
    counts = (F.coalesce(F.hll_sketch_estimate(f"users_{n}d"), F.lit(0)).alias(f"users_{n}d") for n in ranges)
    return days.join(merged, "day", "left").select("day", *counts)


def active_users_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily, weekly and monthly active users, from one stored summary per day."""
    return users_by_range(stored(daily_user_sketches(load_events(spark, tables_dir)), "daily-users"))


# The same results stated in SQL over the same tables (DuckDB dialect).

EACH_EVENT_ONCE_SQL = "SELECT DISTINCT ON (event_id) * FROM repo_events"

USER_SESSIONS_SQL = f"""
WITH events AS (SELECT actor.login AS login, created_at, event_id, repo.id AS repo_id
                FROM ({EACH_EVENT_ONCE_SQL}) WHERE actor.login IS NOT NULL),
     gaps AS (SELECT *, created_at - lag(created_at) OVER (PARTITION BY login ORDER BY created_at, event_id) AS gap
              FROM events),
     numbered AS (SELECT *, count(CASE WHEN gap IS NULL OR gap > INTERVAL 30 MINUTES THEN 1 END)
                    OVER (PARTITION BY login ORDER BY created_at, event_id) AS session FROM gaps)
SELECT login, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS events, count(DISTINCT repo_id) AS repos
FROM numbered GROUP BY login, session
"""

ACTOR_LOGIN_HISTORY_SQL = f"""
WITH events AS (SELECT actor.id AS actor_id, actor.login AS login, created_at, event_id
                FROM ({EACH_EVENT_ONCE_SQL}) WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL),
     marked AS (SELECT *, coalesce(login <> lag(login) OVER (PARTITION BY actor_id ORDER BY created_at, event_id), true)
                  AS changed FROM events),
     numbered AS (SELECT *, count(CASE WHEN changed THEN 1 END)
                    OVER (PARTITION BY actor_id ORDER BY created_at, event_id) AS version FROM marked),
     runs AS (SELECT actor_id, CAST(version AS INTEGER) AS version, any_value(login) AS login,
                     min(created_at) AS valid_from, count(*) AS events FROM numbered GROUP BY 1, 2)
SELECT actor_id, version, login, valid_from,
       lead(valid_from) OVER (PARTITION BY actor_id ORDER BY version) AS valid_to, events
FROM runs
"""
