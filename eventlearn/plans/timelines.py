"""Reports on issues and repositories over time: how long issues stay open, and unusually busy hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.operators.events import distinct_events
from eventlearn.plans.accounts import EACH_EVENT_ONCE_SQL
from eventlearn.plans.activity import EVENTS_TABLE, load_events
from eventlearn.sources import read_events, table_path
from eventlearn.sources.sinks import stored

HOUR_MICROS = 3_600_000_000


def open_spells(events: DataFrame) -> DataFrame:
    """Every stretch of time in which an issue was open.

    `events` has the columns repo_id, issue_number, action, created_at and
    event_id, each event once. An issue that is opened while it is open, or
    closed while it is not, stays as it is. So only the events at which the
    kind of action changes matter, and a spell is one of them and the next.
    """
    issue = Window.partitionBy("repo_id", "issue_number")
    order = issue.orderBy("created_at", "event_id")
    opens = F.col("action").isin("opened", "reopened")
    moves = (
        events.where("repo_id is not null and issue_number is not null")
        .where(opens | (F.col("action") == "closed"))
        .withColumn("opens", opens)
        .withColumn("was_open", F.coalesce(F.lag("opens").over(order), F.lit(False)))
        .where("opens != was_open")
    )
    return (
        moves.withColumn("closed_at", F.lead("created_at").over(order))
        .where("opens")
        .select(
            "repo_id",
            "issue_number",
            F.row_number().over(order).alias("spell"),
            F.col("created_at").alias("opened_at"),
            "closed_at",
        )
    )


def share_still_open(spells: DataFrame) -> DataFrame:
    """For each length, the estimated share of spells that last longer (Kaplan-Meier).

    `spells` has the columns length, in microseconds, and closed. Running
    spells count up to their length and no further. The running sums go over
    distinct lengths cut into ranges, so no task holds them all.
    """
    lengths = spells.groupBy("length").agg(F.count(F.lit(1)).alias("ended"), F.sum(F.col("closed").cast("long")).alias("n"))
    lengths = stored(
        lengths.repartitionByRange("length").withColumn("part", F.spark_partition_id()), "spell-lengths"
    )
    # Spells in the parts after this one are at risk throughout it.
    parts = lengths.groupBy("part").agg(F.sum("ended").alias("in_part"))
    every = Window.partitionBy(F.lit(0)).orderBy(F.desc("part"))
    later = parts.select("part", (F.sum("in_part").over(every) - F.col("in_part")).alias("later"))
    down = Window.partitionBy("part").orderBy(F.desc("length"))
    at_risk = lengths.join(later, "part").withColumn("at_risk", F.sum("ended").over(down) + F.col("later"))
    # The product is a sum of logarithms; it is 0 from the length on at which all that are left close.
    rates = stored(
        at_risk.select(
            "part",
            "length",
            F.when(F.col("n") < F.col("at_risk"), F.log1p(-F.col("n") / F.col("at_risk"))).otherwise(0.0).alias("log_rate"),
            (F.col("n") == F.col("at_risk")).cast("int").alias("none_left"),
        ),
        "closing-rates",
    )
    sums = rates.groupBy("part").agg(F.sum("log_rate").alias("rate_of_part"), F.max("none_left").alias("none_of_part"))
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(
        "part",
        F.coalesce(F.sum("rate_of_part").over(before), F.lit(0.0)).alias("earlier"),
        F.coalesce(F.max("none_of_part").over(before), F.lit(0)).alias("none_earlier"),
    )
    up = Window.partitionBy("part").orderBy("length")
    none_left = F.greatest(F.max("none_left").over(up), F.col("none_earlier")) == 1
    share = F.when(none_left, 0.0).otherwise(F.exp(F.sum("log_rate").over(up) + F.col("earlier")))
    return rates.join(earlier, "part").select("length", share.alias("open_share"))


def issue_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each issue stayed open, reopened ones again, and the share of issues open for longer."""
    log = read_events(spark, table_path(tables_dir, EVENTS_TABLE), full=True)
    events = distinct_events(log.where("type = 'IssuesEvent'")).select(
        F.col("repo.id").alias("repo_id"),
        F.col("payload.issue.number").alias("issue_number"),
        F.col("payload.action").alias("action"),
        "created_at",
        "event_id",
    )
    end = log.agg(F.max(F.unix_micros("created_at"))).first()[0]
    length = F.coalesce(F.unix_micros("closed_at"), F.lit(end).cast("long")) - F.unix_micros("opened_at")
    spells = stored(open_spells(events).withColumn("length", length), "spells")
    shares = share_still_open(spells.select("length", F.col("closed_at").isNotNull().alias("closed")))
    return spells.join(shares, "length").select(
        "repo_id",
        "issue_number",
        "spell",
        "opened_at",
        "closed_at",
        (F.col("length") / HOUR_MICROS).alias("hours"),
        "open_share",
    )


def median_with_zeros(values: Column, n_zeros: Column) -> Column:
    """The median of the sorted positive `values` and so many zeros before them."""
    total = F.size(values) + n_zeros

    def at(place: Column) -> Column:
        return F.coalesce(F.try_element_at(values, (F.greatest(place - n_zeros, F.lit(-1)) + 1).cast("int")), F.lit(0))

    def value(place: Column) -> Column:
        return F.when(place < n_zeros, F.lit(0)).otherwise(at(place))

    return (value(F.floor((total - 1) / 2)) + value(F.floor(total / 2))) / 2


def busy_hours(events: DataFrame, first_hour: int, last_hour: int, least_score: float = 3.0) -> DataFrame:
    """Hours in which a repository had far more events than it usually has at that time of day.

    `events` has the columns repo_id and hour (hours since 1970), each event once.
    The score is the distance from the median of all hours with the same hour of
    day, in units of their spread. Hours without events are counted, not
    made: a repository has rows only for the hours in which something happened.
    """
    counts = events.groupBy("repo_id", "hour").agg(F.count(F.lit(1)).alias("events"))
    slots = counts.groupBy("repo_id", (F.col("hour") % 24).alias("slot")).agg(
        F.sort_array(F.collect_list(F.struct("events", "hour"))).alias("hours")
    )
    # Hours of the log with this hour of day: multiples of 24 after it between the two ends.
    days = F.floor((F.lit(last_hour) - F.col("slot")) / 24) - F.floor((F.lit(first_hour) - 1 - F.col("slot")) / 24)
    slots = slots.withColumn("n_zeros", days - F.size("hours"))
    slots = slots.withColumn("expected", median_with_zeros(F.col("hours.events"), F.col("n_zeros")))
    distances = F.transform("hours.events", lambda n: F.abs(n - F.col("expected")))
    quiet = F.array_repeat(F.col("expected"), F.col("n_zeros").cast("int"))
    sorted_distances = F.sort_array(F.concat(distances, quiet))
    slots = slots.withColumn("spread", median_with_zeros(sorted_distances, F.lit(0)))
    scored = slots.select("repo_id", "expected", "spread", F.explode("hours").alias("busy")).select(
        "repo_id",
        F.timestamp_seconds(F.col("busy.hour") * 3600).alias("hour"),
        "busy.events",
        "expected",
        ((F.col("busy.events") - F.col("expected")) / F.greatest(F.lit(1.0), 1.4826 * F.col("spread"))).alias("score"),
    )
    return scored.where(F.col("score") >= least_score)


def repo_activity_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours in which a repository was far busier than usual at that time of day."""
    log = load_events(spark, tables_dir)
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    first, last = log.agg(F.min(hour), F.max(hour)).first()
    events = distinct_events(log.where("repo.id is not null")).select(F.col("repo.id").alias("repo_id"), hour.alias("hour"))
    return busy_hours(events, first or 0, last or 0)


# The same results stated in SQL over the same tables (DuckDB dialect).

ISSUE_RESOLUTION_TIMES_SQL = f"""
WITH RECURSIVE moves AS (
  SELECT repo.id AS repo_id, payload.issue.number AS issue_number, created_at, event_id,
         payload.action IN ('opened', 'reopened') AS opens
  FROM ({EACH_EVENT_ONCE_SQL})
  WHERE type = 'IssuesEvent' AND repo.id IS NOT NULL AND payload.issue.number IS NOT NULL
    AND payload.action IN ('opened', 'reopened', 'closed')),
marked AS (
  SELECT *, coalesce(lag(opens) OVER (PARTITION BY repo_id, issue_number ORDER BY created_at, event_id), false) AS was_open
  FROM moves),
spells AS (
  SELECT * FROM (
    SELECT repo_id, issue_number, opens, created_at AS opened_at,
           lead(created_at) OVER (PARTITION BY repo_id, issue_number ORDER BY created_at, event_id) AS closed_at,
           CAST(count(*) FILTER (opens) OVER (PARTITION BY repo_id, issue_number ORDER BY created_at, event_id) AS INTEGER) AS spell
    FROM marked WHERE opens <> was_open)
  WHERE opens),
timed AS (
  SELECT *, epoch_us(coalesce(closed_at, (SELECT max(created_at) FROM repo_events))) - epoch_us(opened_at) AS length FROM spells),
rates AS (
  SELECT length, count(closed_at) AS closed, sum(count(*)) OVER (ORDER BY length DESC) AS at_risk FROM timed GROUP BY length),
shares AS (
  SELECT length, product(1 - closed / at_risk) OVER (ORDER BY length) AS open_share FROM rates)
SELECT repo_id, issue_number, spell, opened_at, closed_at, length / 3600000000.0 AS hours, open_share
FROM timed JOIN shares USING (length)
"""

REPO_ACTIVITY_ANOMALIES_SQL = f"""
WITH counts AS (
  SELECT repo.id AS repo_id, date_trunc('hour', created_at) AS hour, count(*) AS events
  FROM ({EACH_EVENT_ONCE_SQL}) WHERE repo.id IS NOT NULL GROUP BY 1, 2),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(created_at)), date_trunc('hour', max(created_at)), INTERVAL 1 HOUR)) AS hour
  FROM repo_events),
filled AS (
  SELECT repo_id, hour, coalesce(events, 0) AS events
  FROM (SELECT DISTINCT repo_id FROM counts) CROSS JOIN hours LEFT JOIN counts USING (repo_id, hour)),
usual AS (
  SELECT *, median(events) OVER (PARTITION BY repo_id, hour(hour)) AS expected FROM filled),
spreads AS (
  SELECT *, median(abs(events - expected)) OVER (PARTITION BY repo_id, hour(hour)) AS spread FROM usual)
SELECT repo_id, hour, events, expected, (events - expected) / greatest(1, 1.4826 * spread) AS score
FROM spreads WHERE (events - expected) / greatest(1, 1.4826 * spread) >= 3
"""
