"""Mixes the sources of a corpus to target weights.

1. Targets: the sources share the words of the mix by weight, but none gives
   more than `most_repeats` times what it has; what that leaves over is shared
   again by weight.
2. Schedule: the mix is a row of slots, each for one block of words. Slot i has
   the point of the van der Corput sequence for i, its binary digits read
   backwards, and goes to the source whose part of the cumulative targets holds
   that point. So every stretch of the mix, however short, comes close to the
   targets. Slots whose point lies past the last source stay empty.
3. Blocks: the documents of a source, shuffled by a hash of their id, form one
   stream that starts again at its end, cut into blocks of equal length. The
   n-th slot of a source takes its n-th block, so a source is read through
   before any of it repeats.

A document is counted by its words, runs of anything but ASCII white space. Null
and empty texts are in no block. Rows are taken as they come, repeated ones
too, and documents without a source form a source of their own. Only the
hash decides the order, so a second run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.batches import read_table
from eventlearn.llm.components import store
from eventlearn.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]++"


def count_words(docs: DataFrame) -> DataFrame:
    """The id, source and number of words of every document; `group` names the source and is never null."""
    return docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def share_words(sources: DataFrame, most_repeats: int) -> DataFrame:
    """The sources (with `source_size` and `weight`) with their `target`.

    The targets are `level` times the weight wherever a source has enough. Each
    turn finds the sources that have not, and raises the level for the others.
    """
    most, level, full = F.col("source_size") * most_repeats, 0.0, None
    while True:
        is_full = most <= level * F.col("weight")
        words, fixed, weight, n_full = sources.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(is_full, most)), F.lit(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
            F.count_if(is_full),
        ).first()
        if n_full == full or not weight:
            return sources.withColumn("target", F.least(most.cast("double"), level * F.col("weight")))
        level, full = (words - fixed) / float(weight), n_full


def earlier_slots(point: Column, first: Column, end: Column, bits: int) -> Column:
    """How many of the points from `first` to before `end` have a slot before that of `point`.

    An earlier slot has, after some digits in common, a zero where this one has
    a one. The points of these slots lie at equal distances, so they are counted
    without listing them.
    """

    def count(total: Column, half: Column) -> Column:
        start = point % half
        below = [F.floor((edge - start + half * 2 - 1) / (half * 2)).cast("long") for edge in (first, end)]
        return total + F.when(point.bitwiseAND(half) != 0, below[1] - below[0]).otherwise(0)

    halves = F.array(*(F.lit(2**bit).cast("long") for bit in range(bits)))
    return F.aggregate(halves, F.lit(0).cast("long"), count)


def schedule(sources: DataFrame, bits: int, run: int = 4096) -> DataFrame:
    """The slots of every source, numbered within it by `rank`.

    `sources` has the first point of each source and its number of blocks.
    Points are listed in runs, so those of a large source are dealt out.
    """
    end = F.col("first_point") + F.col("blocks")
    runs = sources.where("blocks > 0").select(
        "group", "first_point", end.alias("end"), F.explode(F.sequence("first_point", end - 1, F.lit(run).cast("long"))).alias("start")
    )
    last = F.least(F.col("start") + run, F.col("end")) - 1
    points = runs.repartition("group", "start").withColumn("point", F.explode(F.sequence("start", last)))
    backwards = F.reverse(F.lpad(F.bin("point"), bits, "0"))
    return points.select(
        "group",
        F.conv(backwards, 2, 10).cast("long").alias("slot"),
        earlier_slots(F.col("point"), F.col("first_point"), F.col("end"), bits).alias("rank"),
    )


def cut_blocks(stream: DataFrame, block_words: int) -> DataFrame:
    """The parts of documents that the blocks of each source are made of.

    `stream` has for every document the words before it in its source, the
    source's size and its target in whole words (`quota`).
    """
    rounds = F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(quota - 1) div source_size")))
    turns = stream.where("size > 0 and quota > 0").withColumn("round", rounds)
    turns = turns.withColumn("start", F.col("round") * F.col("source_size") + F.col("before"))
    turns = turns.withColumn("end", F.least(F.col("start") + F.col("size"), F.col("quota"))).where("start < end")
    ranks = F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}")))
    parts = turns.withColumn("rank", ranks)
    first = F.greatest(F.col("start"), F.col("rank") * block_words)
    past = F.least(F.col("end"), (F.col("rank") + 1) * block_words)
    return parts.select("group", "rank", "row", "doc_id", (first - F.col("start")).alias("first_word"), (past - first).alias("n_words"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, *, most_repeats: int = 3, block_words: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's size and target, and the mix itself.

    `sizes` comes from `count_words`, and `weights` gives every group a weight
    above zero. The mix has a row for every part of a document in it: the slot,
    the document (`row` and `doc_id`), its first word there and the number of words.
    """
    stream = sizes.withColumn("shuffled", F.xxhash64("doc_id"))
    stream = store(running_totals(stream, "group", ["shuffled", "doc_id", "size"], "size"), "stream")
    totals = stream.groupBy("group").agg(F.first("total").alias("source_size"))
    shared = share_words(store(totals.join(weights, "group"), "sources"), most_repeats)
    quotas = shared.withColumn("quota", F.round("target").cast("long")).withColumn("all", F.lit(""))
    quotas = quotas.withColumn("blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}"))
    placed = running_totals(quotas, "all", ["group"], "blocks")
    sources = store(placed.withColumnRenamed("before", "first_point").drop("row"), "targets")
    n_points = sources.agg(F.max("total")).first()[0] or 0
    slots = schedule(sources, max(n_points - 1, 1).bit_length())
    rows = stream.drop("total").join(sources.select("group", "source_size", "target", "quota"), "group")
    return rows, cut_blocks(rows, block_words).join(slots, ["group", "rank"])


def rotating_weights(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights dealt out in turn to the sources by name, the one without a name last."""
    names = sizes.select("group").distinct().select(
        "group", (F.col("group") == "").alias("unnamed"), F.lit(1).alias("one"), F.lit("").alias("all")
    )
    ranked = running_totals(names, "all", ["unnamed", "group"], "one")
    turn = (F.col("before") % len(weights) + 1).cast("int")
    return ranked.select("group", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    sizes = store(count_words(read_table(spark, tables_dir, "documents")), "sizes")
    rows, mix = plan_mix(sizes, rotating_weights(sizes))
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
