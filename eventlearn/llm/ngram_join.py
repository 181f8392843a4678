"""Groups documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

The sets are put in one global order, rare shingles first, and two similar
sets must then share one of their first shingles (about a quarter of each).
These first shingles are the upper nodes of a prefix tree over all sets, dealt
out by node:

* sets that are equal count as one from the start;
* at a node that two sets reach, they are a candidate pair unless the lengths
  left below the node rule the similarity out;
* at a node that more sets reach, each is first paired with a few of them only;
  once these pairs are checked and connected, the node is visited again for the
  sets that are still in different groups, and those are all compared.

So no link between groups is missed, and a large group of copies costs a few
pairs for each copy, not one for each pair of copies. The sets of a node that
very many sets reach are dealt out over all tasks.

Texts are large, so few of them travel. Every set has a sketch of about a bit
for each shingle, which tells at least how many shingles two sets do not share,
and pairs that it rules out are dropped. Of the others, each set is first
checked against the one that looks closest, on the whole texts. Then only pairs
that are still in different groups are left to check.

Null texts and texts without words have an empty set and form groups of their
own. Rows that share an id are told apart by their texts. Columns other than the
id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.batches import each_text, id_and_text, key_runs, number_copies, read_table
from eventlearn.llm.components import connect, store
from eventlearn.llm.shingles import runs, shingle_set

# A side of a join is broadcast up to so many rows (at most 32 bytes of values each).
BROADCAST_IDS = 1_000_000
# At a node with many sets, each is first compared with so many of them.
HUBS = 16
# A node that more sets reach is spread over several tasks.
NODE_SETS = 10_000
# So many texts are compared with one other in a row.
PART_PAIRS = 1_000
SURVEY = "doc_id long, text_hash long, n_shingles long, signature long, sketch array<long>, token long, times long"
NODES = "token long, signature long, size int, place int, spread boolean"


def signature(hashes: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's hashes falls on each bit, for 1 to 2 bits per hash, in words of 64.

    Shingles that two sets share cancel out when their sketches are combined by
    exclusive or, so the bits left are at most as many as the other shingles.
    """
    bits = max(64, 1 << max(len(hashes) - 1, 0).bit_length())
    counts = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def survey(texts: DataFrame) -> DataFrame:
    """Per document size, signature and sketch of its set, and per batch the shingles that several sets share."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in each_text(batch["text"])]
            distinct = {signature(hashes): hashes for hashes in sets}
            tokens = np.sort(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]))
            starts = runs(tokens)
            times = np.diff(starts, append=len(tokens))
            tokens, times = tokens[starts][times > 1].view(np.int64), times[times > 1]
            nothing, none = pa.nulls(len(tokens), pa.int64()), pa.nulls(len(sets), pa.int64())
            sketches = pa.array([sketch(hashes) for hashes in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.chunked_array([batch["doc_id"], nothing]).combine_chunks(),
                    pa.chunked_array([batch["text_hash"], nothing]).combine_chunks(),
                    pa.chunked_array([pa.array(map(len, sets), pa.int64()), nothing]).combine_chunks(),
                    pa.chunked_array([pa.array(map(signature, sets), pa.int64()), nothing]).combine_chunks(),
                    pa.chunked_array([sketches, pa.nulls(len(tokens), sketches.type)]).combine_chunks(),
                    pa.chunked_array([none, pa.array(tokens)]).combine_chunks(),
                    pa.chunked_array([none, pa.array(times, pa.int64())]).combine_chunks(),
                ],
                [field.split()[0] for field in SURVEY.split(", ")],
            )

    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(scan, SURVEY)


def frequent_tokens(surveyed: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, most frequent first, and how many sets were seen to have them.

    They only shape the global order, so the limit on their number changes
    the work, never the result.
    """
    counts = surveyed.where("token is not null").groupBy("token").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "token").limit(limit).select("token", "times").toArrow()
    return top["token"].to_numpy().view(np.uint64), top["times"].to_numpy()


def first_nodes(texts: DataFrame, frequent: np.ndarray, n_spread: int) -> DataFrame:
    """The first shingles of every set in the global order, as many as similar sets must share one of.

    Those among the `n_spread` most frequent ones are marked as `spread`.
    """
    order = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[order], order))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            tokens, names, sizes, usual, seen = [], [], [], [], set()
            for text in each_text(batch["text"]):
                hashes = shingle_set(text)
                name, size = signature(hashes), len(hashes)
                if not size or name in seen:
                    continue
                seen.add(name)
                n_usual = size
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    common = known[at] == hashes
                    last = hashes[common][np.argsort(-rank[at[common]])]
                    hashes = np.concatenate([hashes[~common], last])
                    n_usual -= np.count_nonzero(rank[at[common]] < n_spread)
                tokens.append(hashes[: size // 4 + 1])
                names.append(name)
                sizes.append(size)
                usual.append(n_usual)
            if tokens:
                lengths = np.array([*map(len, tokens)])
                starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
                place = np.arange(lengths.sum()) - starts
                columns = [
                    np.concatenate(tokens).view(np.int64),
                    np.repeat(np.array(names, np.int64), lengths),
                    np.repeat(np.array(sizes, np.int32), lengths),
                    place.astype(np.int32),
                    place >= np.repeat(usual, lengths),
                ]
                fields = ["token", "signature", "size", "place", "spread"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], fields)

    return texts.mapInArrow(scan, NODES)


def may_link(size_a, place_a, size_b, place_b):
    """Whether sets that first meet at these places can still share enough: 7 times the overlap is 3 times both sizes."""
    least = 3 * (size_a + size_b)
    return (7 * (size_a - place_a) >= least) & (7 * (size_b - place_b) >= least)


def visit_nodes(nodes: DataFrame) -> DataFrame:
    """Candidate pairs of each node; rows of nodes with more than two sets come back as well, without b.

    Of a spread node only its rows come back, each set once; `pair_with_hubs` pairs them.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in key_runs(batches, ["token", "size", "signature", "place", "spread"]):
            token, name = columns[0], columns[2]
            fresh = np.concatenate([[True], (token[1:] != token[:-1]) | (name[1:] != name[:-1])])
            token, size, name, place, spread = (column[fresh] for column in columns)
            starts = runs(token)
            sizes = np.diff(starts, append=len(token))
            # The sets with the smallest signatures are mostly the same at every node that copies share.
            position, hub = np.arange(len(token)), np.repeat(starts, sizes)
            first, second = [], []
            for _ in range(HUBS):
                at = np.flatnonzero((hub < position) & ~spread)
                at = at[may_link(size[at], place[at], size[hub[at]], place[hub[at]])]
                first.append(hub[at])
                second.append(at)
                hub = hub + 1
            first, second = np.concatenate(first), np.concatenate(second)
            many = (np.repeat(sizes, sizes) > 2) | spread
            count, kept = len(first), int(many.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([name[second], name[many]])),
                    pa.concat_arrays([pa.array(name[first]), pa.nulls(kept, pa.int64())]),
                    pa.concat_arrays([pa.nulls(count, pa.int64()), pa.array(token[many])]),
                    pa.array(np.concatenate([size[second], size[many]])),
                    pa.array(np.concatenate([place[second], place[many]])),
                    pa.array(np.concatenate([spread[second], spread[many]])),
                ],
                ["a", "b", "token", "size", "place", "spread"],
            )

    # All rows of a set at spread nodes meet in one task, so its pairs, much the same at each node, are reduced there.
    dealt = nodes.repartition(F.when(F.col("spread"), F.col("signature")).otherwise(F.col("token")))
    ordered = dealt.sortWithinPartitions("token", "signature")
    return ordered.mapInArrow(visit, "a long, b long, token long, size int, place int, spread boolean")


def pair_with_hubs(rows: DataFrame) -> DataFrame:
    """Candidate pairs of the sets at spread nodes with the smallest signatures there."""
    rank = F.row_number().over(Window.partitionBy("token").orderBy("a"))
    hubs = rows.withColumn("rank", rank).where(F.col("rank") <= HUBS)
    hubs = hubs.select("token", F.col("a").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"))
    linkable = may_link(F.col("size"), F.col("place"), F.col("size_b"), F.col("place_b"))
    return rows.drop("b").join(F.broadcast(hubs), "token").where((F.col("b") < F.col("a")) & linkable).select("a", "b")


def compare_groups(nodes: DataFrame, node_sets: int = NODE_SETS) -> DataFrame:
    """All pairs of sets at a node that are in different groups and may still link.

    `nodes` has the number of sets of every row's node (`n_sets`) and the
    smallest group there (`low`). A node is cut into parts of about `node_sets`
    sets. The sets outside its smallest group, which is that of most copies,
    go to every part and meet the sets of smaller groups there.

    The shingles left below a node bound the size of the sets that a set may
    still link with. So sets meet by classes of size, each about a tenth wider
    than the one before, and sets of sizes that rule each other out never do.
    """
    parts = F.ceil(F.col("n_sets") / node_sets)

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) * 10)

    here = nodes.select(
        "token", F.pmod("a", parts).alias("part"), size_class(F.col("size")).alias("class"), "a", "size", "place", "component"
    )
    smallest = F.ceil(F.col("size") * 3 / 4)
    largest = F.least(F.floor(7 * (F.col("size") - F.col("place")) / 3) - F.col("size"), F.floor(F.col("size") * 4 / 3))
    others = nodes.where("component != low").where(largest >= smallest).select(
        "token",
        F.explode(F.sequence(size_class(smallest), size_class(largest))).alias("class"),
        "n_sets",
        "a",
        "size",
        "place",
        "component",
    )
    others = others.select(
        "token",
        "class",
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
        *(F.col(name).alias(f"{name}_b") for name in ("a", "size", "place", "component")),
    )
    linkable = may_link(F.col("size"), F.col("place"), F.col("size_b"), F.col("place_b"))
    met = here.join(others, ["token", "part", "class"]).where((F.col("component") < F.col("component_b")) & linkable)
    return met.select("a", F.col("a_b").alias("b"))


def bits_apart(sketch_a: Column, sketch_b: Column) -> Column:
    """How many shingles two sets at least do not share, for sets of which neither is twice as large as the other."""

    def differ(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    def fold(words: Column, length: Column) -> Column:
        halves = F.zip_with(F.slice(words, 1, length), F.slice(words, length + 1, length), differ)
        return F.when(F.size(words) > length, halves).otherwise(words)

    length = F.least(F.size(sketch_a), F.size(sketch_b))
    words = F.zip_with(fold(sketch_a, length), fold(sketch_b, length), differ)
    return F.aggregate(words, F.lit(0), lambda total, word: total + F.bit_count(word))


def drop_distant(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs that may be similar by their sketches, with the bits by which these differ (`apart`)."""
    sets = members.where("n_shingles > 0").dropDuplicates(["signature"])
    for name in ("a", "b"):
        side = sets.select(
            F.col("signature").alias(name),
            F.col("n_shingles").alias(f"size_{name}"),
            F.col("sketch").alias(f"sketch_{name}"),
        )
        pairs = pairs.join(side, name)
    measured = pairs.withColumn("apart", bits_apart(F.col("sketch_a"), F.col("sketch_b")))
    return measured.where("7 * apart <= size_a + size_b").select("a", "b", "apart")


def in_different_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of sets that no links connect yet; `groups` is a result of `connect`."""
    for name in ("a", "b"):
        side = groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
        pairs = pairs.join(side, name, "left").withColumn(f"group_{name}", F.coalesce(f"group_{name}", name))
    return pairs.where("group_a != group_b").drop("group_a", "group_b")


def beside_texts(ids: DataFrame) -> DataFrame:
    """A stored table of ids, to be joined with texts: broadcast if it is small, so that the texts stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def check_pairs(pairs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs of signatures whose sets are similar, checked on one text of each.

    The pairs of a set b are cut into parts. Its text goes to each part once,
    and is compared there with that of every a, one text at a time. Texts are
    fetched by id; one that belongs to another row with the same id shows by
    its signature.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ours = None, None
        for batch in batches:
            similar = []
            names = zip(batch["b"].to_pylist(), batch["signature"].to_pylist(), strict=True)
            for (b, name), text in zip(names, each_text(batch["text"]), strict=True):
                theirs = shingle_set(text)
                if signature(theirs) != name:
                    continue
                if name == b:
                    known, ours = b, theirs
                elif known == b:
                    shared = len(np.intersect1d(ours, theirs, assume_unique=True))
                    if 7 * shared >= 3 * (len(ours) + len(theirs)):
                        similar.append((name, b))
            links = np.array(similar, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PART_PAIRS).alias("parts"))
    dealt = pairs.join(parts, "b").select("b", F.pmod("a", "parts").alias("part"), F.col("a").alias("signature"))
    hubs = dealt.select("b", "part", F.col("b").alias("signature")).distinct()
    ids = members.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    wanted = store(dealt.unionByName(hubs).join(ids, "signature"), "wanted")
    found = texts.join(beside_texts(wanted), "doc_id").select("b", "part", "signature", "text")
    ordered = found.repartition("b", "part").sortWithinPartitions("b", "part", F.col("signature") != F.col("b"))
    return ordered.mapInArrow(check, "a long, b long")


def find_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_frequent: int = 1_000_000,
    node_sets: int = NODE_SETS,
) -> DataFrame:
    """Per row the id, a hash of the text, the size of the shingle set, and the id and hash that stand for its group.

    The work at a shingle that more than about `node_sets` sets share is spread over several tasks.
    """
    texts = id_and_text(docs, id_column, text_column)
    surveyed = store(survey(texts), "survey")
    members = surveyed.where("doc_id is not null").drop("token", "times")
    if members.groupBy("doc_id").count().where("count > 1").take(1):
        texts = texts.distinct()  # a row that occurs many times is fetched once
    frequent, times = frequent_tokens(surveyed, max_frequent)
    # The hubs of all spread nodes are broadcast.
    n_spread = min(int(np.count_nonzero(times > node_sets)), BROADCAST_IDS // HUBS)
    visited = store(visit_nodes(first_nodes(texts, frequent, n_spread)), "nodes")
    pairs = visited.where("b is not null").select("a", "b")
    if n_spread:
        pairs = pairs.unionByName(pair_with_hubs(visited.where("spread")))
    pairs = store(drop_distant(pairs.distinct(), members), "pairs")
    closest = store(pairs.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best")).select("a", "best.b"), "pairs")
    links = store(check_pairs(closest, texts, members), "links", batch_bytes="4m")
    groups = connect(links)
    others = pairs.select("a", "b").join(closest, ["a", "b"], "left_anti")
    others = store(in_different_groups(others, groups), "pairs")
    if others.take(1):
        links = links.unionByName(store(check_pairs(others, texts, members), "links", batch_bytes="4m"))
        groups = connect(links)

    # Visit the nodes again whose sets are not all in one group.
    open_nodes = (
        visited.where("b is null")
        .join(groups.withColumnRenamed("node", "a"), "a", "left")
        .withColumn("component", F.coalesce("component", "a"))
        .drop("b", "spread")
    )
    mixed = open_nodes.groupBy("token").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min("size").alias("least"),
        F.count("*").alias("n_sets"),
    )
    # Sets that could only link with smaller ones than the node has are left out.
    possible = open_nodes.join(mixed.where("low != high").drop("high"), "token").where(
        "7 * (size - place) >= 3 * (size + least)"
    )
    again = store(possible.drop("least"), "open-nodes")
    checked = compare_groups(again, node_sets).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    more = store(drop_distant(checked, members).select("a", "b"), "pairs")
    if more.take(1):
        more_links = store(check_pairs(more, texts, members), "links", batch_bytes="4m")
        groups = connect(links.unionByName(more_links))

    named = members.join(groups.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "signature"))
    )
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min(row).alias("first"))
    return named.join(smallest, "component", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("first.text_hash", "text_hash").alias("component_hash"),
    )


def group_similar(docs: DataFrame, **options) -> DataFrame:
    """The size of every document's shingle set and the smallest id that it is linked with, over any number of links.

    `options` are those of `find_groups`.
    """
    return find_groups(docs, **options).select("doc_id", "n_shingles", "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Rows that share both id and text are one document, of which one row stays.
    """
    others = find_groups(docs).where("doc_id != component_id or text_hash != component_hash")
    # Written first, so that their number is known when the join is planned.
    others = store(others.select("doc_id", "text_hash").distinct(), "copies")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("binary")).alias("text_hash"),
        F.struct(*docs.columns).alias("row"),
    )
    numbered = number_copies(rows, "doc_id", Window.partitionBy("doc_id", "text_hash").orderBy("doc_id"))
    return numbered.where("copy = 0").join(beside_texts(others), ["doc_id", "text_hash"], "left_anti").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_similar(read_table(spark, tables_dir, "documents"))
