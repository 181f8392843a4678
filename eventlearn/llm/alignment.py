"""Aligns the tokens of two tokenizers, and counts which ids belong together.

A text is cut wherever a token of both ends at the same byte. The tokens of A
and B between two cuts form a group, and every A token of a group is linked with
every B token of it. A pair of ids counts the documents that hold it linked.

1. Every text is encoded once, and its groups are found for many texts at a
   time. Most groups are one token of A and the same bytes as one token of B;
   which B id that is, is known beforehand for each A id.
2. These pairs are counted in one vector per task, as long as A's vocabulary.
   Only the pairs of other groups are shuffled by pair.
3. Documents are scored by a table of the most frequent pairs, bounded in size,
   that goes to all tasks. Rarer pairs are joined with their counts; since none
   of them is frequent, none makes a hot key.

The bytes of the tokens have to give a blank and the text again, for A and for
B. Null and empty texts, and texts for which this fails, have no tokens: their
counts are zero and their groups an empty string. Rows are kept as they come; a
repeated row counts as a document of its own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.batches import as_bytes, id_and_text, read_table
from eventlearn.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from eventlearn.llm.components import store
from eventlearn.llm.shingles import runs

# Texts are handled so many at a time, or so many bytes, to bound the memory of their tokens.
FEW_TEXTS, FEW_BYTES = 500, 2_000_000
NOTHING = np.empty(0, np.int64)

Batches = Iterator[pa.RecordBatch]


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE definition, as ranks.

    Ranks are ids, so the ids have to follow the order of the merges.
    """
    model = json.loads(definition)["model"]
    byte = {character: value for value, character in enumerate(byte_characters())}
    merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    tokens = {*merged, *byte}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if token in tokens}
    return tiktoken.Encoding("given", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Tokens:
    """The bytes of both vocabularies; `same` holds for each A id the B id with the same bytes, or -1."""

    def __init__(self, a_definition: str, b_model: bytes):
        self.a = byte_level_encoding(a_definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [b""] * self.a.n_vocab
        for data in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(data)] = data
        self.b_bytes = [*map(self.piece_bytes, range(self.b.vocab_size()))]
        self.a_sizes, self.b_sizes = (np.array([*map(len, own)]) for own in (self.a_bytes, self.b_bytes))
        whole = {data: i for i, data in enumerate(self.b_bytes) if data and not self.b.is_byte(i)}
        self.same = np.array([whole.get(data, -1) for data in self.a_bytes])
        # Every id as text, followed by each of the marks that may come after it.
        self.marked = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def piece_bytes(self, b_id: int) -> bytes:
        if self.b.is_control(b_id) or self.b.is_unknown(b_id):
            return b""
        piece = self.b.id_to_piece(b_id)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(b_id) else piece.replace("▁", " ").encode()

    def encode(self, text: bytes) -> tuple[list[int], list[int]]:
        """The ids of A and of B, or no ids if they don't give a blank and the text again."""
        given = b" " + text
        a_ids = self.a.encode_ordinary(given.decode("utf-8", "replace")) if text else []
        b_ids = self.b.encode(text.decode("utf-8", "replace"), num_threads=1) if text else []
        parts = (map(self.a_bytes.__getitem__, a_ids), map(self.b_bytes.__getitem__, b_ids))
        return (a_ids, b_ids) if all(b"".join(part) == given for part in parts) else ([], [])


@lru_cache(maxsize=1)
def worker_tokens(a_definition: str, b_model: bytes) -> Tokens:
    """The tokenizers of this Python worker, which outlive a task."""
    return Tokens(a_definition, b_model)


def sum_by_key(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, in order, with the sums of their times."""
    order = np.argsort(keys, kind="stable")
    starts = runs(keys[order])
    return keys[order][starts], np.add.reduceat(times[order], starts) if len(starts) else times


def link_groups(a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray, n_b: int):
    """The linked pairs of every group as (group, pair, times).

    Ids that repeat in a group are multiplied, not paired one by one.
    """
    a_span, b_span = int(a_ids.max(initial=0)) + 1, int(b_ids.max(initial=0)) + 1
    a_keys, a_times = sum_by_key(a_group * a_span + a_ids, np.ones_like(a_ids))
    b_keys, b_times = sum_by_key(b_group * b_span + b_ids, np.ones_like(b_ids))
    group, partner_group = a_keys // a_span, b_keys // b_span
    first, past = np.searchsorted(partner_group, group), np.searchsorted(partner_group, group, "right")
    width = past - first
    ours = np.repeat(np.arange(len(a_keys)), width)
    theirs = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    pairs = a_keys[ours] % a_span * n_b + b_keys[theirs] % b_span
    return group[ours], pairs, a_times[ours] * b_times[theirs]


def few_texts(batches: Batches) -> Batches:
    """The rows of batches, a few at a time."""
    for batch in batches:
        first, held = 0, 0
        for row, text in enumerate(batch["text"]):
            held += len(text.as_buffer() or b"") if text.is_valid else 0
            if row - first >= FEW_TEXTS or held > FEW_BYTES:
                yield batch.slice(first, row + 1 - first)
                first, held = row + 1, 0
        if first < batch.num_rows:
            yield batch.slice(first)


def lists(values: np.ndarray, owners: np.ndarray, count: int) -> pa.ListArray:
    """A list column of `count` rows from values ordered by the row that owns them."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(count + 1)), pa.int32()), pa.array(values))


def link_texts(texts: DataFrame, definitions, digest: bool) -> DataFrame:
    """The tokens, groups and distinct pairs of every text, with the links of each pair.

    Pairs with the same bytes are given by their A id alone (`same`), all others (`pairs`) as A id times
    the size of B's vocabulary plus B id.
    """
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_times", "pairs", "times"]

    def link(batches: Batches) -> Batches:
        tokens = worker_tokens(*definitions.value)
        n_b = len(tokens.b_bytes)
        for batch in few_texts(batches):
            encoded, count = [*map(tokens.encode, as_bytes(batch["text"]))], batch.num_rows
            (a_ids, a_text), (b_ids, b_text) = (
                (np.concatenate([NOTHING, *own]).astype(np.int64), np.repeat(np.arange(count), [*map(len, own)]))
                for own in zip(*encoded, strict=True)
            )
            a_ends, b_ends = np.cumsum(tokens.a_sizes[a_ids]), np.cumsum(tokens.b_sizes[b_ids])
            a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
            a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
            group_text = a_text[a_last]

            # The groups as text: A's ids, then B's, each followed by its mark.
            order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
            codes = np.concatenate([a_ids * 3 + a_last, b_ids * 3 + b_last * 2])[order].tolist()
            ends = np.cumsum([len(a) + len(b) for a, b in encoded]).tolist()
            written = [
                "".join(map(tokens.marked.__getitem__, codes[start:end]))[:-1]
                for start, end in zip([0, *ends], ends, strict=False)
            ]
            if digest:
                written = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in written]

            group, pairs, times = link_groups(a_ids, a_group, b_ids, b_group, n_b)
            n_links = np.bincount(group_text[group], times, count) if len(group) else np.zeros(count)
            span = len(tokens.a_bytes) * n_b
            keys, times = sum_by_key(group_text[group] * span + pairs, times)
            owner, pairs = keys // span, keys % span
            is_same = tokens.same[pairs // n_b] == pairs % n_b
            columns = [
                batch["row"],
                batch["doc_id"],
                *(pa.array([len(ids[side]) for ids in encoded], pa.int64()) for side in (0, 1)),
                pa.array(np.bincount(group_text, minlength=count)),
                pa.array(n_links.astype(np.int64)),
                pa.array(written, pa.string()),
                lists((pairs[is_same] // n_b).astype(np.int32), owner[is_same], count),
                lists(times[is_same].astype(np.int32), owner[is_same], count),
                lists(pairs[~is_same], owner[~is_same], count),
                lists(times[~is_same].astype(np.int32), owner[~is_same], count),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
    schema += ", same array<int>, same_times array<int>, pairs array<long>, times array<int>"
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(link, schema)


def flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy()


def count_pairs(linked: DataFrame, same: np.ndarray, n_b: int, max_held: int = 500_000) -> DataFrame:
    """How many documents hold each pair linked (`n`), and whether that is the most for its A id."""

    def rows(pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

    def count(batches: Batches) -> Batches:
        regular, others, times = np.zeros(len(same), np.int64), NOTHING, NOTHING
        for batch in batches:
            regular += np.bincount(flat(batch["same"]), minlength=len(same))
            new = flat(batch["pairs"])
            others, times = sum_by_key(np.concatenate([others, new]), np.concatenate([times, np.ones_like(new)]))
            if len(others) > max_held:
                yield rows(others, times)
                others = times = NOTHING
        yield rows(others, times)
        found = np.flatnonzero(regular)
        yield rows(found * n_b + same[found], regular[found])

    counts = linked.select("same", "pairs").mapInArrow(count, "pair long, n long")
    counts = store(counts.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {n_b}")), "pairs")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def frequent_pairs(counts: DataFrame, table_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs above some count, at most `table_size` of them, in order, with their counts and marks."""
    level = F.floor(F.log2("n") * 4)
    lowest, held = float("inf"), 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > table_size:
            break
        lowest = row["level"]
    table = counts.where(level >= lowest).orderBy("pair").toArrow()
    return tuple(table[name].to_numpy() for name in ("pair", "n", "is_best"))


def score_links(linked: DataFrame, same: np.ndarray, n_b: int, known) -> DataFrame:
    """Per row the links of known pairs, summed up, and the other pairs as lists."""

    def score(batches: Batches) -> Batches:
        known_pairs, known_counts, known_best = known.value
        for batch in batches:
            ids, count = flat(batch["same"]).astype(np.int64), batch.num_rows
            owners = [np.repeat(np.arange(count), batch[name].value_lengths().to_numpy()) for name in ("same", "pairs")]
            pairs, owner = np.concatenate([ids * n_b + same[ids], flat(batch["pairs"])]), np.concatenate(owners)
            times = np.concatenate([flat(batch["same_times"]), flat(batch["times"])]).astype(np.int64)
            at = np.searchsorted(known_pairs, pairs)
            at[at == len(known_pairs)] = 0
            found = known_pairs[at] == pairs if len(known_pairs) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, count), np.int64)
            np.add.at(sums[0], owner[found], times[found] * known_best[at[found]])
            np.add.at(sums[1], owner[found], times[found] * known_counts[at[found]])
            order = np.flatnonzero(~found)[np.argsort(owner[~found], kind="stable")]
            rare = [lists(values[order], owner[order], count) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sums[0]), pa.array(sums[1]), *rare],
                ["row", "known_best", "known_sum", "rare", "rare_times"],
            )

    columns = linked.select("row", "same", "same_times", "pairs", "times")
    return columns.mapInArrow(score, "row long, known_best long, known_sum long, rare array<long>, rare_times array<long>")


def align_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: bool = False,
    table_size: int = 500_000,
) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in all documents.

    `n_best` are the links whose pair is the most common one of its A id, and
    `count_sum` adds up the counts of all links. `groups` reads
    `a1,a2|b1;a3|b2,b3`, or is its SHA-256 with `digest`.

    `a_file` is a byte-level BPE definition and `b_file` a sentencepiece model
    that puts a blank before a text; both are read on the driver only.
    `table_size` bounds the shared table of pairs.
    """
    context = docs.sparkSession.sparkContext
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        definitions = a.read(), b.read()
    tokens = Tokens(*definitions)
    same, n_b = tokens.same, len(tokens.b_bytes)
    linked = store(link_texts(id_and_text(docs, id_column, text_column), context.broadcast(definitions), digest), "links")
    counts = store(count_pairs(linked, same, n_b), "pair-counts")
    known = context.broadcast(frequent_pairs(counts, table_size))
    scored = store(score_links(linked, same, n_b, known), "scores")

    rare = scored.select("row", F.inline(F.arrays_zip("rare", "rare_times"))).join(counts, F.col("rare") == F.col("pair"))
    best = F.when(F.col("is_best"), F.col("rare_times")).otherwise(0)
    sums = scored.select("row", "known_best", "known_sum").unionAll(
        rare.select("row", best, F.col("rare_times") * F.col("n"))
    )
    sums = sums.groupBy("row").agg(F.sum("known_best").alias("n_best"), F.sum("known_sum").alias("count_sum"))
    return linked.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary cut every document, with a digest of the groups."""
    folder, docs = tokenizer_dir or os.environ["TOKENIZER_DIR"], read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
