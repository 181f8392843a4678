"""Removes every stretch of a given number of bytes that also starts earlier in the corpus.

Repeats are found by prefix doubling: positions are ranked by the bytes that
follow them, a rank for twice the length comes from the pair of ranks at a
position and one length further on, and positions that are already unique drop
out. A rank here is a 64-bit fingerprint, so equal strings get equal ranks
wherever they are computed, and only the last two rankings need a shuffle:

1. Of all strings of half a window in a window, the one with the smallest rank is its
   anchor. Equal windows have equal anchors, so a window whose anchor is unique
   is unique. Neighbouring windows share an anchor and travel as one row. Rows
   that are equal over all their windows are settled at once: all but the
   earliest are repeats.
2. For the windows that are left, Spark sorts the pairs of ranks at offsets 0 and
   half a window; in every group of equal pairs all but the earliest position
   are repeats.

"Earlier" means a smaller document id, or an earlier start in the same
document. Rows with the same id are documents of their own, ordered by their
texts, so one copy of a row that occurs twice stays. Texts are UTF-8 bytes; repeats never cross documents and are judged
on the input, not on what is left of it. Null and short texts lose nothing;
documents without an id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.llm.batches import as_bytes, id_and_text, key_runs, number_copies, read_table
from eventlearn.llm.components import store
from eventlearn.llm.shingles import runs

WINDOW, HALF = 100, 50
# Texts are worked on in blocks of so many windows.
BLOCK = 2_000_000
# A span holds its first and last window as first * 2^32 + last.
SEGMENTS = "key long, whole long, doc_id long, copy long, span long"
# A document is known by its id and its number among the rows with this id.
DOCUMENT = ["doc_id", "copy"]
ANCHOR_ONLY = -1


def join_ranks(ranks: np.ndarray, offset: int) -> np.ndarray:
    """The rank of each position together with that at an offset."""
    pair = ranks[:-offset] * np.uint64(0x9E3779B97F4A7C15)
    pair += ranks[offset:]
    pair ^= pair >> np.uint64(31)
    pair *= np.uint64(0xD6E8FEB86659FD93)
    pair ^= pair >> np.uint64(29)
    return pair


def rank_positions(data: np.ndarray) -> np.ndarray:
    """Ranks of the strings of half a window at every position."""
    ranks = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
    for offset in (1, 2, 4, 8, 16):
        ranks = join_ranks(ranks, offset)
    return join_ranks(ranks, HALF - 32)  # two strings of 32 bytes that overlap


def blocks(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in blocks that overlap by a window, with their places."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - WINDOW + 1, BLOCK):
        yield start, data[start : start + BLOCK + WINDOW - 1]


def anchored_segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: rank of the anchor, rank of the whole run, first and last window."""
    ranks = rank_positions(data)
    windows = join_ranks(ranks, HALF)
    least = (ranks & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ranks), dtype=np.uint64)
    width, target = 1, WINDOW - HALF + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]]) - 1
    ends = np.stack([windows[first], windows[last] + (last - first).astype(np.uint64)])
    return ranks[anchor[first]], join_ranks(ends, 1)[0], first, last


def segment_rows(texts: DataFrame) -> DataFrame:
    """The segments of every document, to be compared by `key` and then by `whole`.

    Repeats within a batch are settled here, which keeps the segments of a
    much-copied text from meeting in one task; segments whose anchor occurs
    more than once in the batch are dealt out by their whole content (`key` and
    `whole` are equal), with one row for the anchor itself. Settled repeats have 0
    for `whole` and a key of their own.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            docs = zip(*(batch[name].to_pylist() for name in DOCUMENT), as_bytes(batch["text"]), strict=True)
            for doc_id, copy, text in sorted(docs, key=lambda doc: doc[:2]):
                for start, data in blocks(text):
                    anchor, whole, first, last = anchored_segments(data)
                    document = np.full(len(first), doc_id), np.full(len(first), copy)
                    parts.append((anchor, whole, *document, first + start, last + start))
            if not parts:
                continue
            anchor, whole, doc_id, copy, first, last = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.argsort(whole, kind="stable")
            repeated = np.zeros(len(whole), bool)
            repeated[order[1:]] = whole[order[1:]] == whole[order[:-1]]
            single = np.flatnonzero(~repeated)
            single = single[np.argsort(anchor[single])]
            starts = runs(anchor[single])
            times = np.diff(starts, append=len(single))
            anchors, shared = anchor[single[starts]], np.zeros(len(whole), bool)
            shared[single] = np.repeat(times > 1, times)
            # Settled neighbours become one row.
            same = (doc_id[1:] == doc_id[:-1]) & (copy[1:] == copy[:-1])
            head = repeated & ~np.concatenate([[False], repeated[:-1] & same & (first[1:] == last[:-1] + 1)])
            tail = np.concatenate([repeated[:-1] & (head[1:] | ~repeated[1:]), repeated[-1:]])
            open_rows, marks = ~repeated, anchors[times > 1]
            own = join_ranks(np.stack([doc_id[head], first[head]]).astype(np.uint64), 1)[0]
            nothing = np.zeros(len(marks), np.int64)
            columns = [
                np.concatenate([np.where(shared, whole, anchor)[open_rows], marks, own]).view(np.int64),
                np.concatenate([whole[open_rows], marks, np.zeros(len(own), np.uint64)]).view(np.int64),
                np.concatenate([doc_id[open_rows], nothing, doc_id[head]]),
                np.concatenate([copy[open_rows], nothing, copy[head]]),
                np.concatenate([pack(first, last)[open_rows], nothing + ANCHOR_ONLY, pack(first[head], last[tail])]),
            ]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    names = [field.split()[0] for field in SEGMENTS.split(", ")]
    return texts.mapInArrow(scan, SEGMENTS)


def settle_segments(segments: DataFrame) -> DataFrame:
    """Segments that repeat as a whole, and those whose windows still have to be compared (`open`)."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in key_runs(batches, ["key", "whole", *DOCUMENT, "span"]):
            settled = columns[1] == 0
            yield result(*(column[settled] for column in columns[2:]), False)
            key, whole, doc_id, copy, span = (column[~settled] for column in columns)
            if not len(key):
                continue
            starts, real = runs(key), span != ANCHOR_ONLY
            repeated = real & np.concatenate([[False], real[:-1] & (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])])
            several = np.add.reduceat((real & ~repeated).astype(int), starts) > 1
            mixed = several | np.logical_or.reduceat(key == whole, starts)
            undecided = real & ~repeated & np.repeat(mixed, np.diff(starts, append=len(key)))
            kept = repeated | undecided
            yield result(doc_id[kept], copy[kept], span[kept], undecided[kept])

    def result(doc_id: np.ndarray, copy: np.ndarray, span: np.ndarray, undecided) -> pa.RecordBatch:
        columns = [doc_id, copy, span, np.broadcast_to(undecided, len(span))]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], [*DOCUMENT, "span", "open"])

    order = ["key", F.col("span") >= 0, "whole", *DOCUMENT, "span"]
    ordered = segments.repartition("key").sortWithinPartitions(*order)
    return ordered.mapInArrow(settle, "doc_id long, copy long, span long, open boolean")


def by_document(spans: DataFrame) -> DataFrame:
    """The spans of every document as one list."""
    return spans.groupBy(DOCUMENT).agg(F.collect_list("span").alias("spans"))


def pack(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 32) + last


def unpack(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spans = np.sort(spans)
    return spans >> 32, spans & 0xFFFFFFFF


def compare_windows(texts: DataFrame, undecided: DataFrame) -> DataFrame:
    """The windows of undecided segments that also start earlier, as spans of one or more windows."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            ids = (batch[name].to_pylist() for name in DOCUMENT)
            docs = zip(*ids, as_bytes(batch["text"]), batch["spans"], strict=True)
            for doc_id, copy, text, spans in sorted(docs, key=lambda doc: doc[:2]):
                firsts, lasts = unpack(spans.values.to_numpy())
                wanted = np.zeros(len(text) + 1, np.int8)
                np.add.at(wanted, firsts, 1)
                np.add.at(wanted, lasts + 1, -1)
                wanted = np.cumsum(wanted, dtype=np.int8) > 0
                for start, data in blocks(text):
                    half = rank_positions(data)
                    at = np.flatnonzero(wanted[start : start + len(data) - WINDOW + 1])
                    document = np.full(len(at), doc_id), np.full(len(at), copy)
                    parts.append((half[at], half[at + HALF], *document, at + start))
            if not parts:
                continue
            left, right, doc_id, copy, place = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.lexsort((right, left))
            repeated = np.zeros(len(left) + 1, bool)
            repeated[order[1:]] = (left[order[1:]] == left[order[:-1]]) & (right[order[1:]] == right[order[:-1]])
            # Repeats within the batch go on as runs of neighbouring windows.
            follows = np.zeros(len(left) + 1, bool)
            same = (np.diff(doc_id) == 0) & (np.diff(copy) == 0)
            follows[1:-1] = repeated[1:-1] & repeated[:-2] & (np.diff(place) == 1) & same
            fresh, heads, tails = ~repeated[:-1], (repeated & ~follows)[:-1], repeated[:-1] & ~follows[1:]
            arrays = [
                np.concatenate([left[fresh], left[heads]]).view(np.int64),
                np.concatenate([right[fresh], np.zeros(heads.sum(), np.uint64)]).view(np.int64),
                np.concatenate([doc_id[fresh], doc_id[heads]]),
                np.concatenate([copy[fresh], copy[heads]]),
                np.concatenate([pack(place, place)[fresh], pack(place[heads], place[tails])]),
            ]
            yield pa.RecordBatch.from_arrays([*map(pa.array, arrays)], columns)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, *rest in key_runs(batches, columns):
            same = (left[1:] == left[:-1]) & (right[1:] == right[:-1])
            repeated = np.concatenate([[False], same]) | (right == 0)
            yield pa.RecordBatch.from_arrays([pa.array(column[repeated]) for column in rest], columns[2:])

    columns = ["left", "right", *DOCUMENT, "span"]
    found = texts.join(by_document(undecided), DOCUMENT)
    ranked = found.mapInArrow(rank, "left long, right long, doc_id long, copy long, span long")
    ordered = ranked.repartition("left", "right").sortWithinPartitions(columns)
    return ordered.mapInArrow(rerank, "doc_id long, copy long, span long")


REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every text without the bytes of repeated windows, as bytes, with the size and number of cuts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(
                batch["doc_id"].to_pylist(), as_bytes(batch["text"]), batch["spans"], strict=True
            ):
                cuts = merged(*unpack(spans.values.to_numpy())) if spans.is_valid else []
                edges = [0, *(edge for pair in cuts for edge in pair), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(text), len(text) - len(kept), len(cuts), kept))
            columns = [*zip(*rows, strict=True)] or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in columns[:4]), pa.array(columns[4], pa.binary())], names
            )

    names = [field.split()[0] for field in REPORT.split(", ")]
    # With the same filter on both sides of the plan, the texts are shuffled once for both joins.
    texts = id_and_text(docs, id_column, text_column).where("doc_id is not null")
    texts = number_copies(texts, "doc_id", Window.partitionBy("doc_id").orderBy("text"))
    settled = store(settle_segments(segment_rows(texts)), "segments")
    repeated = settled.where("not open").drop("open")
    spans = repeated.unionByName(compare_windows(texts, settled.where("open")))
    return texts.join(by_document(spans), DOCUMENT, "left").mapInArrow(cut, REPORT)


def merged(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """The byte ranges that windows starting from `first` to `last` cover, overlapping or touching ones joined."""
    ends = np.maximum.accumulate(last + WINDOW)
    heads = np.concatenate([[True], first[1:] > ends[:-1]])
    return [*zip(first[heads].tolist(), ends[np.concatenate([heads[1:], [True]])].tolist(), strict=True)]


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array([hashlib.sha256(kept).hexdigest() for kept in as_bytes(batch["kept"])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], digests], [*batch.schema.names[:4], "kept_sha256"])

    return remove_repeats(read_table(spark, tables_dir, "documents")).mapInArrow(
        digest, REPORT.replace("kept binary", "kept_sha256 string")
    )
