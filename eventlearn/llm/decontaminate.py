"""Finds short test items inside long documents.

An item counts as contained when at least three quarters of its distinct
five-word shingles occur in the document. The search is a MinHash containment
search partitioned by size:

* items are grouped by the power of two of their shingle count;
* each keeps its smallest shingle hashes, so many that an item contained in a
  document must share one of them (one more than may be missing), which makes
  the search complete;
* a document skips every size whose smallest item needs more shingles than
  the document has;
* each candidate is then checked on the words themselves.

Documents are never shuffled: blocks of items, bounded in bytes, are
broadcast one after the other, however many items there are.

An item of fewer than five words is one shingle of its own width, and is
contained where its words follow one another in the document. Null and empty
texts and items match nothing. Repeated items and documents are each reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlearn.llm.batches import each_text, few_rows, id_and_text, read_table
from eventlearn.llm.components import store
from eventlearn.llm.shingles import combine, shingle_set, shingle_words, word_hashes

SCHEMA = "doc_id long, item_id long, n_shared long, n_item_shingles long, containment double"


class ItemIndex:
    """The bottom hashes of a block of items, by size partition."""

    def __init__(self, items: list[tuple[int, bytes]], threshold: float):
        self.items, self.threshold = items, threshold
        self.shingles = [shingle_words(text) for _, text in items]
        sizes: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        for place, (_, text) in enumerate(items):
            hashes = shingle_set(text)
            if len(hashes):
                sizes.setdefault((self.width(place), len(hashes).bit_length()), []).append((place, hashes))
        self.partitions = []
        for (width, _), members in sizes.items():
            largest = max(len(hashes) for _, hashes in members)
            kept = largest - math.ceil(threshold * largest) + 1
            keys = np.concatenate([hashes[:kept] for _, hashes in members])
            owners = np.concatenate([np.full(min(kept, len(hashes)), place) for place, hashes in members])
            order = np.argsort(keys, kind="stable")
            needed = math.ceil(threshold * min(len(hashes) for _, hashes in members))
            self.partitions.append((width, needed, keys[order], owners[order]))

    def width(self, place: int) -> int:
        """The words in each shingle of an item."""
        return len(next(iter(self.shingles[place])))

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """The id, shared shingles and shingles of every item that the text contains."""
        words = word_hashes(text.lower().split())
        by_width: dict[int, np.ndarray] = {}
        candidates: set[int] = set()
        for width, needed, keys, owners in self.partitions:
            if len(words) - width + 1 >= needed:
                if width not in by_width:
                    by_width[width] = combine(words, width)
                hashes = by_width[width]
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                for key in np.unique(hashes[keys[at] == hashes]):
                    first, last = np.searchsorted(keys, key), np.searchsorted(keys, key, "right")
                    candidates.update(owners[first:last].tolist())
        present = {width: shingle_words(text, width) for width in {*map(self.width, candidates)}}
        found = []
        for place in sorted(candidates):
            wanted = self.shingles[place]
            shared = len(wanted & present[self.width(place)])
            if shared >= self.threshold * len(wanted):
                found.append((self.items[place][0], shared, len(wanted)))
        return found


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """The items in blocks of bounded size, streamed through the driver."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row.doc_id, bytes(row.text)))
        size += len(row.text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    threshold: float = 0.75,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Every pair of a document and an item that it contains."""
    texts = id_and_text(docs, id_column, text_column).where("text is not null")
    tests = id_and_text(items, item_column, text_column).where("text is not null")

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, threshold)
            for batch in few_rows(batches):
                rows = [
                    (doc_id, item_id, n, total, n / total)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), each_text(batch["text"]), strict=True)
                    for item_id, n, total in index.matches(text)
                ]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names)

        return texts.mapInArrow(scan, SCHEMA)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    found = [search(block) for block in item_blocks(tests, block_bytes)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], SCHEMA)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item; rows that share an id stay or go together.

    The ids found are written first, so that their size is known when the join
    is planned; a few ids then do not make all documents travel.
    """
    found = store(find_contained(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return find_contained(documents, benchmark)
