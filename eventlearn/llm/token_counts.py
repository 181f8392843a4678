"""Token counts of whole texts, looked up per pre-token.

A sentencepiece BPE model never merges across the start of a run of blanks,
so the count of a text is the sum over its pre-tokens (blanks and the word
after them). Two tiers give the count of a pre-token without a shuffle:

1. a compact table of the frequent pre-tokens, broadcast once;
2. a cache in every Python worker, filled by encoding what the table lacks.

The table is drawn from all texts and only saves work: any table, even an
empty one, gives the same counts.

Null and empty texts have no tokens. Rows are kept as they come, repeated
ids included; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.batches import as_bytes, each_text, id_and_text, read_table

PRE_TOKEN = re.compile(rb" *[^ ]+| +")
# The model writes a blank as this character, so a text that holds it means a blank.
BLANK = "▁".encode()


def pre_tokens(text: bytes) -> list[bytes]:
    """The pre-tokens of a text; each starts with the blank that the model puts before a text."""
    return PRE_TOKEN.findall(b" " + text.replace(BLANK, b" ")) if text else []


class TokenLengths(dict):
    """Tokens per pre-token: the frequent ones given, the others encoded once and kept up to a limit."""

    def __init__(self, model: bytes, frequent: dict[bytes, int], max_cached: int):
        super().__init__(frequent)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent, self.room = frequent, len(frequent) + max_cached

    def __missing__(self, word: bytes) -> int:
        # The processor adds the first blank itself; a lone blank is one token.
        count = len(self.processor.encode(word[1:].decode("utf-8", "replace"))) or 1
        if len(self) >= self.room:
            self.clear()
            self.update(self.frequent)
        if len(word) <= 64:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def worker_lengths(model: bytes, words: bytes, counts: bytes, max_cached: int) -> TokenLengths:
    """The table and cache of this Python worker, which outlive a task."""
    frequent = dict(zip(words.split(b"\n"), counts, strict=True)) if counts else {}
    return TokenLengths(model, frequent, max_cached)


def frequent_words(docs: DataFrame, table_size: int) -> list[bytes]:
    """The most frequent pre-tokens of all texts, at most `table_size`.

    Every task keeps a bounded summary of all its texts and passes on the
    pre-tokens that make up at least one in `table_size` of what it read, which
    are fewer than that. Only these summaries are merged.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        total = 0
        for batch in batches:
            for text in each_text(batch["text"]):
                words = pre_tokens(text)
                seen.update(words)
                total += len(words)
                if len(seen) > 4 * table_size:
                    seen = Counter(dict(seen.most_common(table_size)))
        usual = [(w, n) for w, n in seen.items() if n * table_size >= total and len(w) <= 64 and b"\n" not in w]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in usual], pa.binary()), pa.array([n for _, n in usual], pa.int64())], ["word", "n"]
        )

    if not table_size:
        return []
    merged = docs.mapInArrow(summarise, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in merged.orderBy(F.desc("n"), "word").limit(table_size).collect()]


def compact_lengths(words: list[bytes], model: bytes) -> tuple[bytes, bytes]:
    """A table of token counts as two strings: the pre-tokens joined by line ends, and one byte per count."""
    lengths = TokenLengths(model, {}, len(words))
    return b"\n".join(words), bytes(lengths[w] for w in words)  # 64 bytes make at most 64 tokens


def count_tokens(
    docs: DataFrame,
    model_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 4096,
    table_size: int = 50_000,
    max_cached: int = 1_000_000,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    `model_file` is read on the driver only. `table_size` bounds the broadcast
    table, and `max_cached` the entries that each worker adds to it.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_column, text_column)
    with open(model_file, "rb") as file:
        model = file.read()
    words, counts = compact_lengths(frequent_words(texts, table_size), model)
    shared = spark.sparkContext.broadcast((model, words, counts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = worker_lengths(*shared.value, max_cached).__getitem__
        for batch in batches:
            values = as_bytes(batch["text"])
            tokens = np.array([sum(map(length, pre_tokens(text))) for text in values], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, values), pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/piece_bpe_32k.model")
