"""Byte-level BPE encoding with character offsets, and decoding.

Works on a file of ranks (one base64 token and its rank per line). The ranks
become a model of the tokenizers library: every byte is written as one
printable character, and a token's merge is the last step by which the lower
ranks build it. Decoding joins the characters of all tokens and maps them back to
bytes, so tokens that end inside a character of the text are put together again
before anything reads it.

Null and empty texts have no tokens and decode to nothing. Rows are kept as
they come; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models

from eventlearn.llm.batches import as_bytes, each_text, few_rows, id_and_text, read_table

# The split pattern of the published rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ADJACENT_SPACES = re.compile(r"\s\s")


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines()) if rank}
    return [ranked[i] for i in range(len(ranked))]


def last_merge(token: bytes, rank: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge gives the token, when only lower ranks have been merged."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [rank.get(a + b, len(rank)) for a, b in zip(parts, parts[1:], strict=False)]
        at = min(range(len(joined)), key=joined.__getitem__)
        if joined[at] >= rank[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def spell(data: bytes) -> str:
    """Bytes written in the characters that stand for them."""
    return "".join(map(byte_characters().__getitem__, data))


def build_model(tokens: list[bytes]) -> models.BPE:
    """A BPE model with these tokens, spelled in the characters that stand for bytes."""
    rank = {token: i for i, token in enumerate(tokens)}
    pairs = [last_merge(token, rank) for token in tokens if len(token) > 1]
    merges = [(spell(a), spell(b)) for a, b in filter(None, pairs)]
    return models.BPE(vocab={spell(token): i for i, token in enumerate(tokens)}, merges=merges, ignore_merges=True)


class WordIds(dict):
    """The ids of words that follow a blank as 32-bit integers, kept up to a limit."""

    def __init__(self, definition: str, pattern: str, max_cached: int):
        super().__init__()
        self.model = Tokenizer.from_str(definition).model
        self.pieces = regex.compile(pattern).findall
        self.characters = dict(enumerate(byte_characters()))
        self.max_cached = max_cached

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_pieces(" " + word)
        if len(self) >= self.max_cached:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode_pieces(self, text: str) -> bytes:
        """Encode each match of the split pattern by itself."""
        spelled = [piece.encode().decode("latin-1").translate(self.characters) for piece in self.pieces(text)]
        ids = [token.id for piece in spelled for token in self.model.tokenize(piece)]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, data: bytes) -> np.ndarray:
        """The ids of a text.

        A blank between visible characters always starts a new match, so most
        texts are looked up word by word.
        """
        text = data.decode("utf-8", "replace")
        if ADJACENT_SPACES.search(text):
            return np.frombuffer(self.encode_pieces(text), np.int32)
        first, *rest = text.split(" ")
        return np.frombuffer(b"".join([self.encode_pieces(first), *map(self.__getitem__, rest)]), np.int32)


@lru_cache(maxsize=1)
def worker_ids(definition: str, pattern: str, max_cached: int) -> WordIds:
    """The cache of this Python worker, which outlives a task."""
    return WordIds(definition, pattern, max_cached)


def character_spans(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end character of each token, given the tokens' sizes in bytes.

    Tokens that share a character both cover it.
    """
    ends = np.cumsum(sizes)
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return character[ends - sizes], character[ends - 1] + 1


def integer_lists(values: list[np.ndarray]) -> pa.Array:
    """A list column from one integer array per row."""
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *values]), pa.int32())
    )


def id_rows(column: pa.ListArray) -> Iterator[list[int]]:
    """The ids of one row after the other, so that only one row's are Python objects."""
    for row in column:
        yield row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else []


Batches = Iterator[pa.RecordBatch]


def encoder(
    spark: SparkSession, rank_file: str, pattern: str, offsets: bool, max_cached: int
) -> Callable[[Batches], Batches]:
    """A function from batches of texts to batches of ids."""
    with open(rank_file, "rb") as file:
        tokens = read_ranks(file.read())
    definition = Tokenizer(build_model(tokens)).to_str()
    shared = spark.sparkContext.broadcast((definition, [*map(len, tokens)]))
    names = ["doc_id", "ids", *["starts", "ends"][: 2 * offsets]]

    def encode(batches: Batches) -> Batches:
        model, sizes = shared.value
        token_size, cache = np.array(sizes), worker_ids(model, pattern, max_cached)
        for batch in batches:
            texts = as_bytes(batch["text"])
            ids = [cache.encode(text) for text in texts]
            columns = [batch["doc_id"], integer_lists(ids)]
            if offsets:
                spans = [character_spans(text, token_size[own]) for text, own in zip(texts, ids, strict=True)]
                columns += [integer_lists([span[side] for span in spans]) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return encode


def decoder(spark: SparkSession, rank_file: str) -> Callable[[Batches], Batches]:
    """A function that adds to batches of ids the bytes they stand for."""
    with open(rank_file, "rb") as file:
        shared = spark.sparkContext.broadcast([*map(spell, read_ranks(file.read()))])

    def decode(batches: Batches) -> Batches:
        spelled = shared.value.__getitem__
        byte_of = np.zeros(512, np.uint8)
        byte_of[[*map(ord, byte_characters())]] = np.arange(256)
        for batch in batches:
            texts = ("".join(map(spelled, ids)).encode("utf-16-le") for ids in id_rows(batch["ids"]))
            data = [byte_of[np.frombuffer(text, "<u2")].tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(data, pa.binary())], ["doc_id", "ids", "data"]
            )

    return decode


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    *,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
    offsets: bool = False,
    max_cached: int = 250_000,
) -> DataFrame:
    """The token ids of every text, and with `offsets` also each token's first and past-the-end character.

    `rank_file` is read on the driver only; `max_cached` bounds each worker's cache.
    """
    encode = encoder(docs.sparkSession, rank_file, pattern, offsets, max_cached)
    schema = "doc_id long, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return id_and_text(docs, id_column, text_column).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The ids of every row with the bytes they stand for.

    Bytes, not characters, are joined, so characters split over tokens come
    back whole; ids cut from the middle of a text may begin or end inside one.
    """
    decode = decoder(encoded.sparkSession, rank_file)
    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")


def encode_and_compare(docs: DataFrame, rank_file: str, *, max_cached: int = 250_000) -> DataFrame:
    """The token ids of every text, and whether decoding them gives the text back (`restored`)."""
    spark = docs.sparkSession
    encode, decode = encoder(spark, rank_file, SPLIT_PATTERN, False, max_cached), decoder(spark, rank_file)

    def compare(batches: Batches) -> Batches:
        for batch in few_rows(batches):
            for decoded in decode(encode(iter([batch]))):
                pairs = zip(each_text(batch["text"]), each_text(decoded["data"]), strict=True)
                restored = pa.array([text == data for text, data in pairs], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [decoded["doc_id"], decoded["ids"], restored], ["doc_id", "ids", "restored"]
                )

    return id_and_text(docs).mapInArrow(compare, "doc_id long, ids array<int>, restored boolean")


def encoding_digests(docs: DataFrame, rank_file: str, *, max_cached: int = 500_000) -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes, per document.

    Texts are encoded, decoded and digested in one Python worker, a few at a
    time, so neither ids nor decoded texts travel.
    """
    spark = docs.sparkSession
    encode, decode = encoder(spark, rank_file, SPLIT_PATTERN, False, max_cached), decoder(spark, rank_file)

    def digest(batches: Batches) -> Batches:
        for batch in decode(encode(few_rows(batches))):
            counts, digests = [], []
            for ids in id_rows(batch["ids"]):
                counts.append(len(ids))
                digests.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array([hashlib.sha256(data).hexdigest() for data in as_bytes(batch["data"])], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return id_and_text(docs).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids under the multilingual ranks, and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_multi_50k.tiktoken")
