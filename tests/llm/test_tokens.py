"""Token counts and byte-level encodings against the libraries they stand for."""

from __future__ import annotations

import base64
import hashlib

import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from eventlearn.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, encoding_digests
from eventlearn.llm.token_counts import count_tokens, frequent_words
from tests.llm.conftest import ODD_TEXTS


def test_counts_equal_the_library(odd_docs, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    for table_size in (0, 50):
        for row in count_tokens(odd_docs, model, limit=100, table_size=table_size).collect():
            text = ODD_TEXTS[row.doc_id] or ""
            assert row.n_tokens == len(processor.encode(text))
            assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 100)
    assert count_tokens(odd_docs.limit(0), model).count() == 0


def test_frequent_words_come_from_all_partitions(spark):
    # A table ordered by language: each partition holds another one's word, which comes late in its texts.
    rows = [(f"rare{i} " * 3 + f"word{i // 1_000} " * 5,) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "text string").repartitionByRange(4, "text")
    found = frequent_words(docs.select(F.col("text").cast("binary")), 40)
    assert {b" word0", b" word1", b" word2", b" word3"} <= {*found} and len(found) <= 40


def test_encoding_equals_the_library_and_decodes(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(odd_docs, path, offsets=True)
    for row in encoded.collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        for token, start, end in zip(row.ids, row.starts, row.ends, strict=True):
            assert library.decode_single_token_bytes(token) in text[start:end].encode()
    for row in decode_ids(encoded, path).collect():
        assert row.data.decode() == (ODD_TEXTS[row.doc_id] or "")
    for row in encoding_digests(odd_docs, path).collect():
        ids = ",".join(map(str, library.encode_ordinary(ODD_TEXTS[row.doc_id] or "")))
        assert row.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert encoding_digests(odd_docs.limit(0), path).count() == 0
