"""Token alignment against a plain version over whole texts."""

from __future__ import annotations

from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from eventlearn.llm.alignment import align_tokens
from eventlearn.llm.byte_bpe import byte_characters
from tests.llm.conftest import ODD_TEXTS, prose


def plain_groups(texts: list[str | None], a_file: str, b_file: str) -> list[list[tuple[list[int], list[int]]]]:
    """The groups of every text, from one call of each library for the whole text."""
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    byte = {character: value for value, character in enumerate(byte_characters())}

    def b_bytes(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    result = []
    for text in texts:
        groups, ours, theirs = [], [], []
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [b_bytes(i) for i in b_ids]
        if text and b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            a_end = b_end = 0
            a_next, b_next = iter(zip(a_ids, a_parts, strict=True)), iter(zip(b_ids, b_parts, strict=True))
            while a_end < len(f" {text}".encode()):
                while not ours or a_end != b_end:
                    own, tokens = (ours, a_next) if a_end <= b_end else (theirs, b_next)
                    token, data = next(tokens)
                    own.append(token)
                    a_end, b_end = a_end + len(data) * (own is ours), b_end + len(data) * (own is theirs)
                groups.append((ours, theirs))
                ours, theirs = [], []
        result.append(groups)
    return result


def expected_rows(texts: list[str | None], a_file: str, b_file: str) -> list[tuple]:
    grouped = plain_groups(texts, a_file, b_file)
    links = [Counter((x, y) for ours, theirs in groups for x in ours for y in theirs) for groups in grouped]
    counts = Counter(pair for own in links for pair in own)
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [
        (
            i,
            sum(len(ours) for ours, _ in groups),
            sum(len(theirs) for _, theirs in groups),
            len(groups),
            own.total(),
            sum(n for pair, n in own.items() if counts[pair] == best[pair[0]]),
            sum(n * counts[pair] for pair, n in own.items()),
            ";".join(f"{','.join(map(str, ours))}|{','.join(map(str, theirs))}" for ours, theirs in groups),
        )
        for i, (groups, own) in enumerate(zip(grouped, links, strict=True))
    ]


def test_alignment_equals_a_plain_one(spark, odd_docs, tokenizer_dir):
    files = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    for table_size in (500_000, 40, 0):
        rows = align_tokens(odd_docs, *files, table_size=table_size).collect()
        assert sorted(map(tuple, rows)) == expected_rows(ODD_TEXTS, *files)
    assert align_tokens(odd_docs.limit(0), *files).count() == 0


def test_odd_white_space_and_characters(spark, tokenizer_dir):
    files = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = [
        " a", "a ", " ", "\n", "a\n b", "a\n  b", "a \n b", "a\t b", "a  b", "a 　b", "a\x1c b", "a\x1f\x1f b", "a b c",
        "it's  we'll don't 's", "naïve café ", "\x00 a", "▁ x", "x ▁", "a" * 90, "😀😀 é ‍ x", "1234 56,7", "日本語 日本語",
        "  lead", "trail  ", "<s> </s> <|endoftext|> <0x41>", *(prose(i, 30) for i in range(6)),
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, align_tokens(docs, *files, table_size=100).collect())) == expected_rows(texts, *files)
