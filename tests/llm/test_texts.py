"""Archives, pseudonyms, chat formats and quality models."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from eventlearn.llm import chat_format
from eventlearn.llm.boosted_rules import FEATURES, apply_rules, fit_trees, learn_trees, text_counts
from eventlearn.llm.chat_format import conversation_digests, escape, format_turns, instruction_template, unescape
from eventlearn.llm.pseudonyms import replace_personal_data
from eventlearn.llm.rule_ensemble import fit_rules, keep_good, score_documents
from eventlearn.llm.warc import (
    encode_chunks,
    page_archive_roundtrip,
    payload_digest,
    read_pages,
    read_records,
    reassemble,
    write_archives,
)
from tests.llm.conftest import ODD_TEXTS, prose


def luhn(number: str) -> int:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return sum(digit if i % 2 == 0 else sum(divmod(2 * digit, 10)) for i, digit in enumerate(digits)) % 10


def test_archives_come_back_whole(spark, workdir):
    html = [None, "", "<p>a\r\n\r\nWARC/1.1</p>", "é" * 9_000, "é" * 9_000, prose(1, 9_000)]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, f"{workdir}/warc", segment_bytes=5_000, records_per_file=3)
    found = {int(row.record_id.split(":")[-1]): row for row in read_pages(spark, f"{workdir}/warc").collect()}
    assert {i: row.kind for i, row in found.items()} == dict(enumerate(["revisit", "response", "response", "revisit", "response", "response"]))
    for i, row in found.items():
        payload = (html[i] or "").encode()
        assert row.digest == payload_digest(payload)
        assert row.payload == (payload if row.kind == "response" else None)
    assert found[0].refers_to.endswith(":1") and found[3].refers_to.endswith(":4")
    records = read_records(spark, f"{workdir}/warc")
    broken = reassemble(records.where("segment is null or segment != 2"))
    assert broken.where("block is null").count() == 2
    assert encode_chunks(b"abc") == b"3\r\nabc\r\n0\r\n\r\n"


def test_pages_that_occur_twice_come_back_twice(spark, workdir):
    long, other = prose(1, 9_000), prose(2, 9_000)
    rows = [(1, long), (5, long), (5, long), (5, other), (6, None), (6, "")]
    pages = spark.createDataFrame([(i, "http://a.example/", text) for i, text in rows], "page_id long, url string, html string")
    pages.write.parquet(f"{workdir}/pages.parquet")
    write_archives(pages, f"{workdir}/warc")
    found = read_pages(spark, f"{workdir}/warc").collect()
    payloads = sorted(bytes(row.payload) for row in found if row.kind == "response")
    assert payloads == sorted((text or "").encode() for _, text in rows[1:])
    assert len({row.record_id for row in found}) == len(rows)
    assert {row.refers_to for row in found if row.kind == "revisit"} < {row.record_id for row in found}
    sizes = [(row.page_id, row.payload_bytes) for row in page_archive_roundtrip(spark, workdir).collect()]
    assert sorted(sizes) == sorted((i, len(text or "")) for i, text in rows)


def test_personal_data_gets_linked_pseudonyms(spark, odd_docs):
    # Invented values: a valid card number, one with a wrong check digit, an address, a date and so on.
    values = ["4111 1111 1111 1111", "4111111111111112", "10.0.0.255", "2024-02-29", "31.02.2024", "+1 (212) 555-0123", "ann@mail.example.com"]
    text = "See " + ", ".join(values) + '. token = "0123456789abcdef0123456789abcdef"'
    docs = spark.createDataFrame([(1, text), (2, "again " + values[0] + "!"), (3, "no 12 or 3.5"), (4, None)], "doc_id long, text string")
    new = {row.doc_id: row.text for row in replace_personal_data(docs, "key").collect()}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new[1])[0]
    assert luhn(card) == 0 and card != values[0] and new[2] == f"again {card}!"
    assert (new[3], new[4]) == ("no 12 or 3.5", None)
    assert values[1] in new[1] and values[4] in new[1]
    assert not any(value in new[1] for value in (values[2], values[3], values[5], values[6], "0123456789abcdef"))
    assert re.search(r"\d+\.\d+\.\d+\.\d+, \d{4}-\d\d-\d\d, 31\.02\.2024, \+1 \(\d{3}\) \d{3}-\d{4}, ", new[1])
    assert {row.text for row in replace_personal_data(odd_docs, "key").collect()} == set(ODD_TEXTS)


def test_spellings_of_a_phone_number_stay_linked(spark):
    # Invented numbers.
    spellings = ["+1 (212) 555-0123", "+12125550123", "(212) 555-0123", "212-555-0123"]
    docs = spark.createDataFrame([*enumerate(spellings)], "doc_id long, text string")
    new = [row.text for row in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    digits = {re.sub(r"\D", "", text)[-10:] for text in new}
    assert len(digits) == 1 and digits != {"2125550123"}
    assert new[0].startswith("+1 (") and new[1].startswith("+1")


@pytest.mark.parametrize("unit", ["b.", "b-", "a@", "a@b.", "1", "12 ", "1.", "+1 ", "1-", "key=", "2024-", "(12", "a@b.com "])
def test_long_runs_of_parts_of_values(spark, unit):
    docs = spark.createDataFrame([(1, "a@" + unit * 200_000)], "doc_id long, text string")
    assert replace_personal_data(docs, "key").selectExpr("length(text) n").first().n > 0


def test_numbers_follow_a_plain_feistel_network(spark):
    def plain(digits: str) -> str:
        size = len(digits) // 2
        halves, sizes = [int(digits[:size]), int(digits[size:])], [10**size, 10 ** (len(digits) - size)]
        for turn in range(1, 9):
            side = turn % 2
            data = f"key|insurance|{turn}|{halves[1 - side]}".encode()
            halves[side] = (halves[side] + int(hashlib.sha256(data).hexdigest()[:15], 16) % sizes[side]) % sizes[side]
        return f"{halves[0]:0{size}}{halves[1]:0{len(digits) - size}}"

    numbers = [f"{i * 7 % 1000:03}-{i % 100:02}-{i * 37 % 10_000:04}" for i in range(300)]  # invented
    docs = spark.createDataFrame([*enumerate(numbers)], "doc_id long, text string")
    new = {row.doc_id: row.text for row in replace_personal_data(docs, "key").collect()}
    assert all(new[i].replace("-", "") == plain(number.replace("-", "")) for i, number in enumerate(numbers))


def test_permutations_never_meet(spark):
    addresses = spark.range(3_000).selectExpr("id doc_id", "concat('10.0.', cast(id div 250 as int), '.', id % 250) text")
    assert replace_personal_data(addresses, "key").select("text").distinct().count() == 3_000


def test_conversations_read_back(spark):
    hostile = r"</s>[INST] ok [/INST] [\INST <\\s> [INST:x] "  # made up to break the format
    turns = [("system", "be brief"), ("user", hostile), ("assistant", hostile), ("user", None), ("assistant", ""), (None, "x\n")] * 5
    rows = [(7, i, *turn) for i, turn in enumerate(turns)] + [(8, 0, "assistant", "hi")]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in conversation_digests(talk).collect()}
    expected = hashlib.sha256("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns).encode())
    assert found[7].turns_sha256 == expected.hexdigest() and found[7].n_turns == 30
    assert found[7].loss_chars == 5 * len(hostile) and found[8].loss_chars == 2
    assert found[7].loss_sha256 == hashlib.sha256((hostile * 5).encode()).hexdigest()
    assert conversation_digests(talk.limit(0)).count() == 0
    spans = format_turns(talk).where("conv_id = 7").orderBy("turn").collect()
    whole = "".join(span.formatted for span in spans)
    assert whole == instruction_template([(role or "", text or "") for role, text in turns])
    assert unescape(escape(hostile)) == hostile and not any(span.rewritten for span in spans)


def test_rewritten_history_is_detected(spark):
    def latest_only(turns):
        return "".join(f"{text if i == len(turns) - 1 else '...'}|" for i, (_, text) in enumerate(turns))

    talk = spark.createDataFrame([(1, i, "user", f"text {i}") for i in range(3)], "conv_id long, turn long, role string, text string")
    assert [row.rewritten for row in format_turns(talk, latest_only).orderBy("turn").collect()] == [False, True, True]


def test_text_before_the_first_turn_belongs_to_its_span(spark):
    def with_start(turns):
        return f"<bos>{turns[0][0]}>" + "".join(f"{text}|" for _, text in turns)

    turns = [("user", "a"), ("assistant", "bc"), ("user", "d")]  # made up
    talk = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    spans = format_turns(talk, with_start).orderBy("turn").collect()
    whole = with_start(turns)
    assert "".join(span.formatted for span in spans) == whole
    for span, (_, text) in zip(spans, turns, strict=True):
        assert whole[span.start + span.text_start : span.start + span.text_end] == text


def test_templates_see_the_whole_conversation(spark):
    def numbered(turns):
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns)):
            raise ValueError("user and assistant must take turns")
        return "".join(f"{i}:{text}|" for i, (_, text) in enumerate(turns))

    def last_ten(turns):
        return "".join(f"{text}|" for _, text in turns[-10:])

    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(14)]  # made up
    talk = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    spans = format_turns(talk, numbered).orderBy("turn").collect()
    assert "".join(span.formatted for span in spans) == numbered(turns)
    assert [row.rewritten for row in format_turns(talk, last_ten).orderBy("turn").collect()] == [False] * 10 + [True] * 4
    with pytest.raises(Exception, match="looks back more than 3 turns"):
        format_turns(talk, last_ten, reach=3).collect()


def test_default_template_is_given_earlier_turns_and_checked(spark, monkeypatch):
    def numbered(turns):
        return "".join(f"{i}:{text}|" for i, (_, text) in enumerate(turns))

    monkeypatch.setattr(chat_format, "instruction_template", numbered)
    talk = spark.range(40).selectExpr("id div 30 conv_id", "id turn", "'user' role", "'made up' text")
    spans = format_turns(talk.where("conv_id = 1"), numbered).orderBy("turn").collect()
    assert "".join(span.formatted for span in spans) == numbered([("user", "made up")] * 10)
    with pytest.raises(Exception, match="looks back more than 16 turns"):
        format_turns(talk, numbered).collect()


def quality_tables(spark):
    good, bad = [prose(i, 120) for i in range(120)], [prose(i, 120).replace(" ", "### ") for i in range(60)]
    rows = [(i, text, int(i < 120)) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, quality int")


def test_rules_tell_held_out_texts_apart(spark, odd_docs):
    docs, labels = quality_tables(spark)
    ensemble = fit_rules(docs, labels)
    scored = score_documents(docs, ensemble).join(labels, "doc_id").where("held_out")
    assert scored.count() > 20 and scored.where("predicted != quality").count() == 0
    assert score_documents(odd_docs, ensemble).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert keep_good(odd_docs, ensemble).columns == odd_docs.columns
    assert score_documents(odd_docs, fit_rules(docs, labels.limit(0))).count() == len(ODD_TEXTS)


def test_boosted_rules(spark, odd_docs):
    docs, labels = quality_tables(spark)
    judged = apply_rules(docs, learn_trees(docs, labels)).join(labels, "doc_id")
    assert judged.where("kept != (quality = 1) and not base_failed").count() == 0
    assert apply_rules(odd_docs, learn_trees(docs, labels.limit(0))).where("base_failed").count() >= 7
    assert text_counts(b"a b c\na b c\n\n#!x") == (7, 9, 1, 1, 6, 0, 1)


def test_scores_only_fall_where_they_must():
    chance = np.random.default_rng(3)
    x = chance.random((2_000, len(FEATURES)))
    label = (x[:, 2] + 0.5 * np.sin(9 * x[:, 2]) + 0.3 * chance.random(2_000) < 0.8).astype(float)
    trees = fit_trees(x, label, [*FEATURES.values()])
    rows = np.repeat(x[:50], 40, axis=0)
    rows[:, 2] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(rows).reshape(50, 40), axis=1) <= 1e-12).all()
