"""Repeated bytes, near copies and benchmark items against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from eventlearn.llm.components import connect
from eventlearn.llm.decontaminate import drop_contaminated, find_contained
from eventlearn.llm.ngram_join import bits_apart, compare_groups, group_similar, keep_one, sketch, visit_nodes
from eventlearn.llm.shingles import shingle_words
from eventlearn.llm.suffix_dedup import WINDOW, remove_repeats
from tests.llm.conftest import ODD_TEXTS, prose


def kept_bytes(texts: list[bytes]) -> list[bytes]:
    seen, kept = set(), []
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - WINDOW + 1):
            window = text[start : start + WINDOW]
            if window in seen:
                covered[start : start + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept.append(bytes(byte for byte, cut in zip(text, covered, strict=True) if not cut))
    return kept


def test_repeated_windows_are_cut(spark, odd_docs):
    expected = kept_bytes([(text or "").encode() for text in ODD_TEXTS])
    for parts in (1, 5):
        rows = remove_repeats(odd_docs.repartition(parts)).collect()
        assert {row.doc_id: bytes(row.kept) for row in rows} == dict(enumerate(expected))
        assert all(row.n_removed == row.n_bytes - len(row.kept) for row in rows)
    assert remove_repeats(odd_docs.limit(0)).count() == 0


def test_one_copy_of_a_repeated_row_stays(spark):
    rows = [(1, prose(4, 60)), (2, prose(2, 80)), (2, prose(2, 80)), (2, prose(3, 70)), (3, prose(3, 70)), (3, "short"), (3, "short")]
    expected = kept_bytes([text.encode() for _, text in sorted(rows)])
    for parts in (1, 7):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert sorted((row.doc_id, bytes(row.kept)) for row in found) == sorted(zip([i for i, _ in sorted(rows)], expected))


def groups_of(texts: dict[int, str | None]) -> dict[int, int]:
    sets, group = {i: shingle_words((text or "").encode()) for i, text in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if own == high else own for i, own in group.items()}
    return group


def test_texts_stay_in_place_when_few_copies_are_dropped(spark, odd_docs, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        keep_one(odd_docs).explain()
    finally:
        spark.conf.set(threshold, usual)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_copies_are_grouped(spark, odd_docs):
    rows = group_similar(odd_docs).collect()
    assert {row.doc_id: row.component_id for row in rows} == groups_of(dict(enumerate(ODD_TEXTS)))
    assert keep_one(odd_docs).columns == odd_docs.columns
    assert group_similar(odd_docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    rows = [(1, prose(2, 80)), (2, prose(3, 80)), (2, prose(2, 78) + " new end"), (3, prose(3, 80)), (4, "once"), (4, "once"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id, row.component_id) for row in group_similar(docs).collect())
    assert found == [(1, 1), (2, 1), (2, 2), (3, 2), (4, 4), (4, 4), (4, 4)]
    kept = {tuple(row) for row in keep_one(docs).collect()}
    assert kept == {rows[0], rows[1], rows[4], rows[6]} and keep_one(docs).count() == 4


def test_pages_of_one_template_never_meet(spark):
    # Each page changes four words of the template, too many for a link; one shorter text has the template's words.
    nodes = spark.range(3_000).selectExpr("7L token", "id a", "100 size", "20 place", "id component", "3001L n_sets", "0L low")
    shorter = spark.sql("select 7L token, 5000L a, 50 size, 0 place, 5000L component, 3001L n_sets, 0L low")
    assert compare_groups(nodes.unionByName(shorter)).count() == 0


def test_large_groups_of_near_copies(spark):
    chance, texts = random.Random(5), {}
    for i in range(160):
        words = prose(i % 4, 70).split()
        for _ in range(chance.randint(0, 3)):
            words[chance.randrange(70)] = f"edit{chance.randrange(1000)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for node_sets in (10_000, 12):
        found = group_similar(docs, node_sets=node_sets).collect()
        assert {row.doc_id: row.component_id for row in found} == groups_of(texts)


def test_sets_with_one_common_shingle_are_spread(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    usual = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        nodes = spark.range(4_000).selectExpr("7L token", "id signature", "100 size", "0 place", "true spread")
        tasks = visit_nodes(nodes).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    finally:
        spark.conf.set(coalesce, usual)
    assert sum(row.n for row in tasks) == 4_000 and max(row.n for row in tasks) < 1_000
    sets = spark.range(60).selectExpr("7L token", "id a", "100 size", "0 place", "id % 3 component", "60L n_sets", "0L low")
    for node_sets in (7, 100):
        pairs = {frozenset(row) for row in compare_groups(sets, node_sets).collect()}
        assert pairs == {frozenset(pair) for pair in combinations(range(60), 2) if (pair[0] - pair[1]) % 3}


def test_sketches_never_differ_more_than_their_sets(spark):
    chance, rows = np.random.default_rng(3), []
    for size in (1, 5, 63, 64, 65, 100, 128, 129, 1_000, 5_000):
        hashes = chance.integers(0, 2**64, 2 * size + 8, dtype=np.uint64)
        for other in {size, size * 3 // 4 + 1, size * 4 // 3}:
            for start in {0, size // 8, size}:
                one, two = hashes[:size], hashes[start : start + other]
                rows.append((sketch(one).tolist(), sketch(two).tolist(), len(np.setxor1d(one, two))))
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, different int")
    found = pairs.select(bits_apart(F.col("a"), F.col("b")).alias("apart"), "different").collect()
    assert all(row.apart <= row.different for row in found)
    assert all(row.apart > 0 for row in found if row.different % 2)
    assert all(7 * row.apart > 2 * 5_000 for row in found if row.different == 10_000)


def test_components_of_a_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = {row.node: row.component for row in connect(chain).collect()}
    assert found == dict.fromkeys(range(1, 60), 0)


def test_short_items_are_found_inside_long_texts(spark):
    texts = {1: f"{prose(1, 500)} Three  small\nwords {prose(2, 500)}", 2: prose(1, 900), 3: "small words", 4: "three small words"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, "three small words"), (2, "small"), (3, "words small")], "item_id long, text string")
    found = sorted((row.doc_id, row.item_id) for row in find_contained(docs, items).collect())
    assert found == [(1, 1), (1, 2), (3, 2), (4, 1), (4, 2)]


def test_items_are_found_inside_long_texts(spark, odd_docs):
    item, gone = prose(9, 40), prose(11, 40)
    hidden = f"{prose(5, 3000)} {item} {prose(6, 900)}"
    partly = f"{prose(5, 300)} {' '.join(item.split()[:20])}"
    more = spark.createDataFrame([(50, hidden), (51, partly), (50, hidden)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    items = spark.createDataFrame([(1, item), (2, gone), (3, None), (4, "")], "item_id long, text string")
    for block_bytes in (1, 1_000_000):
        found = find_contained(docs, items, block_bytes=block_bytes).collect()
        assert [(row.doc_id, row.item_id, row.containment) for row in found] == [(50, 1, 1.0)] * 2
    assert drop_contaminated(docs, items).count() == docs.count() - 2
    assert find_contained(docs, items.limit(0)).count() == 0


