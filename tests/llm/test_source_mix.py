"""The mix of sources: targets, schedule and blocks."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlearn.llm.source_mix import count_words, document_mix, plan_mix, rotating_weights, schedule
from tests.llm.conftest import prose


def plain_targets(sizes: dict, weights: dict, most: int) -> dict:
    """Hand out what is left by weight, until no source is above its limit."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= level * weights[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        left, open_ = left - sum(most * sizes[s] for s in full), open_ - full
    return target


def odd_documents(spark):
    """One large source, some small ones, one without a name, one without words, and a repeated row."""
    rows = [(i, prose(i, 40 + i % 90), "big" if i % 3 else f"s{i % 5}", "x") for i in range(200)]
    rows += [(900, prose(1, 7), None, "x"), (901, None, "void", "x"), (902, "", "s1", "x"), (5, prose(5, 45), "big", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.mark.parametrize("block_words", [1, 50, 100_000])
def test_mix_meets_the_targets(spark, block_words):
    sizes = count_words(odd_documents(spark))
    weights = rotating_weights(sizes)
    listed = {row.group: row.weight for row in weights.collect()}
    order = sorted(listed, key=lambda name: (name == "", name))
    assert [listed[name] for name in order] == [(5, 2, 1)[i % 3] for i in range(len(order))]

    rows, mix = plan_mix(sizes, weights, block_words=block_words)
    rows, parts = rows.collect(), mix.collect()
    total = {row.group: row.source_size for row in rows}
    expected = plain_targets(total, listed, 3)
    taken, words = defaultdict(int), defaultdict(int)
    slots = defaultdict(int)
    for part in parts:
        taken[part.group] += part.n_words
        words[part.row] += part.n_words
        slots[part.slot] += part.n_words
    assert all(0 < n <= block_words for n in slots.values())
    for row in rows:
        assert row.target == pytest.approx(expected[row.group])
        assert abs(taken[row.group] - row.target) <= 0.5
        assert row.size * (taken[row.group] // max(row.source_size, 1)) <= words[row.row] <= 3 * row.size


def test_every_stretch_comes_close_to_the_weights(spark):
    blocks = {"a": 700, "b": 200, "c": 99, "d": 1}
    firsts = dict(zip(blocks, [0, 700, 900, 999], strict=True))
    table = spark.createDataFrame([(g, firsts[g], n) for g, n in blocks.items()], "group string, first_point long, blocks long")
    rows = schedule(table, 10, run=64).orderBy("slot").collect()
    assert len(rows) == len({row.slot for row in rows}) == 1000
    seen = defaultdict(int)
    for i, row in enumerate(rows):
        assert row["rank"] == seen[row.group]
        seen[row.group] += 1
        assert all(abs(seen[g] - (i + 1) * n / 1000) < 4 for g, n in blocks.items())
    assert seen == blocks


def test_documents_of_a_folder(spark, tables_dir):
    first, second = (sorted(map(tuple, document_mix(spark, tables_dir).collect())) for _ in range(2))
    assert first == second and len(first) == spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    empty = count_words(odd_documents(spark).limit(0))
    rows, mix = plan_mix(empty, rotating_weights(empty))
    assert rows.count() == mix.count() == 0
    nothing = count_words(odd_documents(spark).withColumn("text", F.lit(None).cast("string")))
    assert plan_mix(nothing, rotating_weights(nothing))[1].count() == 0
