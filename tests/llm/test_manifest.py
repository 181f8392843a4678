"""The hash tree of a dataset against one built in plain Python."""

from __future__ import annotations

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from eventlearn.llm.merkle import FIELDS, build_manifest, document_manifest, fold, proof_digest, row_digest
from tests.llm.conftest import prose


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: dict) -> str:
    return sha(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each node the siblings to its left and right at every level."""
    steps = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    steps[leaf].append(("".join(nodes[i] for i in run if i < node), "".join(nodes[i] for i in run if i > node)))
        nodes, under = [sha(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], steps


def plain_manifest(rows: list[dict], fanout: int) -> list[tuple]:
    groups: dict[str | None, list[tuple]] = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"], plain_leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[name])], fanout) for name in names]
    root, last = plain_tree([top for top, _ in trees], fanout)
    return [
        (doc_id, leaf, top, root, own + more)
        for name, (top, steps), more in zip(names, trees, last, strict=True)
        for (doc_id, leaf), own in zip(sorted(groups[name]), steps, strict=True)
    ]


def odd_rows(count: int) -> list[dict]:
    langs = [None, "", "en", "en", "en", "en", "de", "日本", "z"]
    texts = [None, "", "-", "0:", prose(3, 500), "ünï", "same", "same"]
    return [
        {
            "doc_id": i // 2 * 5 if i % 9 == 0 else i * 3 + 1,
            "source": None if i % 4 == 0 else f"s{i % 3}",
            "lang": langs[i * i % len(langs)] if i != 7 else "alone",
            "n_chars": None if i % 5 == 0 else i,
            "text": texts[i % len(texts)],
        }
        for i in range(count)
    ]


@pytest.mark.parametrize(("fanout", "levels", "count"), [(2, 10, 90), (2, 2, 90), (3, 1, 70), (2, 3, 1)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels, count):
    rows = odd_rows(count) + odd_rows(count)[:3]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([tuple(row.values()) for row in rows], schema).repartition(5)
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, FIELDS)).alias("leaf"), F.lit(1).alias("place"))
    manifest = build_manifest(leaves.drop("place"), fanout=fanout, levels=levels)
    found = manifest.withColumn("folded", fold(F.col("leaf"), F.col("steps"))).collect()
    assert all(row.folded == row.root for row in found)
    listed = [(r.doc_id, r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.steps]) for r in found]
    assert sorted(listed) == sorted(plain_manifest(rows, fanout))


def test_changed_documents_are_found(spark, tables_dir):
    given = spark.read.parquet(f"{tables_dir}/documents.parquet").select(*FIELDS).collect()
    expected = {row[0]: row for row in plain_manifest([row.asDict() for row in given], 2)}
    rows = document_manifest(spark, tables_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        _, leaf, subroot, root, steps = expected[row.doc_id]
        assert (row.leaf, row.subroot, row.root) == (leaf, subroot, root)
        assert row.proof_sha256 == sha(*(part for step in steps for part in step))
        assert row.verified == (crc32(str(row.doc_id).encode()) % 7 != 0) == (row.folded_root == root)


def test_empty_table_and_lone_row(spark):
    docs = spark.createDataFrame([(None, None, "x")], "doc_id long, lang string, leaf string")
    assert build_manifest(docs.limit(0)).count() == 0
    row = build_manifest(docs).withColumn("proof", proof_digest(F.col("steps"))).first()
    assert (row.subroot, row.root, row.steps, row.proof) == ("x", "x", [], sha(""))
