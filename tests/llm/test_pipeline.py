"""The corpus pipeline from the first stage to the last on small tables made for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_duplicates import groups_of


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_takes_effect(spark, workdir, tokenizer_dir, empty):
    item = "which of these seven answers names the only river that flows through both of the old towns"
    texts = [prose(i, 120) for i in range(120)] + [prose(i, 120).replace(" ", "### ") for i in range(60)]
    texts += [prose(1, 118) + " other end", f"{prose(201, 60)} {item} {prose(202, 60)}", prose(203, 119) + " ann@mail.example.com"]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(not 120 <= i < 180)) for i in range(183)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        (table.limit(0) if empty else table).write.parquet(f"{workdir}/{name}.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, workdir).collect()}
    first_of_groups = set(groups_of(dict(enumerate(texts[:120]))).values())
    assert set(found) == (set() if empty else {*first_of_groups, 182})
    assert all(row.restored and row.n_tokens == len(row.ids) for row in found.values())
