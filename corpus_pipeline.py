"""Prepares a corpus for training: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage takes the session, the documents that are left and the folder of
tables, and returns a DataFrame. All but the last keep the documents' columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.batches import read_table
from eventlearn.llm.byte_bpe import encode_and_compare
from eventlearn.llm.components import store
from eventlearn.llm.decontaminate import drop_contaminated
from eventlearn.llm.ngram_join import keep_one
from eventlearn.llm.pseudonyms import pseudonym_key, replace_personal_data
from eventlearn.llm.rule_ensemble import fit_rules, keep_good


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones rejects."""
    return keep_good(docs, fit_rules(docs, read_table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    replaced = replace_personal_data(docs, pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every text, and whether they decode to the same text."""
    encoded = encode_and_compare(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "restored")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pseudonyms", pseudonymise),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"), batch_bytes="8m")
    return docs
