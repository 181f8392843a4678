"""Corpus jobs: tokens, hashed term counts, inverse document frequencies and
TF-IDF weights of labelled issue texts, plus a split and folds of its rows.

Per-text outputs are computed once per distinct text (a shuffle on the text
with partial aggregation), while document frequencies count every corpus
row, repeats included, as the classifiers' IDF stage does.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.text import (
    ENGLISH_STOP_WORDS,
    MIN_DOC_FREQ,
    featurize_terms,
    stop_word_remover,
    tokenizer,
)
from eventlearn.operators.events import extract_labelled_issues
from eventlearn.operators.features import fold_column, split_flag, spread
from eventlearn.plans.activity import load_events
from eventlearn.plans.issues import LABELLED_ISSUE_EXTRACTION_SQL, load_corpus

TOP_TOKENS = 100


def distinct_texts(corpus: DataFrame) -> DataFrame:
    """One row per distinct text."""
    return corpus.select("text").distinct()


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct corpus text."""
    texts = distinct_texts(load_corpus(spark, tables_dir))
    return tokenizer("text", "tokens").transform(texts)


def corpus_filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct corpus text without English stop words."""
    texts = distinct_texts(load_corpus(spark, tables_dir))
    words = tokenizer("text", "words").transform(texts)
    return stop_word_remover("words", "tokens").transform(words).select("text", "tokens")


def term_entries(tf: str | Column) -> Column:
    """``(bucket, tf)`` structs of a hashed term-count vector (always sparse)."""
    raw = F.unwrap_udt(F.col(tf) if isinstance(tf, str) else tf)
    return F.zip_with(raw["indices"], raw["values"], lambda i, v: F.struct(i.alias("bucket"), v.cast("long").alias("tf")))


def corpus_term_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per hashed bucket of every distinct corpus text."""
    texts = featurize_terms(distinct_texts(load_corpus(spark, tables_dir)))
    return texts.select("text", F.inline(term_entries("hashed_words")))


def bucket_doc_freq(corpus: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``bucket, doc_freq, idf`` for every hashed bucket found in at least one corpus row.

    Every row counts, repeats included. The document frequencies are a
    distributed count of each row's distinct buckets; the weight is the one
    the IDF stage applies: ln((n + 1) / (df + 1)), or 0 below ``min_doc_freq``.
    """
    counted = featurize_terms(spread(corpus.select("text")))
    n = corpus.count()
    buckets = counted.select(F.explode(F.unwrap_udt("hashed_words")["indices"]).alias("bucket"))
    df = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    weight = F.when(
        F.col("doc_freq") >= F.lit(min_doc_freq),
        F.log((F.lit(float(n)) + 1.0) / (F.col("doc_freq").cast("double") + 1.0)),
    ).otherwise(F.lit(0.0))
    return df.select(F.col("bucket").cast("int"), "doc_freq", weight.alias("idf"))


def corpus_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of every hashed bucket of the corpus."""
    return bucket_doc_freq(load_corpus(spark, tables_dir))


def tfidf_rows(corpus: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``text, bucket, tf, weight`` for every distinct text, with IDF over all rows.

    The per-text output needs one shuffle on the text anyway; it also counts
    each text's repeats, so every distinct text is tokenized once and a
    bucket's document frequency is the sum of the repeat counts of the texts
    holding it. The weight is the one the IDF stage applies. The IDF table
    has at most one row per hashed bucket, so it is broadcast. Each text is
    cached once, with its buckets as a list.
    """
    texts = corpus.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    counted = featurize_terms(texts).select("text", "copies", term_entries("hashed_words").alias("terms"))
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    n = counted.agg(F.sum("copies")).first()[0] or 0
    doc_freq = counted.select("copies", F.inline("terms")).groupBy("bucket").agg(F.sum("copies").alias("doc_freq"))
    weights = doc_freq.select(
        "bucket",
        F.when(
            F.col("doc_freq") >= F.lit(min_doc_freq),
            F.log((F.lit(float(n)) + 1.0) / (F.col("doc_freq").cast("double") + 1.0)),
        )
        .otherwise(F.lit(0.0))
        .alias("idf"),
    )
    return counted.select("text", F.inline("terms")).join(F.broadcast(weights), "bucket").select(
        "text", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def issue_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF term weights of every distinct text of the labelled corpus."""
    return tfidf_rows(load_corpus(spark, tables_dir))


def event_issue_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF term weights of the corpus extracted from the event log."""
    return tfidf_rows(extract_labelled_issues(load_events(spark, tables_dir)))


def token_doc_freq(corpus: DataFrame, k: int = TOP_TOKENS) -> DataFrame:
    """The ``k`` tokens found in the most corpus rows, with those row counts.

    Each row contributes each of its distinct filtered tokens once; the
    counts are exact (a word count with map-side combining) and only the top
    is sorted.
    """
    words = tokenizer("text", "words").transform(spread(corpus.select("text")))
    tokens = stop_word_remover("words", "tokens").transform(words)
    per_row = tokens.select(F.explode(F.array_distinct("tokens")).alias("token"))
    counts = per_row.groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("token")).limit(k)


def approx_corpus_token_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of the most common corpus tokens."""
    return token_doc_freq(load_corpus(spark, tables_dir))


# Where a row is stored: copies of one text fall on either side, so shares hold however often a text repeats.
ROW_PLACE = ("_metadata.file_name", "_metadata.row_index")


def corpus_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every corpus row with its side of an 80/20 split, drawn row by row and the same for the same files."""
    corpus = load_corpus(spark, tables_dir)
    return corpus.select("text", "label", split_flag(ROW_PLACE, 0.8, seed).alias("is_train"))


def corpus_cv_folds(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every corpus row with one of five cross-validation folds, drawn row by row."""
    corpus = load_corpus(spark, tables_dir)
    return corpus.select("text", "label", fold_column(ROW_PLACE, 5, seed).alias("fold"))


def label_dictionary(corpus: DataFrame) -> DataFrame:
    """Labels by falling row count, ties alphabetical, with their code and count."""
    model = StringIndexer(inputCol="label", outputCol="label_code", stringOrderType="frequencyDesc").fit(corpus)
    spark = corpus.sparkSession
    codes = spark.createDataFrame([(v, float(i)) for i, v in enumerate(model.labels)], "label string, code double")
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return codes.join(counts, "label", "left").select("label", "code", "rows")


def corpus_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label code dictionary of the corpus, most frequent label first."""
    return label_dictionary(load_corpus(spark, tables_dir))


# The same results stated in SQL over the same tables (DuckDB dialect), one
# constant per query; the tests compare each query with its statement.
# The bucket of a token is MurmurHash3 x86_32 (seed 42) of its bytes modulo
# 16,384, written out in SQL with exact arithmetic modulo 2^32. Tokens are
# ASCII, so bytes are characters.

_M = "4294967296"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) * {2 ** r}) % {_M} + ({x}) // {2 ** (32 - r)})"


def _mix_k(k: str) -> str:
    return f"(({_rotl(f'(({k}) * 3432918353) % {_M}', 15)}) * 461845907) % {_M}"


_BLOCK = " + ".join(f"ascii(substr(token, i * 4 + {j + 1}, 1)) * {256 ** j}" for j in range(4))
_TAIL = " + ".join(
    f"CASE WHEN n % 4 >= {j + 1} THEN ascii(substr(token, n - n % 4 + {j + 1}, 1)) * {256 ** j} ELSE 0 END"
    for j in range(3)
)


def _bucket_sql(tokens_sql: str) -> str:
    """``token, bucket`` for every row of ``tokens_sql`` (a query with a ``token`` column)."""
    body = f"(({_rotl('xor(h, ' + _mix_k('k') + ')', 13)}) * 5 + 3864292196) % {_M}"
    return f"""
SELECT token, CAST(xor(h, h // 65536) % 16384 AS INTEGER) AS bucket FROM (
 SELECT token, (h * 3266489909) % {_M} AS h FROM (
  SELECT token, xor(h, h // 8192) AS h FROM (
   SELECT token, (h * 2246822507) % {_M} AS h FROM (
    SELECT token, xor(xor(h, n::HUGEINT), xor(h, n::HUGEINT) // 65536) AS h FROM (
     SELECT token, n, CASE WHEN n % 4 = 0 THEN h ELSE xor(h, {_mix_k('(' + _TAIL + ')::HUGEINT')}) END AS h FROM (
      SELECT token, n, list_reduce(list_transform(range(0, n // 4), lambda i: ({_BLOCK})::HUGEINT),
                                   lambda h, k: {body}, 42::HUGEINT) AS h
      FROM (SELECT token, length(token) AS n FROM ({tokens_sql}))))))))
"""


_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
TOKENS_SQL = "list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]'), lambda t: length(t) >= 2)"
FILTERED_TOKENS_SQL = f"list_filter({TOKENS_SQL}, lambda t: NOT list_contains({_STOP_LIST}, t))"

CORPUS_TOKENS_SQL = f"""
SELECT text, {TOKENS_SQL} AS tokens FROM (SELECT DISTINCT text FROM issue_corpus)
"""

CORPUS_FILTERED_TOKENS_SQL = f"""
SELECT text, {FILTERED_TOKENS_SQL} AS tokens FROM (SELECT DISTINCT text FROM issue_corpus)
"""


def _tfidf_sql(corpus_sql: str, with_weight: bool, per_bucket: bool = False) -> str:
    return f"""
WITH corpus AS (SELECT row_number() OVER () AS rid, text FROM ({corpus_sql})),
row_tokens AS (SELECT rid, text, unnest({FILTERED_TOKENS_SQL}) AS token FROM corpus),
buckets AS ({_bucket_sql('SELECT DISTINCT token FROM row_tokens')}),
row_buckets AS (SELECT r.rid, r.text, b.bucket FROM row_tokens r JOIN buckets b USING (token)),
df AS (SELECT bucket, count(DISTINCT rid) AS doc_freq FROM row_buckets GROUP BY bucket),
idf AS (SELECT bucket, doc_freq,
               CASE WHEN doc_freq >= 10 THEN ln(((SELECT count(*) FROM corpus) + 1.0) / (doc_freq + 1.0))
                    ELSE 0.0 END AS idf FROM df),
text_tokens AS (SELECT text, unnest({FILTERED_TOKENS_SQL}) AS token FROM (SELECT DISTINCT text FROM corpus)),
tf AS (SELECT t.text, b.bucket, count(*) AS tf FROM text_tokens t JOIN buckets b USING (token) GROUP BY 1, 2)
""" + (
        "SELECT bucket, doc_freq, idf FROM idf"
        if per_bucket
        else "SELECT tf.text, tf.bucket, tf.tf, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (bucket)"
        if with_weight
        else "SELECT text, bucket, tf FROM tf"
    )


CORPUS_TERM_BUCKETS_SQL = _tfidf_sql("SELECT text FROM issue_corpus", with_weight=False)
CORPUS_IDF_WEIGHTS_SQL = _tfidf_sql("SELECT text FROM issue_corpus", with_weight=False, per_bucket=True)
ISSUE_TFIDF_FEATURES_SQL = _tfidf_sql("SELECT text FROM issue_corpus", with_weight=True)
EVENT_ISSUE_TFIDF_SQL = _tfidf_sql(
    "SELECT text FROM (" + LABELLED_ISSUE_EXTRACTION_SQL + ")", with_weight=True
)

APPROX_CORPUS_TOKEN_DOC_FREQ_SQL = f"""
WITH corpus AS (SELECT row_number() OVER () AS rid, text FROM issue_corpus),
row_tokens AS (SELECT DISTINCT rid, unnest({FILTERED_TOKENS_SQL}) AS token FROM corpus)
SELECT token, count(*) AS rows FROM row_tokens GROUP BY token ORDER BY rows DESC, token LIMIT 100
"""

CORPUS_LABEL_INDEX_SQL = """
WITH counts AS (SELECT label, count(*) AS rows FROM issue_corpus GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS code, rows FROM counts
"""
