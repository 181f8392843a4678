"""Issue label classifiers: TF-IDF features with a cross-validated decision tree
or random forest, and their reports.

The job splits the corpus about 80/20 by a hash of the text, fits the label
codes once on the training rows, computes the stateless term counts once,
and cross-validates the grid over five keyed folds with IDF refitted inside
every fit. The best grid point is refitted on all training rows, scored on
the test rows and reported as accuracy, grid scores and a table of rules.

Fitted reports are kept per session and input for the life of the process,
so the several reports of one fit do not repeat it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.text import MIN_DOC_FREQ, NUM_FEATURES, hashing_tf, idf, stop_word_remover, tokenizer
from eventlearn.operators.classify import (
    TunedModel,
    cross_validate_text,
    decision_tree,
    random_forest,
    tree_rules,
)
from eventlearn.operators.events import issue_texts
from eventlearn.operators.features import (
    bucket_slicer,
    deal_rows,
    fold_column,
    present_buckets,
    split_flag,
    spread,
    term_counts,
    unit_hash,
)
from eventlearn.plans.activity import EVENTS_TABLE
from eventlearn.plans.issues import CORPUS_TABLE, prepare_issues
from eventlearn.session import scratch_path
from eventlearn.sources import read_corpus, read_events, table_path, write_parquet
from eventlearn.sources.files import input_version
from eventlearn.sources.readers import infer_format

DEFAULT_SEED = 42
NUM_FOLDS = 5
# Grids searched by cross-validation.
TREE_MAX_BINS = (5, 7)
FOREST_NUM_TREES = (12, 20)
# A forest considers the square root of all 16,384 buckets at each split, which is one in 128.
FOREST_BUCKETS_PER_DRAW = math.isqrt(NUM_FEATURES)
# Depth of the text tree; the forest keeps MLlib's default depth of 5.
TREE_MAX_DEPTH = 12
# Bins of 4 bytes each that a part of the fitting rows may hold.
BINS_PER_PART = 80_000_000
# Parts that the fitting rows lie in, unless their bins need more.
MAX_FIT_PARTS = 24


@dataclass
class ClassifierReport:
    """Everything one tuned text classifier reports."""

    predictions: DataFrame
    accuracy: DataFrame
    grid_scores: DataFrame
    rules: DataFrame
    tuned: TunedModel
    labels: list[str]
    cached: list[DataFrame]

    def release(self) -> None:
        """Free the cached rows; the report can still be read, at the price of computing them again."""
        for frame in self.cached:
            frame.unpersist()


def _classifier(kind: str, seed: int):
    # Caching node ids saves walking down a deep tree again on each level. The
    # trees of a forest are shallow, and walking down them costs less than an id
    # per row and tree. It changes how the fit runs, not the model.
    if kind == "tree":
        tree = decision_tree("label_code", "features", maxDepth=TREE_MAX_DEPTH, seed=seed, cacheNodeIds=True)
        return tree, "maxBins", TREE_MAX_BINS
    if kind == "forest":
        forest = random_forest(
            "label_code", "features", seed=seed, featureSubsetStrategy=str(1 / FOREST_BUCKETS_PER_DRAW)
        )
        return forest, "numTrees", FOREST_NUM_TREES
    raise ValueError(f"unknown classifier kind {kind!r}")


def label_codes(train: DataFrame) -> StringIndexerModel:
    """Codes of all labels, the most frequent one first."""
    return StringIndexer(inputCol="label", outputCol="label_code", stringOrderType="frequencyDesc").fit(train)


def fitting_rows(
    train: DataFrame, train_rows: int, max_fit_rows: int | None, seed: int, n_buckets: int = NUM_FEATURES
) -> DataFrame:
    """The training rows to fit on: all, or if ``max_fit_rows`` is given about so many, chosen by a hash of the text.

    Every fit runs dozens of stages over them, and on each level every part
    sends counts for every node, so they lie in few parts; the bins of a part,
    one per row and bucket, stay within what a task can hold.
    """
    fit_rows = train_rows if max_fit_rows is None else min(train_rows, max_fit_rows)
    if fit_rows < train_rows:
        train = train.filter(unit_hash(["text"], seed, "fit") < fit_rows / train_rows)
    few_parts = max(20_000, -(-fit_rows // MAX_FIT_PARTS))
    rows_per_part = min(few_parts, max(5_000, BINS_PER_PART // n_buckets))
    return deal_rows(train, ["text", "label"], rows_per_part)


def tune_on(
    fitting: DataFrame,
    labeller: StringIndexerModel,
    kind: str,
    seed: int = DEFAULT_SEED,
    parallelism: int = 2,
    keep_fold_models: bool = False,
) -> TunedModel:
    """Cross-validate ``kind`` on featurized rows with ``text``, ``label`` and ``hashed_words``."""
    coded = labeller.transform(fitting).select(
        "label_code", "hashed_words", fold_column(["text"], NUM_FOLDS, seed).alias("fold")
    )
    classifier, grid_param, grid_values = _classifier(kind, seed)
    return cross_validate_text(
        coded, classifier, grid_param, grid_values, fold_col="fold", label_col="label_code",
        num_folds=NUM_FOLDS, parallelism=parallelism, keep_fold_models=keep_fold_models,
    )


def cached_term_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with their hashed term counts as ``hashed_words``, cached, so that each text is tokenized once."""
    counted = term_counts(spread(rows)).select(*rows.columns, "hashed_words")
    return counted.persist(StorageLevel.MEMORY_AND_DISK)


def slice_buckets(featurized: DataFrame, kind: str, fitting: Column | None = None):
    """Term counts with only the buckets that can matter, and the bucket of each position.

    MLlib keeps a bin per row and feature. Buckets found in too few fitting
    rows to get a weight are constant zero in every fit and never split on, so
    they are sliced away first. A single tree, its predictions and its metrics
    are unchanged by that. A forest draws one bucket in 128 at each split; for
    it, enough unused buckets stay to make that a whole number, so every bucket
    is drawn as often as it would be among all 16,384.
    Returns the featurized rows, the slicing stage (or None) and the bucket
    numbers of the feature positions (None when they are the buckets).
    """
    present = featurized if fitting is None else featurized.filter(fitting)
    buckets = present_buckets(present, "hashed_words", MIN_DOC_FREQ)
    if not buckets:
        return featurized, None, None
    if kind == "forest":
        unused = sorted(set(range(NUM_FEATURES)).difference(buckets))
        buckets = sorted(buckets + unused[: -len(buckets) % FOREST_BUCKETS_PER_DRAW])
    slicer = bucket_slicer(buckets, "all_buckets", "hashed_words")
    sliced = slicer.transform(featurized.withColumnRenamed("hashed_words", "all_buckets")).drop("all_buckets")
    return sliced, slicer, buckets


def classify_corpus(
    corpus: DataFrame,
    kind: str = "tree",
    seed: int = DEFAULT_SEED,
    parallelism: int = 2,
    max_fit_rows: int | None = None,
) -> ClassifierReport:
    """Split, tune, test and report a TF-IDF classifier over a ``text, label`` corpus.

    The fits take all training rows. With ``max_fit_rows`` they are limited to
    about so many, chosen by a hash of the text; predictions, accuracy and rule
    counts cover all rows even then.
    """
    spark = corpus.sparkSession
    rows = corpus.select("text", "label").withColumn("is_train", split_flag(["text"], 0.8, seed))
    counted = cached_term_counts(rows)
    featurized, _, buckets = slice_buckets(counted, kind, F.col("is_train"))
    train = featurized.filter(F.col("is_train"))
    test = featurized.filter(~F.col("is_train"))

    train_rows = train.count()
    labeller = label_codes(train)
    n_buckets = len(buckets or range(NUM_FEATURES))
    fitting = fitting_rows(train, train_rows, max_fit_rows, seed, n_buckets).persist(StorageLevel.MEMORY_AND_DISK)
    tuned = tune_on(fitting, labeller, kind, seed, parallelism, keep_fold_models=True)
    labels = list(labeller.labels)
    best: PipelineModel = tuned.cv_model.bestModel
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    predictions = decode.transform(best.transform(test)).select("text", "label", "predicted_label")

    majority = labels[0]
    hit = (F.col("label") == F.col("predicted_label")).cast("double")
    accuracy = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(hit).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_share"),
    ).select(F.lit(train_rows).cast("long").alias("train_rows"), "test_rows", "accuracy", "majority_share")
    value_name = "max_bins" if kind == "tree" else "num_trees"
    grid = tuned.grid_scores(spark, value_name)
    placed = best.stages[0].transform(train)
    names = [str(b) for b in buckets] if buckets else None
    rules = tree_rules(best.stages[-1], placed, feature_names=names, prediction_labels=labels, prediction_type="string")
    return ClassifierReport(predictions, accuracy, grid, rules, tuned, labels, [counted, fitting])


def classify_issues(
    spark: SparkSession, corpus_path: str, kind: str = "tree", seed: int = DEFAULT_SEED, fmt: str | None = None
) -> ClassifierReport:
    """Entry point: tune and test a classifier on the corpus at ``corpus_path``."""
    corpus = read_corpus(spark, corpus_path, fmt or infer_format(corpus_path))
    return classify_corpus(corpus, kind, seed)


def classify_events(
    spark: SparkSession, events_path: str, corpus_output: str, kind: str = "tree", seed: int = DEFAULT_SEED
) -> ClassifierReport:
    """Entry point: extract the labelled corpus from an event log, write it, then tune and test."""
    corpus = prepare_issues(spark, events_path, corpus_output)
    return classify_corpus(corpus, kind, seed)


# The latest report per session, folder and kind, with the version of the table it was fitted on.
_REPORTS: dict[tuple, tuple[tuple, ClassifierReport]] = {}


def _report(spark: SparkSession, tables_dir: str, kind: str, from_events: bool = False) -> ClassifierReport:
    key = (spark.sparkContext.applicationId, tables_dir, kind, from_events)
    path = table_path(tables_dir, EVENTS_TABLE if from_events else CORPUS_TABLE)
    version = input_version(spark, path)
    known, report = _REPORTS.get(key, (None, None))
    if known != version:
        if report:
            report.release()
        spark.catalog.refreshByPath(path)
        if from_events:
            report = classify_events(spark, path, scratch_path(spark, "issues-json"), kind)
        else:
            report = classify_issues(spark, path, kind)
        _REPORTS[key] = version, report
    return report


def issue_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the cross-validated issue tree."""
    return _report(spark, tables_dir, "tree").predictions


def issue_tree_test_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the issue tree and the majority-class share."""
    return _report(spark, tables_dir, "tree").accuracy


def issue_tree_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold accuracy per grid point of the issue tree."""
    return _report(spark, tables_dir, "tree").grid_scores


def issue_tree_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each grid point of the issue tree on each cross-validation fold."""
    return _report(spark, tables_dir, "tree").tuned.fold_scores(spark, "max_bins")


def issue_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen issue tree as leaf rules."""
    return _report(spark, tables_dir, "tree").rules


def issue_forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the cross-validated issue forest."""
    return _report(spark, tables_dir, "forest").predictions


def issue_forest_test_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the issue forest and the majority-class share."""
    return _report(spark, tables_dir, "forest").accuracy


def issue_forest_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold accuracy per grid point of the issue forest."""
    return _report(spark, tables_dir, "forest").grid_scores


def issue_forest_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each grid point of the issue forest on each cross-validation fold."""
    return _report(spark, tables_dir, "forest").tuned.fold_scores(spark, "num_trees")


def issue_forest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tree of the chosen issue forest as leaf rules."""
    return _report(spark, tables_dir, "forest").rules


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """``label, predicted_label, rows``: test rows per true and predicted label pair."""
    return predictions.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("rows"))


def issue_tree_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of the issue tree per true and predicted label."""
    return confusion_counts(_report(spark, tables_dir, "tree").predictions)


def issue_forest_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of the issue forest per true and predicted label."""
    return confusion_counts(_report(spark, tables_dir, "forest").predictions)


def events_to_issue_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of a tree tuned on the corpus extracted from the event log."""
    return _report(spark, tables_dir, "tree", from_events=True).predictions


def events_to_issue_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of a forest tuned on the corpus extracted from the event log."""
    return _report(spark, tables_dir, "forest", from_events=True).predictions


# ------------------------------------------------------------ saved scorer


def fit_label_model(
    corpus: DataFrame, seed: int = DEFAULT_SEED, parallelism: int = 2, max_fit_rows: int | None = None
) -> PipelineModel:
    """A self-contained text-to-label model tuned on ``corpus``, or if given on about ``max_fit_rows`` of its rows.

    Its stages tokenize, drop stop words, hash, keep the buckets the corpus
    uses, weight by IDF, classify and decode the label, so it scores raw
    ``text`` columns, batch or stream.
    """
    counted = cached_term_counts(corpus.select("text", "label"))
    train, slicer, buckets = slice_buckets(counted, "tree")
    labeller = label_codes(train)
    n_buckets = len(buckets or range(NUM_FEATURES))
    fitting = fitting_rows(train, train.count(), max_fit_rows, seed, n_buckets).persist(StorageLevel.MEMORY_AND_DISK)
    tuned = tune_on(fitting, labeller, "tree", seed, parallelism)
    best: PipelineModel = tuned.cv_model.bestModel
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(labeller.labels))
    hashing = [hashing_tf("filtered_words", "all_buckets"), slicer] if slicer else [hashing_tf("filtered_words", "hashed_words")]
    stages = [
        tokenizer("text", "words"),
        stop_word_remover("words", "filtered_words"),
        *hashing,
        *best.stages,
        decode,
    ]
    fitting.unpersist()
    counted.unpersist()
    return PipelineModel(stages=stages)


def train_and_save_label_model(spark: SparkSession, corpus_path: str, model_path: str, fmt: str | None = None) -> str:
    """Tune the label model on a corpus and save it at ``model_path``."""
    corpus = read_corpus(spark, corpus_path, fmt or infer_format(corpus_path))
    fit_label_model(corpus).write().save(model_path)
    return model_path


def predict_issue_labels(model: PipelineModel, events: DataFrame) -> DataFrame:
    """``event_id, text, predicted_label`` for every issue event of a (batch or streaming) log."""
    return model.transform(issue_texts(events)).select("event_id", "text", "predicted_label")


_SAVED_MODELS: dict[tuple, tuple[tuple, str]] = {}


def saved_label_model(spark: SparkSession, tables_dir: str) -> str:
    """Path of the label model tuned on the folder's corpus, fitted and saved once per session and version of it."""
    key, corpus_path = (spark.sparkContext.applicationId, tables_dir), table_path(tables_dir, CORPUS_TABLE)
    version = input_version(spark, corpus_path)
    known, path = _SAVED_MODELS.get(key, (None, ""))
    if known != version:
        spark.catalog.refreshByPath(corpus_path)
        path = train_and_save_label_model(spark, corpus_path, scratch_path(spark, "label-model"))
        _SAVED_MODELS[key] = version, path
    return path


def issue_event_label_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label for every issue event, from a tree model fitted on the corpus, saved and reloaded."""
    model = PipelineModel.load(saved_label_model(spark, tables_dir))
    events = read_events(spark, table_path(tables_dir, EVENTS_TABLE))
    return predict_issue_labels(model, events)


# ------------------------------------------------------------ label audit


def audit_labels(corpus: DataFrame, seed: int = DEFAULT_SEED, max_fit_rows: int | None = None) -> DataFrame:
    """Predict the label of every text with a tree that was not fitted on it.

    Texts are dealt into folds; each fold is predicted by a tree fitted on the
    rows of the others, or if given on about ``max_fit_rows`` of them. Returns one row
    per text and label: ``rows`` with both, the ``predicted_label``, the
    ``label_share`` of fitting rows in the text's leaf that carry the label,
    and whether the label is ``suspect`` because another one is predicted.
    """
    spark = corpus.sparkSession
    counted = cached_term_counts(corpus.select("text", "label", fold_column(["text"], NUM_FOLDS, seed).alias("fold")))
    rows, _, buckets = slice_buckets(counted, "tree")
    n_buckets = len(buckets or range(NUM_FEATURES))
    sizes = {row["fold"]: row["count"] for row in rows.groupBy("fold").count().collect()}
    audited = scratch_path(spark, "label-audit")
    for fold in sizes:
        others = rows.where(F.col("fold") != fold)
        codes = label_codes(others)
        fitting = fitting_rows(others, sum(sizes.values()) - sizes[fold], max_fit_rows, seed, n_buckets)
        tree = decision_tree("label_code", "features", maxDepth=TREE_MAX_DEPTH, maxBins=7, seed=seed, cacheNodeIds=True)
        coded = codes.transform(fitting).select("label_code", "hashed_words").persist(StorageLevel.MEMORY_AND_DISK)
        model = Pipeline(stages=[idf("hashed_words", "features"), tree]).fit(coded)
        coded.unpersist()
        pairs = rows.where(F.col("fold") == fold).groupBy("text", "label")
        scored = model.transform(pairs.agg(F.count(F.lit(1)).alias("rows"), F.first("hashed_words").alias("hashed_words")))
        names = F.array(*map(F.lit, codes.labels))
        predicted = F.get(names, F.col("prediction").cast("int"))
        share = F.get(vector_to_array("probability"), F.array_position(names, F.col("label")).cast("int") - 1)
        report = scored.select(
            "text",
            "label",
            "rows",
            predicted.alias("predicted_label"),
            F.coalesce(share, F.lit(0.0)).alias("label_share"),
            (predicted != F.col("label")).alias("suspect"),
        )
        write_parquet(report, audited, mode="append")
    counted.unpersist()
    schema = "text string, label string, rows bigint, predicted_label string, label_share double, suspect boolean"
    return spark.read.schema(schema).parquet(audited) if sizes else spark.createDataFrame([], schema)


def issue_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus text and label with the label that a model not fitted on the text predicts."""
    return audit_labels(read_corpus(spark, table_path(tables_dir, CORPUS_TABLE)))
