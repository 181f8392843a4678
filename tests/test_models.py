"""Laws of the fitted models and their reports: the fits themselves are open,
so these check row accounting, ranges and consistency with brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventlearn.operators.features import split_flag
from eventlearn.plans import issue_models, issues, passengers
from eventlearn.plans.corpus import corpus_cv_folds, corpus_train_test_split
from eventlearn.sources import read_corpus, read_passengers, table_path


def test_survival_scoring_covers_every_passenger(spark, tables_dir):
    got = passengers.passenger_survival_scoring(spark, tables_dir)
    assert got.columns == ["passenger_id", "survived"]
    score = read_passengers(spark, table_path(tables_dir, "passengers_score"), labelled=False)
    assert got.count() == score.count()
    assert got.select("passenger_id").distinct().count() == score.count()
    assert {r.survived for r in got.collect()} <= {0, 1}


def test_survival_tree_beats_majority_on_held_out_rows(spark, odd_dir):
    row = passengers.passenger_holdout_accuracy(spark, odd_dir).first()
    train = read_passengers(spark, table_path(odd_dir, "passengers_train"), labelled=True)
    assert row.fit_rows + row.test_rows == train.count()
    assert abs(row.test_rows / train.count() - 0.2) < 0.05
    survived_share = train.agg(F.avg("survived")).first()[0]
    assert row.accuracy > max(survived_share, 1 - survived_share)


def test_passenger_tree_rules_partition_the_training_rows(spark, tables_dir):
    rules = passengers.passenger_tree_rules(spark, tables_dir).collect()
    train = read_passengers(spark, table_path(tables_dir, "passengers_train"), labelled=True)
    assert sum(r.n_rows for r in rules) == train.count()
    assert all(r.n_rows > 0 and r.prediction in (0, 1) for r in rules)
    assert sorted(r.leaf for r in rules) == sorted({r.leaf for r in rules})
    assert all(
        any(name in r.rule for name in ("age", "sib_sp", "parch", "fare", "pclass", "sex", "embarked")) for r in rules
    ) or len(rules) == 1


def _check_report(spark, report, corpus):
    acc = report.accuracy.first()
    assert acc.train_rows + acc.test_rows == corpus.count()
    assert 0.0 <= acc.accuracy <= 1.0
    grid = report.grid_scores.collect()
    assert sum(r.is_best for r in grid) == 1
    best = [r for r in grid if r.is_best][0]
    assert best.mean_accuracy == max(r.mean_accuracy for r in grid)
    assert best == [r for r in grid if r.mean_accuracy == best.mean_accuracy][0]
    rules = report.rules
    labels = set(report.labels)
    preds = report.predictions.collect()
    assert len(preds) == acc.test_rows
    assert {p.predicted_label for p in preds} <= labels
    return rules


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_issue_classifier_reports(spark, tables_dir, kind):
    report = issue_models._report(spark, tables_dir, kind)
    corpus = read_corpus(spark, table_path(tables_dir, "issue_corpus"))
    rules = _check_report(spark, report, corpus)
    train_rows = report.accuracy.first().train_rows
    if kind == "tree":
        assert rules.agg(F.sum("n_rows")).first()[0] == train_rows
    else:
        per_tree = {r.tree: r.total for r in rules.groupBy("tree").agg(F.sum("n_rows").alias("total")).collect()}
        assert set(per_tree.values()) == {train_rows}
        assert len(per_tree) in (12, 20)
    assert rules.filter("n_rows <= 0").count() == 0


def test_label_prediction_scores_every_issue_event(spark, tables_dir):
    got = issue_models.issue_event_label_prediction(spark, tables_dir)
    events = spark.read.parquet(table_path(tables_dir, "repo_events")).filter("type = 'IssuesEvent'")
    assert got.count() == events.count()
    labels = {r.label for r in read_corpus(spark, table_path(tables_dir, "issue_corpus")).select("label").distinct().collect()}
    assert {r.predicted_label for r in got.select("predicted_label").distinct().collect()} <= labels


def test_confusion_counts_add_up_to_the_test_rows(spark, tables_dir):
    report = issue_models._report(spark, tables_dir, "tree")
    rows = issue_models.issue_tree_confusion(spark, tables_dir).collect()
    assert sum(r.rows for r in rows) == report.accuracy.first().test_rows
    hits = sum(r.rows for r in rows if r.label == r.predicted_label)
    assert np.isclose(hits / sum(r.rows for r in rows), report.accuracy.first().accuracy)


def _meets(rule: str, row: dict) -> bool:
    if rule == "TRUE":
        return True
    for test in rule.split(" AND "):
        name, op, value = test.split(" ", 2)
        if op == "in":
            if str(row[name]) not in {v.strip() for v in value.strip("{}").split(",")}:
                return False
        elif op == "<=":
            if not row[name] <= float(value):
                return False
        elif not row[name] > float(value):
            return False
    return True


def test_each_training_passenger_meets_exactly_one_rule(spark, tables_dir):
    from pyspark.ml import PipelineModel

    from eventlearn.operators.features import indexer_of

    train = passengers.load_train(spark, tables_dir)
    model = passengers.fit_survival_model(train)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(passengers.with_label(train)).toPandas()
    sex_names, port_names = indexer_of(model).labelsArray
    rows = [
        {
            "age": r.age_filled,
            "sib_sp": r.sib_sp_value,
            "parch": r.parch_value,
            "fare": r.fare_filled,
            "pclass": r.pclass_value,
            "sex": sex_names[int(r.sex_code)],
            "embarked": port_names[int(r.embarked_code)],
        }
        for r in prepared.itertuples()
    ]
    rules = passengers.passenger_tree_rules(spark, tables_dir).collect()
    for row in rows:
        assert sum(_meets(r.rule, row) for r in rules) == 1
    for r in rules:
        assert r.n_rows == sum(_meets(r.rule, row) for row in rows)


def test_forest_rules_hold_row_by_row(spark, tables_dir):
    from pyspark.ml import PipelineModel

    from eventlearn.operators.classify import random_forest, tree_rules
    from eventlearn.operators.features import PASSENGER_FEATURE_NAMES, indexer_of, passenger_preparation

    train = passengers.with_label(passengers.load_train(spark, tables_dir))
    prep: PipelineModel = passenger_preparation().fit(train)
    prepared = prep.transform(train)
    forest = random_forest("label", "features", numTrees=3, maxDepth=3).fit(prepared)
    sex_names, port_names = indexer_of(prep).labelsArray
    rules = tree_rules(
        forest, prepared, PASSENGER_FEATURE_NAMES, {5: sex_names, 6: port_names}
    ).collect()
    rows = [
        {
            "age": r.age_filled,
            "sib_sp": r.sib_sp_value,
            "parch": r.parch_value,
            "fare": r.fare_filled,
            "pclass": r.pclass_value,
            "sex": sex_names[int(r.sex_code)],
            "embarked": port_names[int(r.embarked_code)],
        }
        for r in prepared.toPandas().itertuples()
    ]
    assert {r.tree for r in rules} == {0, 1, 2}
    for t in range(3):
        tree = [r for r in rules if r.tree == t]
        for row in rows:
            assert sum(_meets(r.rule, row) for r in tree) == 1
        for r in tree:
            assert r.n_rows == sum(_meets(r.rule, row) for row in rows)


@pytest.mark.parametrize("folder_name", ["tables_dir", "odd_dir"])
def test_slicing_unused_buckets_leaves_the_tree_unchanged(spark, request, folder_name):
    from pyspark.ml.feature import IndexToString

    from eventlearn.operators.classify import tree_rules
    from eventlearn.operators.features import split_flag, term_counts

    folder = request.getfixturevalue(folder_name)
    corpus = read_corpus(spark, table_path(folder, "issue_corpus"))
    rows = corpus.select("text", "label").withColumn("is_train", split_flag(["text"]))
    full = term_counts(rows).select("text", "label", "is_train", "hashed_words")
    sliced, _, buckets = issue_models.slice_buckets(full, "tree", F.col("is_train"))
    assert 0 < len(buckets) < 16384

    results = []
    for featurized, names in ((full, None), (sliced, [str(b) for b in buckets])):
        train = featurized.filter("is_train")
        labeller = issue_models.label_codes(train)
        tuned = issue_models.tune_on(train, labeller, "tree")
        best = tuned.cv_model.bestModel
        decode = IndexToString(inputCol="prediction", outputCol="p", labels=list(labeller.labels))
        test = featurized.filter("NOT is_train")
        predictions = sorted((r.text, r.p) for r in decode.transform(best.transform(test)).collect())
        rules = sorted(
            (r.leaf, r.rule, r.n_rows)
            for r in tree_rules(best.stages[-1], best.stages[0].transform(train), feature_names=names).collect()
        )
        results.append((list(tuned.cv_model.avgMetrics), predictions, rules))
    assert results[0] == results[1]


def test_forest_fits_keep_no_more_buckets_than_they_need(spark):
    # Made-up issues: 20 words in 15 rows each, and one word of its own per row.
    rows = [(f"common{i % 20} rare{i}", "bug") for i in range(300)]
    counted = issue_models.term_counts(spark.createDataFrame(rows, "text string, label string"))
    sliced, _, buckets = issue_models.slice_buckets(counted, "forest")
    common = counted.select("hashed_words").where("text like 'common_ rare_'").collect()
    assert sum(any(i in buckets for i in row.hashed_words.indices) for row in common) == len(common) > 0
    assert len(buckets) == sliced.first().hashed_words.size == 128
    forest, _, _ = issue_models._classifier("forest", 42)
    assert float(forest.getFeatureSubsetStrategy()) * len(buckets) == 1


def test_unseen_or_null_categories_fail(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from eventlearn.operators.features import passenger_preparation

    failures = (PySparkException, Py4JJavaError)
    from eventlearn.sources.schemas import PASSENGERS_SCORE, PASSENGERS_TRAIN

    # Made-up passengers.
    train = spark.createDataFrame(
        [(1, 3, "A, Mr. B", "male", 30.0, 0, 0, "t", 7.0, None, "S", 0),
         (2, 1, "C, Mrs. D", "female", None, 1, 0, "t", 70.0, None, None, 1)],
        PASSENGERS_TRAIN,
    )
    model = passenger_preparation().fit(train)
    unseen = spark.createDataFrame([(3, 2, "E, Mr. F", "male", 40.0, 0, 0, "t", 9.0, None, "X")], PASSENGERS_SCORE)
    with pytest.raises(failures):
        model.transform(unseen).select("embarked_code").collect()
    null_sex = spark.createDataFrame([(4, 2, "G, Mr. H", None, 40.0, 0, 0, "t", 9.0, None, "S")], PASSENGERS_SCORE)
    with pytest.raises(failures):
        model.transform(null_sex).select("sex_code").collect()


def test_labels_outside_the_fitting_rows_are_coded(spark):
    # Made-up issues: one label is so rare that a small sample misses it.
    rows = [(f"word{i} crash in part {i % 7}", "bug" if i % 2 else "question") for i in range(400)]
    corpus = spark.createDataFrame([*rows, *((f"please add {i}", "enhancement") for i in range(8))], "text string, label string")
    report = issue_models.classify_corpus(corpus, "tree", max_fit_rows=20)
    assert set(report.labels) == {"bug", "question", "enhancement"}
    assert report.tuned.train.count() < 60
    report.release()


def test_rows_are_dealt_out_by_content(spark):
    from eventlearn.operators.features import deal_rows

    rows = [(f"text {i % 50}", "a") for i in range(300)] + [("hot", "b")] * 200
    corpus = spark.createDataFrame(rows, "text string, label string")

    def parts(df):
        dealt = deal_rows(df, ["text", "label"], rows_per_part=50).withColumn("part", F.spark_partition_id())
        return sorted((r.part, r.text, r.label) for r in dealt.collect())

    first, second = parts(corpus.repartition(3)), parts(corpus.coalesce(1))
    assert first == second and sorted(r[1:] for r in first) == sorted(rows)
    assert len({part for part, text, _ in first if text == "hot"}) > 3


def test_fitting_rows_lie_in_few_parts_unless_they_are_wide(spark):
    rows = spark.range(200_000).selectExpr("concat('text ', id) text", "'bug' label")
    parts = [issue_models.fitting_rows(rows, 200_000, 10**6, 42, n).rdd.getNumPartitions() for n in (200, 16_384)]
    assert parts == [10, 40]


def test_large_fits_lie_in_a_bounded_number_of_parts(spark):
    rows = spark.range(1_000_000).selectExpr("concat('text ', id) text", "'bug' label")
    assert issue_models.fitting_rows(rows, 1_000_000, 10**6, 42, 200).rdd.getNumPartitions() == 24


def test_large_corpora_are_fitted_on_all_training_rows(spark, monkeypatch):
    deal = issue_models.fitting_rows

    def as_if_large(train, train_rows, *options):
        return deal(train, 10**8, *options)

    monkeypatch.setattr(issue_models, "fitting_rows", as_if_large)
    # Made-up issues.
    rows = [(f"word{i % 30} crash in part {i % 7}", "bug" if i % 2 else "question") for i in range(400)]
    report = issue_models.classify_corpus(spark.createDataFrame(rows, "text string, label string"), "tree")
    assert report.tuned.train.count() == report.accuracy.first().train_rows
    report.release()


def test_forest_fits_keep_no_node_ids_per_tree():
    forest, _, _ = issue_models._classifier("forest", 42)
    tree, _, _ = issue_models._classifier("tree", 42)
    assert tree.getCacheNodeIds() and not forest.getCacheNodeIds()


def test_tuning_caches_no_texts(spark):
    # Made-up issues.
    rows = [(f"word{i % 30} crash in part {i % 7}", "bug" if i % 2 else "question") for i in range(200)]
    report = issue_models.classify_corpus(spark.createDataFrame(rows, "text string, label string"), "tree")
    assert set(report.tuned.train.columns) == {"label_code", "hashed_words", "fold"}
    report.release()


def test_tuning_scores_predictions_in_one_query(spark):
    from eventlearn.operators.classify import ShareCorrect

    scored = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (2.0, 2.0), (1.0, 1.0)], "code double, prediction double")
    score = ShareCorrect("code", "prediction")
    assert score.evaluate(scored) == 0.75 and score.isLargerBetter()
    assert np.isnan(score.evaluate(scored.limit(0)))


def test_grid_points_of_a_fold_share_their_term_weights(spark, monkeypatch):
    from eventlearn.operators import classify

    fits = []

    def watched(*columns):
        fits.append(columns)
        return issue_models.idf(*columns)

    monkeypatch.setattr(classify, "idf", watched)
    # Made-up issues.
    rows = [(f"word{i % 30} crash in part {i % 7}", "bug" if i % 2 else "question") for i in range(200)]
    report = issue_models.classify_corpus(spark.createDataFrame(rows, "text string, label string"), "tree")
    # One for each of the five folds and one for the refit, with two grid points each.
    assert len(fits) == 6 and len(report.tuned.cv_model.avgMetrics) == 2
    report.release()


def test_audit_deals_out_the_rows_of_a_fit_once(spark, monkeypatch):
    cached = []

    class Watched(issue_models.Pipeline):
        def fit(self, dataset):
            cached.append(dataset.is_cached)
            return super().fit(dataset)

    monkeypatch.setattr(issue_models, "Pipeline", Watched)
    # Made-up issues.
    rows = [(f"word{i} crash in part {i % 7}", "bug" if i % 2 else "question") for i in range(100)]
    audited = issue_models.audit_labels(spark.createDataFrame(rows, "text string, label string"))
    assert audited.agg(F.sum("rows")).first()[0] == 100 and cached == [True] * 5


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_fold_scores_average_to_the_grid_scores(spark, tables_dir, kind):
    report = issue_models._report(spark, tables_dir, kind)
    query = issue_models.issue_tree_fold_scores if kind == "tree" else issue_models.issue_forest_fold_scores
    value_name = "max_bins" if kind == "tree" else "num_trees"
    folds = query(spark, tables_dir).collect()
    grid = {r[value_name]: r.mean_accuracy for r in report.grid_scores.collect()}
    assert sorted({r.fold for r in folds}) == [0, 1, 2, 3, 4]
    for value, mean in grid.items():
        scores = [r.accuracy for r in folds if r[value_name] == value]
        assert len(scores) == 5 and np.isclose(sum(scores) / 5, mean)
    sizes = {r.fold: r.rows for r in folds}
    assert sum(sizes.values()) == report.accuracy.first().train_rows


def test_bounded_fits_still_cover_all_rows(spark, tables_dir):
    corpus = read_corpus(spark, table_path(tables_dir, "issue_corpus"))
    report = issue_models.classify_corpus(corpus, "tree", max_fit_rows=80)
    scores = report.accuracy.first()
    assert scores.train_rows + scores.test_rows == corpus.count()
    assert report.predictions.where("predicted_label is not null").count() == scores.test_rows
    assert report.rules.agg(F.sum("n_rows")).first()[0] == scores.train_rows


def test_repeated_texts_do_not_shift_the_split(spark, workdir):
    rows = spark.range(20_000).selectExpr("if(id % 5 = 0, 'same text', concat('text ', id)) text", "'bug' label")
    rows.write.parquet(f"{workdir}/issue_corpus.parquet")
    split, folds = corpus_train_test_split(spark, workdir), corpus_cv_folds(spark, workdir)
    tolerance = 3 / 20_000**0.5
    assert abs(split.where("is_train").count() / 20_000 - 0.8) < tolerance
    sizes = {row.fold: row["count"] for row in folds.groupBy("fold").count().collect()}
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(abs(size / 20_000 - 0.2) < tolerance for size in sizes.values())
    assert split.exceptAll(corpus_train_test_split(spark, workdir)).count() == 0


@pytest.mark.parametrize("query", [issue_models.events_to_issue_tree, issue_models.events_to_issue_forest])
def test_models_of_extracted_issues_predict_every_test_row(spark, tables_dir, query):
    corpus = issues.labelled_issue_extraction(spark, tables_dir).where(~split_flag(["text"]))
    predicted = query(spark, tables_dir)
    assert predicted.select("text", "label").exceptAll(corpus).isEmpty() and predicted.count() == corpus.count()
    assert {row.predicted_label for row in predicted.collect()} <= {"bug", "enhancement", "question"}


def test_forest_confusion_counts_every_test_row(spark, tables_dir):
    counts = {(row.label, row.predicted_label): row.rows for row in issue_models.issue_forest_confusion(spark, tables_dir).collect()}
    scores = issue_models.issue_forest_test_accuracy(spark, tables_dir).first()
    assert sum(counts.values()) == scores.test_rows
    assert np.isclose(sum(n for (label, found), n in counts.items() if label == found) / scores.test_rows, scores.accuracy)
