"""Classifiers, cross-validated tuning and readable rule tables for tree models.

Trees and forests are MLlib's own distributed learners. A fitted tree is
reported as a table of leaf rules: the node table of the saved model gives
each leaf's path (it is as large as the model, bounded by the depth), and
the number of fitting rows per leaf is counted by Spark from the model's
leaf column.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.text import idf
from eventlearn.session import scratch_path

DEFAULT_SEED = 42


def decision_tree(label_col: str = "label", features_col: str = "features", **params) -> DecisionTreeClassifier:
    """A classification tree; unset parameters keep MLlib's defaults (Gini, depth 5, 32 bins)."""
    params.setdefault("seed", DEFAULT_SEED)
    return DecisionTreeClassifier(labelCol=label_col, featuresCol=features_col, **params)


def random_forest(label_col: str = "label", features_col: str = "features", **params) -> RandomForestClassifier:
    """A random forest; unset parameters keep MLlib's defaults (Gini, depth 5, bootstrap, sqrt subsets)."""
    params.setdefault("seed", DEFAULT_SEED)
    return RandomForestClassifier(labelCol=label_col, featuresCol=features_col, **params)


def fit_and_score(stages: Sequence, train: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a chain of stages on ``train`` and apply the fitted chain to ``df``."""
    return Pipeline(stages=list(stages)).fit(train).transform(df)


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    return predictions.agg(F.avg((F.col(label_col) == F.col(prediction_col)).cast("double")).alias("accuracy"))


class ShareCorrect(Evaluator):
    """Accuracy of predictions, higher being better, from one pass over them; nan without rows."""

    def __init__(self, label_col: str, prediction_col: str):
        super().__init__()
        self.label_col, self.prediction_col = label_col, prediction_col

    def _evaluate(self, dataset: DataFrame) -> float:
        share = accuracy(dataset, self.label_col, self.prediction_col).first()["accuracy"]
        return float("nan") if share is None else share


@dataclass
class TunedModel:
    """A cross-validated model with the grid it searched."""

    cv_model: CrossValidatorModel
    grid_param: str
    grid_values: list
    train: DataFrame | None = None
    fold_col: str = "fold"
    label_col: str = "label_code"

    def grid_scores(self, spark: SparkSession, value_name: str) -> DataFrame:
        """Each grid point with its mean fold accuracy; the first highest is marked best."""
        metrics = list(self.cv_model.avgMetrics)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        rows = [(int(v), float(m), i == best) for i, (v, m) in enumerate(zip(self.grid_values, metrics))]
        return spark.createDataFrame(rows, f"{value_name} int, mean_accuracy double, is_best boolean")

    def fold_scores(self, spark: SparkSession, value_name: str) -> DataFrame:
        """Accuracy of every grid point on every held-out fold, with the fold's rows.

        Needs the per-fold models (``keep_fold_models``); each is scored on
        its own held-out fold, one small job per fold and grid point.
        """
        sub_models = self.cv_model.subModels
        if not sub_models or self.train is None:
            raise ValueError("fit with keep_fold_models=True to report fold scores")
        rows = []
        for fold, models in enumerate(sub_models):
            held_out = self.train.filter(F.col(self.fold_col) == F.lit(fold))
            for value, model in zip(self.grid_values, models):
                scored = model.transform(held_out)
                hit = (F.col(self.label_col) == F.col("prediction")).cast("double")
                r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).first()
                rows.append((int(value), fold, float(r["accuracy"]) if r["accuracy"] is not None else None, int(r["n"])))
        return spark.createDataFrame(rows, f"{value_name} int, fold int, accuracy double, rows bigint")

    @property
    def best_classifier(self):
        """The classifier of the refitted best pipeline."""
        return self.cv_model.bestModel.stages[-1]


def cross_validate_text(
    train: DataFrame,
    classifier,
    grid_param: str,
    grid_values: Sequence,
    fold_col: str = "fold",
    label_col: str = "label_code",
    num_folds: int = 5,
    parallelism: int = 2,
    keep_fold_models: bool = False,
) -> TunedModel:
    """Tune a classifier over term counts with k-fold cross-validation.

    ``train`` must already hold ``hashed_words`` (term counts, which do not
    depend on the fold) and the fold number. Inverse document frequencies
    are refitted on the rows of every fit, so no fold sees its held-out rows.
    All grid points of a fold are fitted on the same rows, which are weighted
    and cached once. The best grid point, the first one on ties, is refitted
    on all of ``train``. With ``keep_fold_models`` the per-fold models are
    kept for ``fold_scores``.
    """
    grid = [{classifier.getParam(grid_param): value} for value in grid_values]
    evaluator = ShareCorrect(label_col, classifier.getPredictionCol())

    def fit(rows: DataFrame, points: list[dict]) -> list[PipelineModel]:
        weights = idf("hashed_words", "features").fit(rows)
        weighted = weights.transform(rows).select(label_col, "features").persist(StorageLevel.MEMORY_AND_DISK)
        fits = [inheritable_thread_target(partial(classifier.fit, weighted, point)) for point in points]
        try:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                fitted = list(pool.map(lambda run: run(), fits))
        finally:
            weighted.unpersist()
        return [PipelineModel(stages=[weights, model]) for model in fitted]

    scores, fold_models = [], []
    for fold in range(num_folds):
        rest, held_out = train.where(F.col(fold_col) != fold), train.where(F.col(fold_col) == fold)
        if rest.isEmpty() or held_out.isEmpty():
            raise ValueError(f"fold {fold} has no rows to fit on or none to test with")
        models = fit(rest, grid)
        scores.append([evaluator.evaluate(model.transform(held_out)) for model in models])
        fold_models.append(models)
    means = [sum(of_point) / num_folds for of_point in zip(*scores)]
    best = fit(train, [grid[means.index(max(means))]])[0]
    tuned = CrossValidatorModel(best, means, fold_models if keep_fold_models else None)
    return TunedModel(tuned, grid_param, list(grid_values), train, fold_col, label_col)


# ---------------------------------------------------------------- rule tables


def _node_rows(spark: SparkSession, model) -> dict[int, list]:
    """Node tables of a saved tree or forest, per tree, as the model stores them."""
    path = scratch_path(spark, "tree-model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select("treeID", "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("treeID"), "*")
    rows = data.select(
        "treeID", "id", "prediction", "leftChild", "rightChild",
        "split.featureIndex", "split.leftCategoriesOrThreshold", "split.numCategories",
    ).collect()
    trees: dict[int, list] = {}
    for r in rows:
        trees.setdefault(r["treeID"], []).append(r)
    return trees


def _format_number(x: float) -> str:
    return repr(float(x))


def _category_set(values: Sequence[float], names: Sequence[str] | None) -> str:
    items = []
    for v in sorted(values):
        i = int(v)
        items.append(names[i] if names is not None and i < len(names) else _format_number(v))
    return "{" + ", ".join(items) + "}"


def _leaf_paths(nodes: list, feature_names, category_names: dict[int, Sequence[str]]) -> list[tuple[int, str, float]]:
    """(leaf rank, rule, prediction) for every leaf, leaves ranked in pre-order."""
    by_id = {r["id"]: r for r in nodes}
    root = min(by_id)
    out: list[tuple[int, str, float]] = []
    stack = [(root, [])]
    # Depth-first, left before right: leaves come out in pre-order.
    while stack:
        node_id, tests = stack.pop()
        node = by_id[node_id]
        if node["leftChild"] < 0:
            out.append((len(out), " AND ".join(tests) if tests else "TRUE", node["prediction"]))
            continue
        f = node["featureIndex"]
        name = feature_names(f)
        if node["numCategories"] is not None and node["numCategories"] >= 0:
            left = list(node["leftCategoriesOrThreshold"])
            right = [float(c) for c in range(node["numCategories"]) if float(c) not in set(left)]
            names = category_names.get(f)
            left_test = f"{name} in {_category_set(left, names)}"
            right_test = f"{name} in {_category_set(right, names)}"
        else:
            threshold = _format_number(node["leftCategoriesOrThreshold"][0])
            left_test = f"{name} <= {threshold}"
            right_test = f"{name} > {threshold}"
        stack.append((node["rightChild"], tests + [right_test]))
        stack.append((node["leftChild"], tests + [left_test]))
    return out


def _feature_namer(feature_names: Sequence[str] | None):
    if feature_names is None:
        return str
    return lambda i: feature_names[i]


def tree_rules(
    model,
    fitting_rows: DataFrame,
    feature_names: Sequence[str] | None = None,
    category_names: dict[int, Sequence[str]] | None = None,
    prediction_labels: Sequence[str] | None = None,
    prediction_type: str = "int",
) -> DataFrame:
    """The leaf rules of a fitted tree or forest with the fitting rows each covers.

    ``fitting_rows`` must hold the model's features column. For a forest the
    result has a ``tree`` column and every tree is listed. Feature names
    default to the feature index; categorical splits print their category
    names when ``category_names`` maps the feature index to them.
    Predictions are decoded through ``prediction_labels`` when given.
    """
    spark = fitting_rows.sparkSession
    is_forest = isinstance(model, RandomForestClassificationModel)
    namer = _feature_namer(feature_names)
    rules = []
    for tree_id, nodes in sorted(_node_rows(spark, model).items()):
        for leaf, rule, prediction in _leaf_paths(nodes, namer, category_names or {}):
            value = prediction_labels[int(prediction)] if prediction_labels is not None else int(prediction)
            rules.append((tree_id, leaf, rule, value))
    rule_df = spark.createDataFrame(rules, f"tree int, leaf int, rule string, prediction {prediction_type}")

    scored = model.copy().setLeafCol("leaf_index").transform(fitting_rows)
    if is_forest:
        leaves = scored.select(F.posexplode(vector_to_array("leaf_index")).alias("tree", "leaf"))
    else:
        leaves = scored.select(F.lit(0).alias("tree"), F.col("leaf_index").alias("leaf"))
    counts = leaves.groupBy(F.col("tree").cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    joined = counts.join(rule_df, ["tree", "leaf"]).filter(F.col("n_rows") > 0)
    cols = ["tree", "leaf", "rule", "prediction", "n_rows"] if is_forest else ["leaf", "rule", "prediction", "n_rows"]
    return joined.select(*cols)
