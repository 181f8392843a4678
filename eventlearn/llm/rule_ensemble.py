"""A quality classifier made of a few weighted rules.

Shallow trees over document statistics are fitted on labelled texts. Every
path from a root to a node becomes a rule, a conjunction of comparisons. A
logistic regression with a lasso penalty weighs the rules and drops most of
them; what is left is compiled into one column expression, so scoring is a
plain projection.

Null texts score as empty texts. Columns other than the id and the text are
ignored, and rows are kept as they come.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.batches import read_table
from eventlearn.llm.labelled import held_out, training_texts

# One comparison: statistic, whether it must lie above the cut, and the cut.
Condition = tuple[str, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text as column expressions."""
    text = F.coalesce(text, F.lit(""))
    characters = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, " "), F.split(text, "\n")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / characters

    return {
        "words": F.log1p(F.size(words).cast("double")),
        "word_length": characters / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "upper_case": share(r"\p{Lu}+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
        "digits": share(r"\p{N}+"),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """A bias and the weights of conjunctive rules."""

    bias: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, text: Column) -> Column:
        """The probability that a text is of good quality.

        The statistics are handed to the rules as one value, so each is
        computed once however many rules look at it.
        """

        def weigh(row: Column) -> Column:
            terms = [F.when(holds(conditions, row), weight).otherwise(0.0) for weight, conditions in self.rules]
            return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.bias))))

        row = F.struct(*(column.alias(name) for name, column in statistics(text).items()))
        return F.element_at(F.transform(F.array(row), weigh), 1)


def holds(conditions: tuple[Condition, ...], row: Column) -> Column:
    return reduce(and_, (row[name] > cut if above else row[name] <= cut for name, above, cut in conditions))


def tree_paths(node, names: list[str], path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The path to every node below a node of a fitted tree."""
    if node.numDescendants() == 0:
        return {path} if path else set()
    name, cut = names[node.split().featureIndex()], node.split().threshold()
    below = tree_paths(node.leftChild(), names, (*path, (name, False, cut)))
    above = tree_paths(node.rightChild(), names, (*path, (name, True, cut)))
    return below | above | ({path} if path else set())


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 42,
) -> RuleEnsemble:
    """Learn the rules from at most `max_rows` labelled documents that are not held out."""
    names = [*statistics(F.col("text"))]
    columns = [column.alias(name) for name, column in statistics(F.col("text")).items()]
    sample = training_texts(docs, labels, max_rows).select("label", *columns).cache()
    try:
        positive, total = sample.agg(F.sum("label"), F.count("label")).first()
        if not total or positive in (0, total):
            return RuleEnsemble(3.0 if positive else -3.0 if total else 0.0, ())
        points = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(points)
        paths = sorted(set().union(*(tree_paths(tree._call_java("rootNode"), names) for tree in forest.trees)))
        if not paths:
            return RuleEnsemble(0.0, ())
        row = F.struct(*names)
        rules = sample.select("label", *(holds(path, row).cast("double").alias(f"r{i}") for i, path in enumerate(paths)))
        assembler = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="features")
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
        model = lasso.fit(assembler.transform(rules).select("label", "features"))
        weighted = zip(model.coefficients.toArray().tolist(), paths, strict=True)
        return RuleEnsemble(model.intercept, tuple((weight, path) for weight, path in weighted if weight))
    finally:
        sample.unpersist()


def score_documents(docs: DataFrame, ensemble: RuleEnsemble, min_score: float = 0.3) -> DataFrame:
    """The score of every text and whether it reaches `min_score`."""
    return docs.select("doc_id", ensemble.score(F.col("text")).alias("score")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, ensemble: RuleEnsemble, min_score: float = 0.3) -> DataFrame:
    """The documents whose text reaches `min_score`, with all their columns."""
    return docs.where(ensemble.score(F.col("text")) >= min_score)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score_documents(documents, fit_rules(documents, labels))
