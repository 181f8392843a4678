"""Quality rules learnt as gradient-boosted trees over document statistics.

The trees are complete binary trees held in numpy arrays, so a batch of
documents is scored level by level without a loop over rows. For chosen
statistics the score may only fall as the statistic rises: a split that would
break this is not taken, and the leaves below a split stay on their side of
its middle.

Null and empty texts have all statistics zero and fail the basic rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlearn.llm.batches import as_bytes, id_and_text, read_table
from eventlearn.llm.labelled import training_texts
from eventlearn.llm.shingles import combine, word_hashes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclamations")

# The features of the trees and whether the score may only fall as they rise.
FEATURES = {
    "words": False,
    "characters per word": False,
    "symbols per word": True,
    "repeated lines per word": True,
    "share of repeated words": True,
    "upper-case letters per word": True,
    "exclamation marks per word": True,
}


def text_counts(text: bytes) -> tuple[int, ...]:
    """The statistics of one text, in the order of COUNTS."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 3:
        hashes = combine(word_hashes(words), 3)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        window = np.zeros(len(hashes), bool)
        window[order[1:][same]] = window[order[:-1][same]] = True
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : shift + len(window)] |= window
        repeated = int(covered.sum())
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(text) - len(text.translate(None, UPPER_CASE)),
        text.count(b"!"),
    )


def count_matrix(texts: list[bytes]) -> np.ndarray:
    return np.array([text_counts(text) for text in texts], dtype=np.int64).reshape(-1, len(COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """The features of FEATURES from a matrix of counts."""
    return np.column_stack([np.log1p(counts[:, 0]), counts[:, 1:] / np.maximum(counts[:, :1], 1)])


class BoostedTrees:
    """Complete trees of one depth: a feature and a cut per inner node, a value per leaf."""

    def __init__(self, bias: float, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray):
        self.bias, self.feature, self.cut, self.leaf = bias, feature, cut, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for every row."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray,
    label: np.ndarray,
    falling: list[bool],
    *,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    ridge: float = 1.0,
    cuts: int = 32,
) -> BoostedTrees:
    """Fit trees by Newton steps on the logistic loss, trying `cuts` quantiles of each feature."""
    share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
    bias, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, total = np.zeros((trees, inner + 1)), np.full(len(x), bias)
    options = [np.unique(np.quantile(column, np.linspace(0, 1, cuts))) for column in x.T] if len(x) else []
    below = [column[:, None] <= grid for column, grid in zip(x.T, options, strict=False)]

    def value(slope: np.ndarray, curve: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(-slope / (curve + ridge), low, high)

    for tree in range(trees if len(x) else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - label, chance * (1 - chance)
        nodes = {0: (np.arange(len(x)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = nodes.pop(node)
            best, middle = (1e-6, 0, np.inf), None
            g, h = slope[rows], curve[rows]

            def loss(s, c, low=low, high=high):
                step = value(s, c, low, high)
                return s * step + (c + ridge) * step**2 / 2

            whole = loss(g.sum(), h.sum())
            for place, grid in enumerate(options):
                side = below[place][rows]
                g_left, h_left = g @ side, h @ side
                left, right = value(g_left, h_left, low, high), value(g.sum() - g_left, h.sum() - h_left, low, high)
                gain = whole - loss(g_left, h_left) - loss(g.sum() - g_left, h.sum() - h_left)
                if falling[place]:
                    gain[right > left] = 0
                at = int(gain.argmax())
                if gain[at] > best[0]:
                    best, middle = (gain[at], place, grid[at]), (left[at] + right[at]) / 2
            feature[tree, node], cut[tree, node] = best[1:]
            to_left = x[rows, best[1]] <= best[2]
            bounds = [(low, high), (low, high)]
            if middle is not None and falling[best[1]]:
                bounds = [(middle, high), (low, middle)]
            for child, own, limits in zip((2 * node + 1, 2 * node + 2), (to_left, ~to_left), bounds, strict=True):
                nodes[child] = (rows[own], *limits)
        for node, (rows, low, high) in nodes.items():
            leaf[tree, node - inner] = rate * value(slope[rows].sum(), curve[rows].sum(), low, high)
            total[rows] += leaf[tree, node - inner]
    return BoostedTrees(bias, feature, cut, leaf)


def learn_trees(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Trees fitted on a bounded sample of labelled documents; only their counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_matrix(as_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["label"], *map(pa.array, counts.T)], ["label", *COUNTS])

    texts = training_texts(docs, labels, max_rows).selectExpr("label", "cast(text as binary) text")
    rows = texts.mapInArrow(count, "label double, " + ", ".join(f"{name} long" for name in COUNTS)).toArrow()
    counts = np.column_stack([rows[name].to_numpy() for name in COUNTS])
    return fit_trees(features(counts), rows["label"].to_numpy(), [*FEATURES.values()])


def apply_rules(
    docs: DataFrame,
    trees: BoostedTrees,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_score: float = 0.3,
) -> DataFrame:
    """Counts, score and verdict of every document.

    A document fails the basic rules when it has fewer than `min_words` words
    or more than `max_repeated_percent` of them lie in repeated three-word
    windows; the others are kept when the trees give at least `min_score`.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_matrix(as_bytes(batch["text"]))
            words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
            failed = (words < min_words) | (100 * repeated > max_repeated_percent * words)
            score = trees.score(features(counts))
            columns = [*counts.T[:5], failed, ~failed & (score >= min_score), score]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names)

    names = ["doc_id", *COUNTS[:5], "base_failed", "kept", "score"]
    schema = ", ".join(f"{name} long" for name in names[:6]) + ", base_failed boolean, kept boolean, score double"
    return id_and_text(docs, id_column, text_column).mapInArrow(judge, schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the learnt rules on every document."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return apply_rules(documents, learn_trees(documents, labels))
