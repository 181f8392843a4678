"""Feature engineering: imputation, category codes, splits, folds and TF-IDF.

Splits and folds are derived from a hash of a key column rather than from a
random number per row. The assignment is then the same on every run, for any
partitioning and after any task retry, and repeated texts always land on the
same side, so no text is both trained and tested on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.text import featurize_terms

DEFAULT_SEED = 42
_UNIT = float(1 << 53)


def unit_hash(cols: Sequence[str | Column], seed: int = DEFAULT_SEED, salt: str = "") -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of ``cols``, ``seed`` and ``salt``."""
    parts = [F.lit(f"{seed}:{salt}")] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def split_flag(
    key_cols: Sequence[str | Column], train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """True for rows on the training side of a keyed split."""
    return unit_hash(key_cols, seed, "split") < F.lit(train_fraction)


def train_test_split(
    df: DataFrame, key_cols: Sequence[str | Column], train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split rows about ``train_fraction`` / rest by a hash of ``key_cols``, without stratifying."""
    flag = split_flag(key_cols, train_fraction, seed)
    return df.filter(flag), df.filter(~flag)


def fold_column(key_cols: Sequence[str | Column], num_folds: int = 5, seed: int = DEFAULT_SEED) -> Column:
    """A fold number from 0 to ``num_folds - 1``, from a hash of ``key_cols``."""
    return F.floor(unit_hash(key_cols, seed, "fold") * F.lit(num_folds)).cast("int")


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the mean of the non-null values of each column, named ``mean_<col>``."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols])


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls with a separate constant per column, such as ``embarked = 'S'``."""
    return df.na.fill(values)


def mean_imputer(cols: Sequence[str], output_cols: Sequence[str] | None = None) -> Imputer:
    """Fill nulls with the means of the table the stage is fitted on."""
    output_cols = list(output_cols or cols)
    return Imputer(inputCols=list(cols), outputCols=output_cols, strategy="mean")


def category_indexer(cols: Sequence[str], output_cols: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """Code categories by falling frequency, most frequent 0, ties alphabetical.

    Unseen or null values fail by default rather than being guessed.
    """
    return StringIndexer(
        inputCols=list(cols),
        outputCols=list(output_cols),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


# The names of the seven passenger features in model order, as rules print them.
PASSENGER_FEATURE_NAMES = ["age", "sib_sp", "parch", "fare", "pclass", "sex", "embarked"]
# Port assumed for passengers without one.
DEFAULT_PORT = "S"


def passenger_preparation() -> Pipeline:
    """Fill and encode passengers into the seven-feature ``features`` vector.

    Means and codes are learned from the table the pipeline is fitted on and
    reused unchanged on any table it transforms.
    """
    prepare = SQLTransformer(
        statement=(
            "SELECT *, CAST(sib_sp AS DOUBLE) AS sib_sp_value, CAST(parch AS DOUBLE) AS parch_value, "
            "CAST(pclass AS DOUBLE) AS pclass_value, "
            f"coalesce(embarked, '{DEFAULT_PORT}') AS embarked_filled, "
            "CAST(age AS DOUBLE) AS age_value, CAST(fare AS DOUBLE) AS fare_value FROM __THIS__"
        )
    )
    impute = mean_imputer(["age_value", "fare_value"], ["age_filled", "fare_filled"])
    index = category_indexer(["sex", "embarked_filled"], ["sex_code", "embarked_code"])
    assemble = VectorAssembler(
        inputCols=[
            "age_filled",
            "sib_sp_value",
            "parch_value",
            "fare_filled",
            "pclass_value",
            "sex_code",
            "embarked_code",
        ],
        outputCol="features",
    )
    return Pipeline(stages=[prepare, impute, index, assemble])


def passenger_feature_columns(prepared: DataFrame) -> DataFrame:
    """The prepared passengers as flat double columns, named as in the model."""
    return prepared.select(
        "passenger_id",
        F.col("age_filled").alias("age"),
        F.col("sib_sp_value").alias("sib_sp"),
        F.col("parch_value").alias("parch"),
        F.col("fare_filled").alias("fare"),
        F.col("pclass_value").alias("pclass"),
        F.col("sex_code"),
        F.col("embarked_code"),
    )


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    """The fitted category indexer of a passenger preparation model."""
    return next(s for s in model.stages if isinstance(s, StringIndexerModel))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a few large files out to all cores, for work on each row by itself.

    Inputs that are already spread are left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def deal_rows(df: DataFrame, keys: Sequence[str], rows_per_part: int = 5_000) -> DataFrame:
    """Deal rows out for a learner, the same way on every cluster.

    Forests draw their samples partition by partition, so the model depends on
    which rows lie together and in which order. Here both follow from the rows
    alone. Rows with equal ``keys`` are equal in all columns; copies are counted
    first and then dealt out one by one, so a text that fills a third of the
    corpus does not end in one partition.
    """
    rest = [F.first(name).alias(name) for name in df.columns if name not in keys]
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *rest)
    total = copies.agg(F.sum("copies")).first()[0] or 0
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    dealt = numbered.repartition(max(8, -(-total // rows_per_part)), *keys, "copy")
    return dealt.sortWithinPartitions(*keys, "copy").select(*df.columns)


def term_counts(corpus: DataFrame, text_col: str = "text", num_features: int | None = None) -> DataFrame:
    """Add tokens, filtered tokens and hashed term counts to a corpus."""
    if num_features is None:
        return featurize_terms(corpus, text_col)
    return featurize_terms(corpus, text_col, num_features)


def present_buckets(counts: DataFrame, col: str = "hashed_words", min_rows: int = 1) -> list[int]:
    """The hashed buckets that occur in at least ``min_rows`` rows, ascending.

    A distributed count over each row's stored indices; the result has at
    most as many entries as there are buckets.
    """
    held = counts.select(F.explode(F.unwrap_udt(F.col(col))["indices"]).alias("bucket"))
    rows = held.groupBy("bucket").count().where(F.col("count") >= min_rows).collect()
    return sorted(r.bucket for r in rows)


def bucket_slicer(buckets: Sequence[int], input_col: str, output_col: str) -> VectorSlicer:
    """Keep only ``buckets`` of a term vector, in order; position i holds bucket ``buckets[i]``."""
    return VectorSlicer(inputCol=input_col, outputCol=output_col, indices=list(buckets))
