"""Passenger survival jobs: ingest, imputation, encoding, a decision tree and its report.

Everything learned from data (training means, category codes, the tree)
lives in one fitted ``PipelineModel``, fitted on the labelled passengers and
applied unchanged to any other table, so scoring values never influence it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators.classify import decision_tree, tree_rules
from eventlearn.operators.profile import numeric_summary
from eventlearn.operators.features import (
    PASSENGER_FEATURE_NAMES,
    column_means,
    indexer_of,
    passenger_feature_columns,
    passenger_preparation,
    split_flag,
)
from eventlearn.session import scratch_path
from eventlearn.sources import read_passengers, read_table, table_path, write_csv
from eventlearn.sources.readers import infer_format
from eventlearn.sources.schemas import PASSENGERS_SCORE, PASSENGERS_TRAIN

TRAIN_TABLE = "passengers_train"
SCORE_TABLE = "passengers_score"
PASSENGER_COLUMNS = [f.name for f in PASSENGERS_SCORE.fields]
NUMERIC_COLUMNS = ["age", "fare", "pclass", "sib_sp", "parch"]


def load_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled passengers of a folder of tables."""
    return read_passengers(spark, table_path(tables_dir, TRAIN_TABLE), labelled=True)


def load_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passengers to score of a folder of tables."""
    return read_passengers(spark, table_path(tables_dir, SCORE_TABLE), labelled=False)


def with_label(train: DataFrame) -> DataFrame:
    """Add the training label ``label`` as a double."""
    return train.withColumn("label", F.col("survived").cast("double"))


def survival_pipeline(**tree_params) -> Pipeline:
    """Preparation followed by a classification tree (Gini, depth 5, 32 bins unless overridden)."""
    prep = passenger_preparation()
    tree = decision_tree("label", "features", **tree_params)
    return Pipeline(stages=prep.getStages() + [tree])


def fit_survival_model(train: DataFrame, **tree_params) -> PipelineModel:
    """Fit means, codes and the tree on labelled passengers."""
    return survival_pipeline(**tree_params).fit(with_label(train))


def passenger_records_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both passenger tables as one, with the label as a double and a training flag."""
    train = load_train(spark, tables_dir).select(
        *PASSENGER_COLUMNS, F.col("survived").cast("double").alias("survived"), F.lit(True).alias("is_training")
    )
    score = load_score(spark, tables_dir).select(
        *PASSENGER_COLUMNS, F.lit(None).cast("double").alias("survived"), F.lit(False).alias("is_training")
    )
    return train.unionByName(score)


def passenger_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training passengers written as CSV with a header and read back with their schema."""
    out = scratch_path(spark, "passengers-csv")
    # Names may hold line breaks; files read with those cannot be split, so they are kept small.
    write_csv(load_train(spark, tables_dir), out, maxRecordsPerFile="1000000")
    return read_table(spark, out, PASSENGERS_TRAIN, "csv", multiLine="true")


def passenger_survival_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training passengers and their survival rate per sex and ticket class."""
    survived = F.avg((F.col("survived") == 1).cast("double"))
    groups = load_train(spark, tables_dir).groupBy("sex", "pclass")
    return groups.agg(F.count(F.lit(1)).alias("passengers"), survived.alias("survival_rate"))


def passenger_training_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training means of age and fare used to fill both tables."""
    return column_means(load_train(spark, tables_dir), ["age", "fare"])


def passenger_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training passengers with missing ages set to the training mean and missing ports to 'S'."""
    train = load_train(spark, tables_dir)
    model = passenger_preparation().fit(train)
    filled = model.transform(train)
    return filled.select(
        *[
            F.col("age_filled").alias("age")
            if c == "age"
            else F.col("embarked_filled").alias("embarked")
            if c == "embarked"
            else F.col(c)
            for c in [f.name for f in PASSENGERS_TRAIN.fields]
        ]
    )


def passenger_score_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring passengers filled with the training means of age and fare and port 'S'."""
    model = passenger_preparation().fit(load_train(spark, tables_dir))
    filled = model.transform(load_score(spark, tables_dir))
    replaced = {"age": "age_filled", "fare": "fare_filled", "embarked": "embarked_filled"}
    return filled.select(*[F.col(replaced.get(c, c)).alias(c) for c in PASSENGER_COLUMNS])


def passenger_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code dictionaries of sex and embarked, with their training row counts.

    Codes are read from the fitted indexer's own output, so a value it
    cannot code (a null sex) fails the job instead of being skipped.
    """
    train = load_train(spark, tables_dir)
    coded = passenger_preparation().fit(train).transform(train)
    pairs = F.array(
        F.struct(F.lit("sex").alias("column_name"), F.col("sex").alias("value"), F.col("sex_code").alias("code")),
        F.struct(
            F.lit("embarked").alias("column_name"),
            F.col("embarked_filled").alias("value"),
            F.col("embarked_code").alias("code"),
        ),
    )
    return coded.select(F.inline(pairs)).groupBy("column_name", "value", "code").agg(F.count(F.lit(1)).alias("rows"))


def passenger_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven model features of every passenger of both tables, as doubles."""
    train = load_train(spark, tables_dir)
    model = passenger_preparation().fit(train)
    parts = [
        passenger_feature_columns(model.transform(df)).withColumn("is_training", F.lit(flag))
        for df, flag in ((train, True), (load_score(spark, tables_dir), False))
    ]
    cols = ["passenger_id", "is_training", "age", "sib_sp", "parch", "fare", "pclass", "sex_code", "embarked_code"]
    return parts[0].unionByName(parts[1]).select(*cols)


def score_passengers(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """``passenger_id`` and the predicted ``survived`` class of every passenger."""
    return model.transform(passengers).select("passenger_id", F.col("prediction").cast("int").alias("survived"))


def predict_survival(spark: SparkSession, train_path: str, score_path: str, output_path: str) -> DataFrame:
    """Fit the survival tree on labelled passengers, score the others and write CSV.

    The output holds ``passenger_id`` and ``survived`` with a header.
    Returns the written predictions read back.
    """
    train = read_passengers(spark, train_path, labelled=True, fmt=infer_format(train_path))
    score = read_passengers(spark, score_path, labelled=False, fmt=infer_format(score_path))
    model = fit_survival_model(train)
    write_csv(score_passengers(model, score), output_path)
    return spark.read.schema("passenger_id bigint, survived int").options(header="true").csv(output_path)


def passenger_survival_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted survival for every scoring passenger."""
    return predict_survival(
        spark,
        table_path(tables_dir, TRAIN_TABLE),
        table_path(tables_dir, SCORE_TABLE),
        scratch_path(spark, "survival-csv"),
    )


def passenger_holdout_accuracy(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy of the survival tree on a held-out fifth of the labelled passengers.

    The split is keyed on ``passenger_id``; means and codes come from the
    fitting part only.
    """
    train = load_train(spark, tables_dir).withColumn("is_fit", split_flag(["passenger_id"], 0.8, seed))
    model = fit_survival_model(train.filter("is_fit"))
    scored = model.transform(with_label(train))
    held_out = ~F.col("is_fit")
    hit = (F.col("label") == F.col("prediction")).cast("double")
    return scored.agg(
        F.count(F.when(F.col("is_fit"), 1)).alias("fit_rows"),
        F.count(F.when(held_out, 1)).alias("test_rows"),
        F.avg(F.when(held_out, hit)).alias("accuracy"),
    )


def passenger_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted survival tree as leaf rules with the training rows each covers."""
    train = load_train(spark, tables_dir)
    model = fit_survival_model(train)
    prep = PipelineModel(stages=model.stages[:-1])
    prepared = prep.transform(with_label(train))
    labels = indexer_of(model).labelsArray
    return tree_rules(
        model.stages[-1],
        prepared,
        feature_names=PASSENGER_FEATURE_NAMES,
        category_names={5: labels[0], 6: labels[1]},
    )


def passenger_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric columns of both tables."""
    tables = {TRAIN_TABLE: load_train(spark, tables_dir), SCORE_TABLE: load_score(spark, tables_dir)}
    return numeric_summary(tables, NUMERIC_COLUMNS)


def approx_passenger_quantiles(spark: SparkSession, tables_dir: str, accuracy_: int = 10000) -> DataFrame:
    """Approximate quartiles of training ages and fares; each value is an actual value."""
    probs = [0.25, 0.5, 0.75]
    train = load_train(spark, tables_dir)
    q = train.agg(*[F.percentile_approx(c, probs, accuracy_).alias(c) for c in ("age", "fare")])
    p_values = F.array(*[F.lit(p) for p in probs])
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.element_at(p_values, i + 1).alias("p"), F.col(c)[i].alias("value"))
            for c in ("age", "fare")
            for i in range(len(probs))
        ]
    )
    return q.select(F.inline(cells))


# The same results stated in SQL over the same tables (DuckDB dialect), one
# constant per query; the tests compare each query with its statement.

_COLUMNS = "passenger_id, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked"

PASSENGER_RECORDS_INGEST_SQL = f"""
SELECT {_COLUMNS}, CAST(survived AS DOUBLE) AS survived, true AS is_training FROM passengers_train
UNION ALL
SELECT {_COLUMNS}, CAST(NULL AS DOUBLE) AS survived, false AS is_training FROM passengers_score
"""

PASSENGER_SURVIVAL_BY_GROUP_SQL = """
SELECT sex, pclass, count(*) AS passengers, avg(CASE WHEN survived = 1 THEN 1.0 ELSE 0.0 END) AS survival_rate
FROM passengers_train GROUP BY sex, pclass
"""

PASSENGER_CSV_ROUNDTRIP_SQL = f"""
SELECT {_COLUMNS}, survived FROM passengers_train
"""

PASSENGER_TRAINING_MEANS_SQL = """
SELECT avg(age) AS mean_age, avg(fare) AS mean_fare FROM passengers_train
"""

PASSENGER_FILL_DEFAULTS_SQL = """
SELECT passenger_id, pclass, name, sex,
       coalesce(age, (SELECT avg(age) FROM passengers_train)) AS age,
       sib_sp, parch, ticket, fare, cabin, coalesce(embarked, 'S') AS embarked, survived
FROM passengers_train
"""

PASSENGER_SCORE_IMPUTATION_SQL = """
SELECT passenger_id, pclass, name, sex,
       coalesce(age, (SELECT avg(age) FROM passengers_train)) AS age,
       sib_sp, parch, ticket,
       coalesce(fare, (SELECT avg(fare) FROM passengers_train)) AS fare,
       cabin, coalesce(embarked, 'S') AS embarked
FROM passengers_score
"""

PASSENGER_CATEGORY_INDEX_SQL = """
WITH filled AS (SELECT sex, coalesce(embarked, 'S') AS embarked FROM passengers_train),
counts AS (
  SELECT 'sex' AS column_name, sex AS value, count(*) AS rows FROM filled GROUP BY sex
  UNION ALL
  SELECT 'embarked', embarked, count(*) FROM filled GROUP BY embarked
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS code,
       rows
FROM counts
"""

PASSENGER_FEATURE_MATRIX_SQL = f"""
WITH means AS (SELECT avg(age) AS age, avg(fare) AS fare FROM passengers_train),
codes AS ({PASSENGER_CATEGORY_INDEX_SQL}),
both_tables AS (
  SELECT passenger_id, true AS is_training, age, sib_sp, parch, fare, pclass, sex, embarked FROM passengers_train
  UNION ALL
  SELECT passenger_id, false, age, sib_sp, parch, fare, pclass, sex, embarked FROM passengers_score
)
SELECT b.passenger_id, b.is_training,
       coalesce(b.age, m.age) AS age, CAST(b.sib_sp AS DOUBLE) AS sib_sp, CAST(b.parch AS DOUBLE) AS parch,
       coalesce(b.fare, m.fare) AS fare, CAST(b.pclass AS DOUBLE) AS pclass,
       s.code AS sex_code, e.code AS embarked_code
FROM both_tables b CROSS JOIN means m
JOIN codes s ON s.column_name = 'sex' AND s.value = b.sex
JOIN codes e ON e.column_name = 'embarked' AND e.value = coalesce(b.embarked, 'S')
"""

PASSENGER_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source, '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM {table}"
    for table in (TRAIN_TABLE, SCORE_TABLE)
    for c in NUMERIC_COLUMNS
)
