"""Explicit schemas of the inputs the jobs read.

Reading with a declared schema skips the inference pass over the data and,
for columnar sources, lets Spark prune nested fields at the scan: the
narrow event schema below only asks Parquet for the fields the jobs use.
"""

from pyspark.sql import types as T

LABEL = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

ISSUE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("labels", T.ArrayType(LABEL)),
        T.StructField("state", T.StringType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("ref_type", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("issue", ISSUE),
    ]
)

# The full public activity log as delivered.
REPO_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "actor",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())]),
        ),
        T.StructField(
            "repo",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField("payload", PAYLOAD),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Only the fields the event jobs touch; a narrower read schema means a
# narrower scan on columnar storage.
REPO_EVENTS_USED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "actor",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())]),
        ),
        T.StructField(
            "repo",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("action", T.StringType()),
                    T.StructField("ref_type", T.StringType()),
                    T.StructField(
                        "issue",
                        T.StructType(
                            [
                                T.StructField("title", T.StringType()),
                                T.StructField("body", T.StringType()),
                                T.StructField(
                                    "labels",
                                    T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
                                ),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Flat event table landed by the ingest jobs.
FLAT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ref_type", T.StringType()),
        T.StructField("issue_title", T.StringType()),
        T.StructField("issue_body", T.StringType()),
        T.StructField("label_names", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Labelled issue texts, one row per (text, label) occurrence.
ISSUE_CORPUS = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

_PASSENGER_FIELDS = [
    T.StructField("passenger_id", T.LongType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sib_sp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
]

# Passengers to score, without the label.
PASSENGERS_SCORE = T.StructType(list(_PASSENGER_FIELDS))

# Labelled passengers; `survived` is 0 or 1.
PASSENGERS_TRAIN = T.StructType(list(_PASSENGER_FIELDS) + [T.StructField("survived", T.IntegerType())])
