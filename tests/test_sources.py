"""Readers and writers keep values whole."""

from __future__ import annotations

import os

from eventlearn.sources import read_corpus, read_passengers, write_csv, write_json
from eventlearn.sources.schemas import PASSENGERS_TRAIN
from tests.compare import rows_of


def test_csv_keeps_quotes_commas_nulls_and_empty_strings(spark, workdir):
    # Made-up passengers with awkward names, empty strings and nulls.
    rows = [
        (1, 3, 'Doe, "Jo", Jr.', "male", 22.5, 0, 0, "A/5 21171", 7.25, None, "S", 0),
        (2, 1, "O'Brien, Mrs. (Ann \"Nan\" Lee)", "female", None, 1, 0, "", 0.0, "C85 C87", None, 1),
        (3, 2, "Smith,, Mr.", "male", 0.42, 0, 2, "12345", None, "", "Q", 1),
        (4, 3, "Tab\there", "female", 1e-300, 8, 9, "x", 512.3292, "\"", "C", 0),
    ]
    df = spark.createDataFrame(rows, PASSENGERS_TRAIN)
    out = os.path.join(workdir, "csv")
    write_csv(df, out)
    back = read_passengers(spark, out, labelled=True, fmt="csv")
    assert rows_of(back.toPandas()) == rows_of(df.toPandas())


def test_json_lines_keep_text_byte_for_byte(spark, workdir):
    # Made-up texts with tabs, runs of blanks, non-ASCII words and a lone space.
    rows = [("a\tb  c", "bug"), (" ", "question"), ("naïve café 🐛", "enhancement"), ("a\tb  c", "bug")]
    df = spark.createDataFrame(rows, "text string, label string")
    out = os.path.join(workdir, "json")
    write_json(df, out)
    back = read_corpus(spark, out, "json")
    assert rows_of(back.toPandas()) == rows_of(df.toPandas())


def test_gzipped_json_event_log_reads_like_parquet(spark, tables_dir, workdir):
    from eventlearn.operators.events import flatten_events
    from eventlearn.sources import read_events, read_table, table_path
    from eventlearn.sources.schemas import REPO_EVENTS

    source = read_table(spark, table_path(tables_dir, "repo_events"), REPO_EVENTS)
    out = os.path.join(workdir, "events-json")
    write_json(source, out, compression="gzip")
    assert any(name.endswith(".json.gz") for name in os.listdir(out))
    from_json = flatten_events(read_events(spark, out, "json", full=True))
    from_parquet = flatten_events(source)
    assert rows_of(from_json.toPandas()) == rows_of(from_parquet.toPandas())


def test_inferring_readers(spark, workdir):
    from eventlearn.sources import read_csv, read_json

    # Made-up rows.
    df = spark.createDataFrame([(1, "a, b", 2.5), (2, None, None)], "id int, s string, x double")
    write_csv(df, os.path.join(workdir, "c"))
    write_json(df, os.path.join(workdir, "j"))
    c = read_csv(spark, os.path.join(workdir, "c"))
    assert dict(c.dtypes) == {"id": "int", "s": "string", "x": "double"}
    assert sorted(c.collect(), key=lambda r: r.id)[0].s == "a, b"
    j = read_json(spark, os.path.join(workdir, "j"))
    assert sorted(r.id for r in j.collect()) == [1, 2]
