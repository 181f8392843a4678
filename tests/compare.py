"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

DIGITS = 6


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), DIGITS) + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"rows differ: {sum((e - g).values())} missing {missing}; {sum((g - e).values())} extra {extra}")
