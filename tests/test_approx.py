"""Approximate answers stay within their stated error of the exact ones,
which DuckDB computes from the same tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlearn.plans import activity, passengers
from tests.compare import duck_connection


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rank_ok(sorted_values: np.ndarray, value, p: float, slack: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(p * n)
    lo = int(np.searchsorted(sorted_values, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, value, side="right"))
    return lo <= hi and lo - slack * n <= target <= hi + slack * n


def test_distinct_users_per_type(spark, folder):
    con = duck_connection(folder)
    exact = dict(
        con.execute(
            f"SELECT {activity.REFINED_TYPE_SQL} AS t, count(DISTINCT actor.login) FROM repo_events GROUP BY 1"
        ).fetchall()
    )
    got = {r.event_type: r.users for r in activity.approx_distinct_users_per_type(spark, folder).collect()}
    assert set(got) == set(exact)
    close = [abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact]
    assert sum(close) >= 0.95 * len(close)


def test_user_activity_quantiles(spark, folder):
    con = duck_connection(folder)
    totals = np.sort(
        np.array([r[0] for r in con.execute("SELECT count(*) FROM repo_events GROUP BY actor.login").fetchall()])
    )
    rows = activity.approx_user_activity_quantiles(spark, folder).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.events in set(totals.tolist())
        assert _rank_ok(totals, r.events, r.p, 0.01)


def test_passenger_quartiles(spark, folder):
    con = duck_connection(folder)
    rows = passengers.approx_passenger_quantiles(spark, folder).collect()
    assert len(rows) == 6
    for r in rows:
        values = np.sort(
            np.array(
                [v[0] for v in con.execute(f"SELECT {r.column_name} FROM passengers_train WHERE {r.column_name} IS NOT NULL").fetchall()]
            )
        )
        assert _rank_ok(values, r.value, r.p, 0.01)
