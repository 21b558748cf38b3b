"""Approximate reports against exact answers computed with DuckDB."""

import pytest

from hubtide import compare
from hubtide.plans import reports


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = f"{data_root}/sf0.01"
    return spark.read.parquet(f"{root}/hub_events.parquet"), compare.duckdb_connection(root)


def test_heavy_hitter_bounds(tables):
    events, con = tables
    exact = dict(con.execute("SELECT repo.id, count(*) FROM hub_events WHERE repo.id IS NOT NULL "
                             "GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.repo_id: r.events for r in reports.approx_top_repos(events).collect()}
    assert {r for r, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[r] >= 0.005 * n for r in got)
    assert all(exact[r] <= c <= exact[r] + 0.001 * n for r, c in got.items())


def test_distinct_actors_within_five_percent(tables):
    events, con = tables
    exact = dict(con.execute("SET TimeZone = 'UTC'; SELECT CAST(created_at AS DATE), "
                             "count(DISTINCT actor.id) FROM hub_events WHERE actor.id IS NOT NULL "
                             "AND created_at IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.actors for r in reports.approx_distinct_actors_daily(events).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_push_size_quantile_ranks(tables, spark):
    events, _ = tables
    values = sorted(r.count_commits for r in reports.unique_pushes(events)
                    .select("count_commits").collect())
    n = len(values)
    for row in reports.approx_push_size_quantiles(events).collect():
        lo = values.index(row.value) + 1
        hi = n - values[::-1].index(row.value)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
