"""Approximate jobs stay within their error bounds against exact answers over the same tables."""

import os

import pytest

from tests.compare import duckdb_rows
from tidelake.plans import contacts, metrics

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def tables_for(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.02 * exact


EXACT_USERS_PER_DAY = f"""
WITH {contacts.CONTACTS_PARSED_SQL}
SELECT CAST("timestamp" AS DATE) AS day, count(DISTINCT username) FROM contacts_parsed GROUP BY 1
"""

EXACT_HOT_USERS = f"""
WITH {contacts.CONTACTS_PARSED_SQL}
SELECT username, count(*), (SELECT count(*) FROM contacts_parsed WHERE username IS NOT NULL)
FROM contacts_parsed WHERE username IS NOT NULL GROUP BY username
"""

EXACT_SERIES = """
SELECT namespace, date_trunc('hour', ts) AS hour, count(DISTINCT series) FROM metric_samples GROUP BY ALL
"""

MEMORY_VALUES = """
WITH s AS (SELECT series, ts, max(value) AS value, min(namespace) AS namespace FROM metric_samples
           WHERE metric = 'container_memory_usage_bytes' GROUP BY series, ts)
SELECT namespace, date_trunc('hour', ts) AS hour, list(value) FROM s GROUP BY ALL
"""


def _day(v):
    return v.isoformat()[:10]


def _hour(v):
    return v.replace(tzinfo=None).isoformat()[:13]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_day(spark, data_root, folder):
    tables = tables_for(data_root, folder)
    exact = {_day(d): n for d, n in duckdb_rows(tables, EXACT_USERS_PER_DAY)[1]}
    got = {_day(r.day): r.approx_users for r in contacts.distinct_users_per_day_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(within(got[d], exact[d]) for d in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_users_bounds(spark, data_root, folder):
    tables = tables_for(data_root, folder)
    rows = duckdb_rows(tables, EXACT_HOT_USERS)[1]
    n = rows[0][2]
    exact = {u: c for u, c, _ in rows}
    got = {r.username: r.approx_messages for r in contacts.hot_users_approx(spark, tables).collect()}
    for user, count in exact.items():
        if count >= 0.01 * n:
            assert user in got
        if count < 0.009 * n:
            assert user not in got
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_cardinality(spark, data_root, folder):
    tables = tables_for(data_root, folder)
    exact = {(ns, _hour(h)): c for ns, h, c in duckdb_rows(tables, EXACT_SERIES)[1]}
    got = {(r.namespace, _hour(r.hour)): r.approx_series
           for r in metrics.series_cardinality_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_memory_quantiles(spark, data_root, folder):
    tables = tables_for(data_root, folder)
    values = {(ns, _hour(h)): sorted(v) for ns, h, v in duckdb_rows(tables, MEMORY_VALUES)[1]}
    for r in metrics.metric_quantiles_approx(spark, tables).collect():
        group = values[(r.namespace, _hour(r.hour))]
        assert r.samples == len(group)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in group
            assert sum(x <= v for x in group) >= (q - 0.01) * len(group)
            assert sum(x < v for x in group) <= (q + 0.01) * len(group)
