"""Operators checked against brute-force versions on small made-up inputs."""

import collections
import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.functions.hashing import bucket_of
from tidelake.functions.names import normalize_columns
from tidelake.operators import metrics as M
from tidelake.operators.sketches import approx_distinct, heavy_hitters
from tidelake.operators.transforms import filter_keywords, hash_bucket
from tidelake.plans.topics import running_max_before

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_normalize_columns_is_idempotent_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Home Team` int, `a.b C` int, x int")
    once = normalize_columns(df)
    assert once.columns == ["home_team", "a.b_c", "x"]
    assert normalize_columns(once).columns == once.columns
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Home Team` int, home_team int"))


def test_hash_bucket_matches_md5_rule_and_ignores_partitioning(spark):
    import hashlib
    names = ["Zoë Bos", "Sam Vos", None, "Kim Mol", "Jan de Vries"] * 3  # made-up names
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = [int(hashlib.md5((n or "").encode()).hexdigest()[:15], 16) % 2 for n in names]
    for parts in (1, 4):
        got = [r.id for r in hash_bucket(df.repartition(parts).sortWithinPartitions("name"), ["name"]).collect()]
        assert sorted(got) == sorted(expected)
    rows = hash_bucket(df, ["name"]).collect()
    assert all(r.id == int(hashlib.md5((r.name or "").encode()).hexdigest()[:15], 16) % 2 for r in rows)
    assert df.select(bucket_of(7, "name", fast=True).alias("b")).filter("b < 0 or b >= 7").count() == 0


def test_filter_keywords_substring_case_and_nulls(spark):
    # Made-up addresses.
    rows = [("Dorpsweg 1\n5611 AA\nEindhoven",), ("Kade 2, UTRECHT",), ("Utrechtseweg 3, Zeist",),
            ("Utrechtlaan 4, Eindhoven",), ("Markt 5, Delft",), (None,)]
    df = spark.createDataFrame(rows, "address string")
    kept = [r.address for r in filter_keywords(df, "address", ["eindhoven", "utrecht"]).collect()]
    assert sorted(kept) == sorted(r[0] for r in rows[:4])


def test_heavy_hitters_bounds_against_exact_counts(spark):
    rnd = random.Random(7)
    keys = ["hot"] * 3000 + ["warm"] * 150 + [f"u{rnd.randrange(5000)}" for _ in range(7000)] + [None] * 50
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)
    exact = collections.Counter(k for k in keys if k is not None)
    n = sum(exact.values())
    got = {r.k: r.approx_count for r in heavy_hitters(df, "k", 0.01, 0.0005).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - 0.001 * n <= est <= exact[key]


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(g, f"user{i}") for g in range(1, 121) for i in range(g)] + [(1, "user0")] * 5
    df = spark.createDataFrame(rows, "g int, u string")
    got = df.groupBy("g").agg(approx_distinct("u").alias("n")).collect()
    assert all(r.n == r.g for r in got)


def test_sustained_alert_example(spark):
    # Totals 1.0 at 0 s, then 2.0 from 5 s: pending up to 60 s, firing at 65 s.
    ticks = [(T0 + dt.timedelta(seconds=5 * i), 1.0 if i == 0 else 2.0) for i in range(20)]
    totals = spark.createDataFrame(ticks, "tick timestamp, total double")
    states = {r.tick: r for r in M.sustained_alert(totals, 1.0, 60, 5).collect()}
    assert T0 not in states
    assert states[T0 + dt.timedelta(seconds=60)].state == "pending"
    assert states[T0 + dt.timedelta(seconds=65)].state == "firing"
    assert all(r.active_since == T0 + dt.timedelta(seconds=5) for r in states.values())


def test_metric_total_latest_sample_within_lookback(spark):
    # Series a: samples at 0 s and 12 s; series b: one sample at 3 s, then silent past its lookback.
    samples = [("a", T0, 1.0), ("a", T0 + dt.timedelta(seconds=12), 5.0), ("a", T0 + dt.timedelta(seconds=12), 4.0),
               ("b", T0 + dt.timedelta(seconds=3), 10.0)]
    df = spark.createDataFrame(samples, "series string, ts timestamp, value double")
    got = {r.tick: (r.total, r.series) for r in M.metric_total(df, 5, 300).collect()}
    assert got[T0] == (1.0, 1)
    assert got[T0 + dt.timedelta(seconds=5)] == (11.0, 2)
    assert got[T0 + dt.timedelta(seconds=15)] == (15.0, 2)
    assert got[T0 + dt.timedelta(seconds=300)] == (15.0, 2)
    assert got[T0 + dt.timedelta(seconds=305)] == (5.0, 1)
    assert T0 + dt.timedelta(seconds=315) not in got


def test_counter_increase_handles_resets(spark):
    values = [1.0, 3.0, 0.5, 2.0]
    df = spark.createDataFrame([("c", T0 + dt.timedelta(seconds=10 * i), v) for i, v in enumerate(values)],
                               "series string, ts timestamp, value double")
    row = M.counter_increase(df).first()
    assert row.increase == pytest.approx(2.0 + 0.5 + 1.5)


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for p in range(3):
        n = 2000 if p == 0 else 50  # one hot partition
        for off in range(n):
            rows.append(("t", p, off * 3, T0 + dt.timedelta(seconds=rnd.randrange(100000))))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.max_earlier for r in
           running_max_before(df, ["topic", "partition"], "offset", "timestamp", chunks=16).collect()}
    best = {}
    for _, p, off, ts in sorted(rows, key=lambda r: (r[1], r[2])):
        assert got[(p, off)] == best.get(p)
        best[p] = max(best.get(p, ts), ts)


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in random.Random(1).sample(range(100000), 5000)]
    df = spark.createDataFrame([("ns", v) for v in values], "g string, value double")
    row = M.quantiles(df, [F.col("g")]).first()
    ordered = sorted(values)
    for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        assert v in values
        assert sum(x <= v for x in ordered) >= (q - 0.01) * len(values)
        assert sum(x < v for x in ordered) <= (q + 0.01) * len(values)


def test_running_sum_without_keys_matches_prefix_sums(spark):
    from tidelake.operators.running import running_aggregate

    rows = [(i, (i * 7) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.running for r in running_aggregate(df, [], "k", "v", "sum", chunks=9).collect()}
    total = 0
    for k, v in rows:
        total += v
        assert got[k] == total


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-50, 50)), min_size=1,
                max_size=120), st.integers(1, 20), st.sampled_from(["max", "sum"]), st.booleans())
def test_running_aggregate_any_chunking(spark, rows, chunks, how, include_current):
    from tidelake.operators.running import running_aggregate

    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    got = {r.o: r.running for r in
           running_aggregate(df, ["k"], "o", "v", how, include_current, chunks=chunks).collect()}
    state = {}
    for k, o, v in data:
        before = state.get(k)
        after = v if before is None else (max(before, v) if how == "max" else before + v)
        expected = after if include_current else before
        if how == "sum" and expected is None:
            expected = 0
        assert got[o] == expected, (k, o)
        state[k] = after
