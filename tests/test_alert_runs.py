"""Runs above a threshold, found in stretches of time, against one walk over all ticks."""

import datetime as dt
import random

import pytest

from tidelake.operators import metrics

T0 = dt.datetime(2026, 3, 2)
STEP = dt.timedelta(seconds=5)


@pytest.mark.parametrize("stretch", [1, 3, 7, 10_000])
@pytest.mark.parametrize("by", [(), ("name",)])
def test_runs_equal_a_walk(spark, monkeypatch, stretch, by):
    monkeypatch.setattr(metrics, "STRETCH_TICKS", stretch)
    dice, rows, expected = random.Random(stretch), [], set()
    for name in (["a", "b", None] if by else ["a"]):
        since = before = None
        for i in range(160):
            tick, total = T0 + i * STEP, dice.choice([2.0] * 9 + [1.0, None])
            if total is None:
                continue
            rows.append((tick, name, total))
            if total > 1.0:
                since = since if before == tick - STEP else tick
                before = tick
                expected.add((tick, name, since))
    values = spark.createDataFrame(rows, "tick timestamp, name string, total double").repartition(4)
    found = metrics.alert_runs(values, "total", 1.0, 5, by)
    assert found.columns == ["tick", "name", "total", "active_since"]
    assert {(r.tick, r.name, r.active_since) for r in found.collect()} == expected
