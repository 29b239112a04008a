"""Source targets against sharing in steps."""

import random

import pytest

from tidelake.llm import curriculum


def shared_in_steps(sizes: dict) -> dict:
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    open_sources, left, target = set(sizes), sum(sizes.values()), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_sources -= full
    return target


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_sharing_in_steps(spark, seed):
    """Made-up sizes; many sources tie in size per weight."""
    dice = random.Random(seed)
    sizes = {"a": 500, "b": 200, "c": 100} if not seed else {f"s{i}": dice.choice([100, 200, 500, 500, 1000, 7]) for i in range(dice.randrange(1, 12))}
    found = curriculum.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = shared_in_steps(sizes)
    assert {r["source"] for r in found} == set(sizes)
    assert all(abs(r["target"] - expected[r["source"]]) < 1e-6 for r in found)
    assert abs(sum(r["target"] for r in found) - sum(sizes.values())) < 1e-6
