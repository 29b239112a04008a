"""Restorable versions against a join of all files with all versions, and the limits of compaction plans."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from tidelake.maintenance import packing
from tidelake.maintenance.versions import restorable_versions

LISTING = "path string, table_path string, length bigint, modified_at timestamp, added_version bigint, retired_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def hours(n):
    return T0 + dt.timedelta(hours=n)


@pytest.mark.parametrize("seed", range(3))
def test_versions_equal_a_full_join(spark, seed):
    """Made-up listings whose commit times do not always rise with the version."""
    dice = random.Random(seed)
    rows = []
    for i in range(150):
        added, version = dice.randrange(300), dice.choice([None, *range(12)])
        retired = dice.choice([None, hours(added + dice.randrange(60)), hours(192)])
        rows.append((f"f{i}", dice.choice("ab"), dice.randrange(99), hours(added), version, retired))
    expected = set()
    as_of, files = hours(360), [r for r in rows if r[4] is not None]
    for name, version in {(r[1], r[4]) for r in files}:
        at = max(r[3] for r in files if r[1] == name and r[4] == version)
        held = [r for r in files if r[1] == name and r[4] <= version and (r[5] is None or r[5] > at)]
        lost = sum(r[5] is not None and r[5] < as_of - dt.timedelta(hours=168) for r in held)
        expected.add((name, version, at, len(held), sum(r[2] for r in held), lost, lost == 0))
    assert {tuple(r) for r in restorable_versions(spark.createDataFrame(rows, LISTING), as_of).collect()} == expected


def check_plan(plan: list, files: list, target: int) -> None:
    small = {r["path"]: r for r in files if r["added_version"] is not None and r["retired_at"] is None and r["length"] < target}
    assert len(plan) == len(small) and {r["path"] for r in plan} == set(small)
    groups = {}
    for row in plan:
        assert row["folder"] == (row["path"].rsplit("/", 1)[0] if "/" in row["path"] else "")
        groups.setdefault((row["table_path"], row["folder"], row["merge_group"]), []).append(row)
    under_half = {}
    for (name, folder, _), rows in groups.items():
        total = sum(r["length"] for r in rows)
        assert total <= target and all((r["group_files"], r["group_bytes"]) == (len(rows), total) for r in rows)
        under_half[name, folder] = under_half.get((name, folder), 0) + (2 * total < target)
    assert all(n <= 1 for n in under_half.values())


@pytest.mark.parametrize("together", [packing.PACKED_TOGETHER, 7])
def test_plans_keep_their_limits(spark, monkeypatch, data_root, together):
    monkeypatch.setattr(packing, "PACKED_TOGETHER", together)
    dice = random.Random(together)
    rows = [(f"{dice.choice(['', 'a/', 'a/b=1/', 'c/'])}f{i}", "t", dice.choice([0, 3, 49, 50, 51, 99, 100, 500, dice.randrange(100)]), T0, dice.choice([None, 1, 1, 1]),
             dice.choice([None, None, T0])) for i in range(400)]
    files = spark.createDataFrame(rows, LISTING)
    check_plan(packing.compaction_plan(files, 100).collect(), files.collect(), 100)
    for name in ("sf0.01", "odd"):
        files = spark.read.parquet(os.path.join(data_root, name, "lake_files.parquet"))
        check_plan(packing.compaction_plan(files).collect(), files.collect(), 134_217_728)


def test_packing_fills_groups_from_small_to_large():
    assert packing.packed(np.array([1, 2, 3, 4, 60, 70]), 10).tolist() == [0, 0, 0, 0, 1, 2]
    assert packing.packed(np.array([], np.int64), 10).tolist() == []
