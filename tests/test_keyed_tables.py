"""Tables merged by key: interrupted and repeated merges, untouched buckets, and incremental loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelake.plans.incremental import IncrementalLoad
from tidelake.sinks import keyed
from tidelake.sinks.keyed import KeyedTable

SCHEMA = "k string, v long, at int"


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_merges_keep_the_newest_row_and_repeat_safely(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), SCHEMA, ["k"], F.col("at"), buckets=4)
    assert table.read(spark).isEmpty()
    table.merge(spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("b", 3, 5), (None, 4, 1)], SCHEMA), 0)
    assert rows_of(table.read(spark)) == {("a", 1, 5), ("b", 3, 5), (None, 4, 1)}
    late_tie_new = spark.createDataFrame([("a", 9, 4), ("b", 7, 5), ("c", 8, 1)], SCHEMA)
    for _ in range(2):
        table.merge(late_tie_new, 1)
        assert rows_of(table.read(spark)) == {("a", 1, 5), ("b", 7, 5), ("c", 8, 1), (None, 4, 1)}
    table.merge(spark.createDataFrame([], SCHEMA), 2)
    assert table.read(spark).count() == 4


def test_a_merge_rewrites_only_its_buckets(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), SCHEMA, ["k"], buckets=8)
    table.merge(spark.range(200).selectExpr("cast(id AS string) AS k", "id AS v", "0 AS at"), 0)
    files = set((tmp_path / "t").rglob("*.parquet"))
    table.merge(spark.createDataFrame([("7", -1, 0)], SCHEMA), 1)
    after = set((tmp_path / "t").rglob("*.parquet"))
    assert len(files & after) == len(files) - 1
    assert table.read(spark).count() == 200 and table.read(spark).where("k = '7'").first()["v"] == -1


def test_a_merge_that_stops_halfway_is_finished_by_the_next_try(spark, tmp_path, monkeypatch):
    table = KeyedTable(str(tmp_path / "t"), SCHEMA, ["k"], buckets=2)
    table.merge(spark.createDataFrame([(c, 1, 0) for c in "abcdef"], SCHEMA), 0)
    changes = spark.createDataFrame([(c, 2, 0) for c in "abgh"], SCHEMA)

    def stop(*_):
        for bucket in (tmp_path / "t").glob(f"{keyed.BUCKET}=*"):
            bucket.rename(tmp_path / bucket.name)
        raise RuntimeError("stopped while buckets were being replaced")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_replace", stop)
        with pytest.raises(RuntimeError):
            table.merge(changes, 1)
    table.merge(changes, 1)
    assert rows_of(table.read(spark)) == {(c, 2, 0) for c in "abgh"} | {(c, 1, 0) for c in "cdef"}


def test_second_run_reads_only_changes(spark, tmp_path):
    schema = "id long, name string, changed timestamp"
    day = lambda d: dt.datetime(2026, 3, d)
    # Made-up customers: one without a change time, one changed later, one new.
    old = [(1, "a", day(1)), (2, "b", None), (3, "c", day(2))]
    new = [(1, "a", day(1)), (2, "B", None), (3, "C", day(9)), (4, "d", day(8))]
    load = IncrementalLoad(str(tmp_path), schema, ["id"], "changed", buckets=2)
    assert load.load(spark.createDataFrame(old, schema), 1, day(5)).count() == 3
    expected = {(*new[0], 1), (*new[1], 2), (*new[2], 2), (*new[3], 2)}
    for _ in range(2):
        assert rows_of(load.load(spark.createDataFrame(new, schema), 2, day(10))) == expected
    assert load.changes(spark.createDataFrame(new, schema), load.mark(spark, 2)).count() == 3
