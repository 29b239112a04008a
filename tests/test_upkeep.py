"""Repeated upkeep of a table: rows stay, large files are left alone, and replaced files expire."""

import datetime as dt

from pyspark.sql import functions as F

from tidelake.maintenance.files import is_live
from tidelake.maintenance.upkeep import TableUpkeep
from tidelake.plans.people import maintain_and_search

DAY1 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def rows_of(df) -> list:
    return sorted(tuple(r) for r in df.collect())


def test_runs_merge_small_files_and_leave_large_ones(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"), (F.col("id") % 2).alias("part"))
    rows.where("id < 30000").repartition(2).write.partitionBy("part").parquet(table)
    rows.where("id >= 30000").repartition(6).write.mode("append").partitionBy("part").parquet(table)
    upkeep = TableUpkeep(table, str(tmp_path / "w"), target_bytes=300_000, partition_by=("part",))
    files = upkeep.run(spark, DAY1)
    live = files.where(is_live()).collect()
    large = [r for r in live if r["length"] >= 300_000]
    assert len(large) == 4 and all(r["root"] == table for r in large)
    assert {r["path"].split("part=")[1][0] for r in live} == {"0", "1"} and len(live) < 16
    columns = ["id", "x", "part"]
    assert rows_of(upkeep.read(spark).select(columns)) == rows_of(rows.select(columns))

    more = spark.range(40_000, 40_100).select("id", F.lit("y+ %").alias("x"), (F.col("id") % 2).alias("part"))
    more.repartition(3).write.mode("append").partitionBy("part").parquet(table)
    upkeep.run(spark, DAY1 + dt.timedelta(hours=1))
    assert rows_of(upkeep.read(spark).select(columns)) == rows_of(rows.unionByName(more).select(columns))
    assert upkeep.expired(spark, DAY1 + dt.timedelta(hours=168)).count() == 0
    first = upkeep.expired(spark, DAY1 + dt.timedelta(hours=168, seconds=1)).count()
    assert 0 < first < upkeep.expired(spark, DAY1 + dt.timedelta(hours=170)).count()


def test_maintenance_runs_again_in_the_same_folder(spark, tmp_path):
    """Made-up people, appended between two runs."""
    table, work = str(tmp_path / "people"), str(tmp_path / "work")
    people = spark.createDataFrame([(1, "A", "Utrechtseweg 1", None), (1, None, "Ede", None)], "load_id long, name string, address string, email string")
    people.write.parquet(table)
    assert maintain_and_search(spark, table, work, as_of=DAY1).count() == 1
    people.write.mode("append").parquet(table)
    assert maintain_and_search(spark, table, work, as_of=DAY1 + dt.timedelta(days=6)).count() == 2
    assert spark.read.parquet(f"{work}/expired").isEmpty()
    maintain_and_search(spark, table, work, as_of=DAY1 + dt.timedelta(days=16))
    assert spark.read.parquet(f"{work}/expired").count() >= 2
