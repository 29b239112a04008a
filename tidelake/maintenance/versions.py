"""Which versions of a table can still be read once vacuum has deleted old files.

A version holds the files added up to it that were not yet retired when it was committed. Joining files with
versions would grow with the product of both. Instead, two running sums per table meet at each version: one
over versions counts what was added so far, one over time what was retired so far. Their rows are commits and
retirement times, not files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("files", "bytes", "lost_files")


def _sums(lost: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count(F.when(lost, F.lit(1))).alias("lost_files"),
    ]


def restorable_versions(files: DataFrame, as_of, retention_hours: int = 168) -> DataFrame:
    """Per table and version: when it was committed, its files and bytes, and how many of them vacuum deletes.

    Vacuum deletes files retired strictly more than ``retention_hours`` before ``as_of``. Files that no
    commit added belong to no version.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(retention_hours))
    lost = F.col("retired_at") < cutoff
    committed = files.where("added_version IS NOT NULL")
    added = committed.groupBy("table_path", F.col("added_version").alias("version")).agg(F.max("modified_at").alias("committed_at"), *_sums(lost))
    so_far = Window.partitionBy("table_path").orderBy("version")
    versions = added.select(
        "table_path", "version", "committed_at", *(F.sum(m).over(so_far).alias(f"added_{m}") for m in MEASURES),
        F.max("committed_at").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_before"),
    )
    retired = committed.where("retired_at IS NOT NULL").groupBy("table_path", F.col("retired_at").alias("at")).agg(*_sums(lost))
    events = versions.withColumn("at", F.col("committed_at")).unionByName(retired, allowMissingColumns=True)
    # A range up to the current time, so files retired at the very moment of a commit are out of it.
    until = Window.partitionBy("table_path").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.select("*", *(F.coalesce(F.sum(m).over(until), F.lit(0)).alias(f"retired_{m}") for m in MEASURES)).where("version IS NOT NULL")
    early = retired_before_added(committed, versions, lost)
    found = swept.drop(*MEASURES).join(early, ["table_path", "version"], "left")
    totals = [(F.col(f"added_{m}") - F.col(f"retired_{m}") + F.coalesce(m, F.lit(0))).cast("bigint").alias(m) for m in MEASURES]
    return found.select("table_path", "version", "committed_at", *totals).withColumn("restorable", F.col("lost_files") == 0)


def retired_before_added(files: DataFrame, versions: DataFrame, lost: Column) -> DataFrame:
    """Files that a version neither holds nor has lost: added after it, yet retired before its commit time.

    They exist only where a later version has an earlier commit time (a writer's clock was set back). The
    sums over time count them as retired, so they are added back.
    """
    newest = versions.select("table_path", F.col("version").alias("added_version"), "newest_before")
    odd = files.join(newest, ["table_path", "added_version"]).where("retired_at <= newest_before")
    times = versions.select("table_path", "version", "committed_at")
    pairs = odd.join(times, "table_path").where("version < added_version AND committed_at >= retired_at")
    return pairs.groupBy("table_path", "version").agg(*_sums(lost))
