"""Reports over a lake file listing.

A listing has one row per file: ``path, table_path, length, modified_at, added_version, retired_at``.
``added_version`` is the commit that added the file (null for a file no commit added, left by a
failed write) and ``retired_at`` is when a later commit removed it (null while the file is live).
All reports are single aggregations keyed by table (or table and version), combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_orphan() -> Column:
    return F.col("added_version").isNull()


def is_live() -> Column:
    return F.col("added_version").isNotNull() & F.col("retired_at").isNull()


def is_retired() -> Column:
    return F.col("added_version").isNotNull() & F.col("retired_at").isNotNull()


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _bytes_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("length"))), F.lit(0)).cast("bigint")


def table_versions(files: DataFrame) -> DataFrame:
    """Commit history rebuilt from files: files and bytes added per version, commit time, still live."""
    return files.filter(F.col("added_version").isNotNull()).groupBy("table_path", "added_version").agg(
        F.count(F.lit(1)).alias("files_added"),
        F.sum("length").cast("bigint").alias("bytes_added"),
        F.max("modified_at").alias("committed_at"),
        _count_if(F.col("retired_at").isNull()).alias("still_live"),
    )


def storage_summary(files: DataFrame) -> DataFrame:
    """Per table: live, retired and orphan files and bytes, and the latest version."""
    return files.groupBy("table_path").agg(
        _count_if(is_live()).alias("live_files"), _bytes_if(is_live()).alias("live_bytes"),
        _count_if(is_retired()).alias("retired_files"), _bytes_if(is_retired()).alias("retired_bytes"),
        _count_if(is_orphan()).alias("orphan_files"), _bytes_if(is_orphan()).alias("orphan_bytes"),
        F.max("added_version").alias("latest_version"),
    )


def small_file_report(files: DataFrame, target_bytes: int = 134_217_728) -> DataFrame:
    """Per table with live files: how many are smaller than the target and how many compaction leaves."""
    live = files.filter(is_live())
    out = live.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("length").cast("bigint").alias("live_bytes"),
        _count_if(F.col("length") < target_bytes).alias("small_files"),
    )
    planned = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("live_bytes") / F.lit(target_bytes)).cast("bigint"))
    return out.withColumn("planned_files", planned)
