"""Compaction of small files and the load history of appended tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.running import running_aggregate


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Data files of a table folder: ``path, length, modified_at`` (contents are not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", "length", F.col("modificationTime").alias("modified_at"))


def compact_table(spark: SparkSession, source: str, target: str, target_bytes: int = 134_217_728,
                  format: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite ``source`` into about ``total / target_bytes`` files at ``target``; rows do not change.

    Parquet has no commit log to swap files in place, so the compacted table goes to a new path and
    the caller points readers at it. Returns the table's listing, stored as ``<target>_files``: the old files
    with the time at which they were retired, and the new ones as live. It can be given to
    :func:`tidelake.maintenance.vacuum.vacuum_files` at any later time. ``partition_by`` keeps a partitioned
    table's folders. Formats with a commit log of their own are refused: their old files can't be told
    from the live ones by looking at the folder.
    """
    if format != "parquet":
        raise ValueError(f"can't compact a table in format {format!r}: use that format's own maintenance")
    listing = file_listing(spark, source)
    total = listing.select(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    n_files = max(1, math.ceil(total / target_bytes))
    df = spark.read.parquet(source)
    df.repartition(n_files, *partition_by).write.partitionBy(*partition_by).mode("errorifexists").parquet(target)
    retired_at = F.lit(dt.datetime.now(dt.timezone.utc))

    def version(files: DataFrame, number: int, retired: Column) -> DataFrame:
        return files.select("path", F.lit(source).alias("table_path"), "length", "modified_at",
                            F.lit(number).cast("bigint").alias("added_version"), retired.alias("retired_at"))
    files = version(listing, 0, retired_at).unionByName(version(file_listing(spark, target), 1, F.lit(None).cast("timestamp")))
    files.write.mode("errorifexists").parquet(f"{target.rstrip('/')}_files")
    return spark.read.parquet(f"{target.rstrip('/')}_files")


def load_history(table_df: DataFrame, load_column: str = "load_id") -> DataFrame:
    """Per load: rows it added and the table's row count after it (loads ordered by id).

    The running total is a chunked prefix sum, so even millions of loads are not ordered in one task.
    """
    per_load = table_df.groupBy(load_column).agg(F.count(F.lit(1)).alias("rows_loaded"))
    totals = running_aggregate(per_load, [], load_column, "rows_loaded", "sum", output="rows_total")
    return totals.withColumn("rows_total", F.col("rows_total").cast("bigint"))
