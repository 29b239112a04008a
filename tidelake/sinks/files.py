"""Lake writers.

Parquet tables give no atomic overwrite, snapshot isolation or safe concurrent writers: a reader
that lists the folder during an overwrite can see a partial table. Use the ``delta`` format (with its
jar on the classpath) where those guarantees are needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def same_location(path: str) -> str:
    """A path spelled one way for comparisons: 'file:///a/b', 'file:/a/b' and '/a/b' all give '/a/b'."""
    if path.startswith("jdbc:"):
        return path  # the address and the table both count
    parsed = urlparse(path)
    location = parsed.netloc + parsed.path if parsed.scheme else os.path.abspath(path)
    return location.rstrip("/")


def overlaps(a: str, b: str) -> bool:
    """Whether two locations are the same or one lies inside the other."""
    first, second = (same_location(p) for p in (a, b))
    if "jdbc:" in (first[:5], second[:5]):
        return first == second
    return f"{first}/".startswith(f"{second}/") or f"{second}/".startswith(f"{first}/")


def location_column(path: str | F.Column) -> F.Column:
    """Column form of :func:`same_location` for absolute paths and URIs (the scheme is dropped)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(F.regexp_replace(p, r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", ""), "/+$", "")


def input_roots(df: DataFrame) -> list[str]:
    """The paths that a DataFrame's file sources were given, however many files lie under them."""
    leaves, roots = df._jdf.queryExecution().optimizedPlan().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(k).toString() for k in range(paths.size())]
    return roots


def _check_not_input(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder the DataFrame itself reads: Spark would empty it first."""
    if any(overlaps(root, path) for root in input_roots(df)):
        raise ValueError(f"refusing to overwrite {path}: it is an input of the DataFrame being written")


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace a raw Parquet dataset."""
    _check_not_input(df, path)
    df.write.mode("overwrite").parquet(path)


def create_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet dataset once; fails when the path already exists."""
    df.write.mode("errorifexists").parquet(path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace a curated table's rows."""
    _check_not_input(df, path)
    df.write.format(format).mode("overwrite").save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def discard_own(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder. Only for folders that the caller itself has just written."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file (not a folder), asked of its Hadoop file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile())


def _table_schema(spark: SparkSession, path: str, format: str):
    if not path_exists(spark, path):
        return None
    return spark.read.format(format).load(path).schema


def _check_schema(batch, current, partition_by: str | None) -> None:
    """Refuse a batch whose columns differ from the table's; the partition column may stand anywhere."""
    incoming, current = ([(f.name, f.dataType.simpleString()) for f in s.fields if f.name != partition_by] for s in (batch, current))
    if incoming != current:
        raise ValueError(f"batch schema {incoming} does not match table schema {current}")


def append_partitions(spark: SparkSession, folders: Iterable[str], schema, path: str, partition_by: str) -> bool:
    """Append batches that are already written, one partition folder each, by moving their files into the table.

    Batches are appended in the order given, each after a check of its schema. No rows are read or written, so
    an append takes a few file operations instead of a job. Returns whether there were any batches.
    """
    hadoop, uri = spark._jvm.org.apache.hadoop.fs, spark._jvm.java.net.URI
    fs = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    existing = None
    for folder in folders:
        if existing is None:
            existing = _table_schema(spark, path, "parquet") or schema
            fs.mkdirs(hadoop.Path(path))
        _check_schema(schema, existing, partition_by)
        source = hadoop.Path(uri(folder))
        target = hadoop.Path(hadoop.Path(path), source.getName())
        # A partition that exists keeps its files and gets the new ones beside them; their names are unique.
        moves = [(f.getPath(), hadoop.Path(target, f.getPath().getName())) for f in fs.listStatus(source)] if fs.exists(target) else [(source, target)]
        for old, new in moves:
            if not fs.rename(old, new):
                raise OSError(f"could not append {old.toString()} to {path}")
    return existing is not None


def append_table(df: DataFrame, path: str, format: str = "parquet", partition_by: str | None = None,
                 table_schema=None):
    """Append a batch, creating the table on the first call; rows already present stay (no merge).

    The batch's schema must equal the table's (names, types and order); a mismatch raises before
    anything is written. With ``partition_by`` (a load id) each batch lands in its own partition.
    ``table_schema`` spares reading the table's footers when the caller already knows its schema.
    Returns the table's schema after the append.
    """
    existing = table_schema if table_schema is not None else _table_schema(df.sparkSession, path, format)
    if existing is not None:
        _check_schema(df.schema, existing, partition_by)
    writer = df.write.format(format).mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return existing if existing is not None else df.schema


def split_by_bucket(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one sub-table per distinct value of ``column`` (``<path>/<column>=<value>/``).

    Returns the split table as read back; a filter on ``column`` reads only its sub-table
    (partition pruning).
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
