"""Object stores as DataFrames of ``bucket, object_key, size, modified_at, content``.

A store can be scanned from a folder whose first level is the bucket (``scan_store``), or be any
table of that shape. Every object job takes such a DataFrame, so the same code serves an S3-style
store mounted through Hadoop and an inventory table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.payloads import json_document

STORE_COLUMNS = ("bucket", "object_key", "size", "modified_at", "content")


def scan_store(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root/<bucket>/<key>`` via Spark's ``binaryFile`` source.

    Hadoop's listing skips names that start with '_' or '.', so hidden objects are not returned by
    this scan; use an inventory table when they matter.
    """
    jvm_root = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    qualified = jvm_root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jvm_root).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # The path text after '<qualified root>/' is '<bucket>/<key>'.
    rest = F.substring(F.col("path"), len(qualified) + 2, 1 << 30)
    return files.select(
        F.split(rest, "/", 2)[0].alias("bucket"),
        F.split(rest, "/", 2)[1].alias("object_key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )


def list_objects(store: DataFrame, bucket: str, recursive: bool = True) -> DataFrame:
    """Objects of one bucket, hidden and empty ones included; none (and no error) for a missing bucket.

    ``recursive=False`` keeps only the bucket's top level (keys without a '/').
    """
    objs = store.filter(F.col("bucket") == bucket)
    if not recursive:
        objs = objs.filter(~F.col("object_key").contains("/"))
    return objs.select("bucket", "object_key", "size", "modified_at")


def last_segment(key: str | F.Column) -> F.Column:
    """The object's own name: the key text after its last '/'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, "/", -1)


def is_hidden(key: str | F.Column) -> F.Column:
    """Temporary and checksum objects: the last key segment starts with '_' or '.'."""
    name = last_segment(key)
    return name.startswith("_") | name.startswith(".")


def read_json_objects(store: DataFrame, bucket: str, suffix: str = ".json", schema=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each object whose key ends in ``suffix`` as one JSON document (VARIANT).

    An array stays one document and a scalar is a document too. Empty or malformed content (or
    invalid UTF-8) gives a null ``doc`` and ``valid`` false; the JSON literal null is valid. With a
    declared ``schema`` (StructType or DDL) the document is also read into a ``parsed`` struct. ``keep`` names
    further columns of the store to carry along.
    """
    text = F.col("content").cast("string")
    doc = json_document("content")
    out = (
        store.filter((F.col("bucket") == bucket) & F.col("object_key").endswith(suffix))
        .select("bucket", "object_key", *keep, doc.alias("doc"), text.alias("__text"))
        .withColumn("valid", F.col("doc").isNotNull())
    )
    if schema is not None:
        out = out.withColumn("parsed", F.when(F.col("valid"), F.from_json("__text", schema)))
    return out.drop("__text")
