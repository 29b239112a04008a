"""Landing objects in the lake byte for byte.

Each object is written as a file under ``<target>/files/<bucket>/<key>`` by the executor that holds
it (files are independent, so this parallelises with the data), and each landing writes a raw table of
``bucket, object_key, length, sha256, content`` under ``<target>/raw``. Files go through
pyarrow's file-system layer, so the target may be a local, HDFS or S3 URI.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.sinks.files import create_parquet


def landed_rows(store: DataFrame) -> DataFrame:
    """Names, byte lengths, SHA-256 checksums (lower-case hex) and unchanged contents."""
    return store.select(
        "bucket", "object_key",
        F.octet_length("content").cast("bigint").alias("length"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        "content",
    )


def _write_partition(root: str):
    def write(rows):
        from pyarrow import fs

        uri = "file://" + root[len("file:"):] if root.startswith("file:") and not root.startswith("file://") else root
        filesystem, base = fs.FileSystem.from_uri(uri)
        for row in rows:
            name = f"{row['bucket']}/{row['object_key']}"
            if ".." in name.split("/") or name.startswith("/"):
                raise ValueError(f"object name {name!r} would leave the landing folder")
            target = f"{base}/files/{name}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as out:
                out.write(bytes(row["content"]))
    return write


def land_files(store: DataFrame, target: str) -> DataFrame:
    """Copy every object into ``target`` under its bucket and key and write the raw table.

    Returns the raw table as read back. Landing again replaces equal names, writes a raw table of its own
    and gives the same rows.
    """
    rows = landed_rows(store)
    rows.select("bucket", "object_key", "content").foreachPartition(_write_partition(target))
    raw = f"{target}/raw/landing-{uuid.uuid4().hex}"
    create_parquet(rows, raw)
    return store.sparkSession.read.parquet(raw)
