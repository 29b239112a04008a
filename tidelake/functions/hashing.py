"""Row hashing for bucketing.

The bucket hash is the first 15 hex digits of the MD5 digest of the key's UTF-8 bytes, read as a
non-negative 60-bit integer. It is stable across engines and partitionings (DuckDB and Spark give
the same value), so bucket numbers do not depend on how the data was split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between key columns when several are hashed together.
KEY_SEPARATOR = "\x1f"


def key_text(*cols: str | Column) -> Column:
    """The text that is hashed: key columns with null read as '', joined by the unit separator."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws(KEY_SEPARATOR, *parts)


def md5_hash64(*cols: str | Column) -> Column:
    """First 15 hex digits of md5(key text) as a BIGINT (always non-negative)."""
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")


def bucket_of(n: int, *cols: str | Column, fast: bool = False) -> Column:
    """Bucket number in [0, n) for the key columns.

    ``fast=True`` uses Spark's ``xxhash64`` instead of MD5: cheaper, still partition-independent,
    but not reproducible outside Spark.
    """
    if n < 1:
        raise ValueError("bucket count must be positive")
    h = F.xxhash64(key_text(*cols)) if fast else md5_hash64(*cols)
    return F.pmod(h, F.lit(n).cast("bigint"))
