"""Row-wise steps: bucketing, keyword search, struct flattening and nested projections.

None of these shuffles; each compiles to a projection or filter inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.hashing import bucket_of


def hash_bucket(df: DataFrame, keys: list[str], n: int = 2, output: str = "id", fast: bool = False) -> DataFrame:
    """Add ``output``: the row's bucket in [0, n) for the key columns (null keys read as '')."""
    return df.withColumn(output, bucket_of(n, *keys, fast=fast))


def filter_keywords(df: DataFrame, column: str, keywords: list[str], regex: bool = False) -> DataFrame:
    """Keep rows whose lower-cased text contains any keyword; a null text is dropped.

    Keywords are literal substrings (lower-cased too) unless ``regex`` is set. A row matching
    several keywords is kept once.
    """
    text = F.lower(F.col(column))
    if regex:
        cond = text.rlike("|".join(f"(?:{k})" for k in keywords))
    else:
        cond = None
        for k in keywords:
            c = text.contains(k.lower())
            cond = c if cond is None else (cond | c)
    return df.filter(F.coalesce(cond, F.lit(False)))


def flatten_struct(df: DataFrame, column: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Lift a struct column's fields to top-level columns, followed by ``keep``."""
    return df.select(f"{column}.*", *keep)


def project_nested(df: DataFrame, fields: dict[str, Column], required: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Project nested fields (struct paths, ``F.get`` on arrays, ``F.transform``) into columns.

    Rows where any column named in ``required`` is null are dropped.
    """
    out = df.select(*[c.alias(name) for name, c in fields.items()])
    for name in required:
        out = out.filter(F.col(name).isNotNull())
    return out


def filter_expired(df: DataFrame, state: str | Column, terminal: list[str], created: str | Column,
                   as_of, ttl_seconds: int) -> DataFrame:
    """Rows in a terminal state created strictly more than ``ttl_seconds`` before ``as_of``."""
    s = F.col(state) if isinstance(state, str) else state
    ts = F.col(created) if isinstance(created, str) else created
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(ttl_seconds))
    return df.filter(s.isin(*terminal) & (ts < cutoff))
