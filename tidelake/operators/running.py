"""Running aggregates (prefix maximum or sum) that do not put a whole key into one task.

A window ordered over all rows of a key runs in one task, however many rows the key holds. Here
each row gets a chunk: an equal-width range of the order column between its key's least and greatest
value (found in one aggregate), so every branch of the plan agrees on it and keys with far apart
orders spread equally well. Each (key, chunk) computes its own running aggregate in parallel, the totals of
earlier chunks of the same key are carried in from a per-chunk summary (at most ``chunks`` rows per
key; broadcast at run time when small), and the two are combined. The result equals the single ordered
window. Orders that rise steadily (offsets, ticks, load ids) spread evenly over the chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

_AGGREGATES = {
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def default_chunks(df: DataFrame) -> int:
    """As many chunks as the session shuffles into (sized by the deployer to the data), at least one per core."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _numeric(df: DataFrame, order: str) -> Column:
    kind = df.schema[order].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(order).cast("timestamp")).cast("double")
    if isinstance(kind, DateType):
        return F.unix_date(F.col(order)).cast("double")
    return F.col(order).cast("double")


def with_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Add a summary's columns to the rows of the same keys; null keys match each other."""
    renamed = summary.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
                             *[c for c in summary.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    return rows.join(renamed, same).drop(*[f"__key{i}" for i in range(len(keys))])


def running_aggregate(df: DataFrame, keys: list[str], order: str, value: str | Column, how: str = "sum",
                      include_current: bool = True, output: str = "running", chunks: int | None = None) -> DataFrame:
    """Add ``output``: ``how`` ('max' or 'sum') of ``value`` over the rows of the same keys up to
    this one in ``order`` (or strictly before it, without ``include_current``).

    ``chunks`` defaults to :func:`default_chunks`, so each chunk stays about a shuffle partition's size.
    """
    agg, combine = _AGGREGATES[how]
    chunks = chunks or default_chunks(df)
    v = F.col(value) if isinstance(value, str) else value
    position = _numeric(df, order)
    extent = F.struct(F.min(position).alias("lo"), F.max(position).alias("hi"))
    if keys:
        located = with_summary(df, df.groupBy(*keys).agg(extent.alias("__extent")), keys)
    else:
        located = df.withColumn("__extent", df.select(extent).scalar())
    width = (F.col("__extent.hi") - F.col("__extent.lo") + F.lit(1.0)) / F.lit(float(chunks))
    chunk = F.floor((position - F.col("__extent.lo")) / width).cast("int")
    chunked = located.withColumn("__v", v).withColumn("__chunk", chunk).drop("__extent")
    upto = 0 if include_current else -1
    inner = Window.partitionBy(*keys, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    with_inner = chunked.withColumn("__inner", agg("__v").over(inner))
    summary = chunked.groupBy(*keys, "__chunk").agg(agg("__v").alias("__chunk_total"))
    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "__chunk", agg("__chunk_total").over(earlier).alias("__carried"))
    # The summary has one row per (key, chunk); adaptive execution broadcasts it when its measured
    # size is under the broadcast threshold and joins by shuffle otherwise.
    joined = with_summary(with_inner, carried, [*keys, "__chunk"])
    return joined.withColumn(output, combine(F.col("__inner"), F.col("__carried"))).drop(
        "__v", "__chunk", "__inner", "__carried")
