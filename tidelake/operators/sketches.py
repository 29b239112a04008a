"""Approximate aggregates with bounded memory per task.

* :func:`approx_distinct` - HyperLogLog sketches (Apache DataSketches, built into Spark). Partial
  sketches merge in the shuffle, so a group costs one small sketch per map task. The sketch keeps
  exact coupon lists for small groups, so counts below a few hundred are exact.
* :func:`heavy_hitters` - the mergeable Misra-Gries summary. Every task keeps at most ``k``
  counters, summaries of tasks are added in one small shuffle, and every estimate is at most
  ``n / (k + 1)`` below the true count, never above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.session import checkpoint_root

# log2 of the number of HLL buckets: relative standard error about 1.04 / 2**(16/2) = 0.4 %.
HLL_LG_K = 16


def approx_distinct(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (an aggregate expression).

    Sketches leave out empty strings, so every value is counted with a character before it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_k))


def _misra_gries(key: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            keys = batch[key].dropna()
            seen += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all counters and drop those left at zero.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({key: counters.index.astype(object), "count": counters.values.astype("int64"),
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({key: [None], "count": [0], "total": [seen]})], ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, key: str, support: float, error: float) -> DataFrame:
    """Keys whose share of non-null rows is at least ``support``, with estimated counts.

    One pass: each task summarises its rows with ``k = ceil(1 / error)`` Misra-Gries counters
    (memory bounded by ``k`` however skewed or large the data), then summaries are summed per key.
    Every estimate is within ``error * n`` below the true count, so reporting keys whose estimate is
    at least ``(support - error) * n`` returns every key at ``support`` and none below
    ``support - error``. Output: ``key, approx_count, n``.
    """
    k = int(-(-1 // error))
    schema = f"{key} string, count long, total long"
    summaries = df.select(key).mapInPandas(_misra_gries(key, k), schema)
    merged = summaries.groupBy(key).agg(F.sum("count").alias("approx_count"), F.sum("total").alias("n"))
    # The merged summary holds at most k rows per task; checkpointing it lets the total and the
    # report read it without a second pass over the data.
    checkpoint_root(df.sparkSession)
    merged = merged.checkpoint(eager=True)
    n = merged.select(F.sum("n")).scalar()
    return (
        merged.filter((F.col("approx_count") > 0) & (F.col("approx_count") >= (F.lit(support) - F.lit(error)) * n))
        .select(key, "approx_count", n.alias("n"))
    )
