"""Ordering steps: newest matching row, top-k per group, fixed-width reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.text import fixed_width_line


def latest_matching(df: DataFrame, where: Column, order: list[Column], by: list[str]) -> DataFrame:
    """The first row per ``by`` group in ``order`` among rows passing ``where``.

    Uses ``row_number() == 1`` over a window partitioned by the group, which Spark plans as a
    per-partition group limit before the shuffle, so hot groups do not ship all their rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.filter(where).withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def top_k(df: DataFrame, k: int, order: list[Column], by: list[str], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered 1..k in column ``rank``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def sorted_report(df: DataFrame, fields: list[tuple[Column, int]], order_by: list[Column], line: str = "line") -> DataFrame:
    """Add a fixed-width ``line`` (each field padded to its width, never cut) and sort by ``order_by``."""
    return df.withColumn(line, fixed_width_line(fields)).orderBy(*order_by)
