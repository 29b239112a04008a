"""Readiness checks over listed objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_in_state_expr(state: Column, expected: str) -> Column:
    """Aggregate: the non-null states are all exactly ``expected`` and there is at least one."""
    return F.coalesce(F.bool_and(state == F.lit(expected)), F.lit(False))


def all_in_state(df: DataFrame, state: str | Column, expected: str, by: list[str], where: Column | None = None,
                 output: str = "all_in_state") -> DataFrame:
    """Per group: true when the non-null states are all exactly ``expected`` and there is one.

    Null states are skipped; a group holding only null states is false. Runs as one partial
    aggregation per group (``bool_and`` merges map-side).
    """
    s = F.col(state) if isinstance(state, str) else state
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*by).agg(all_in_state_expr(s, expected).alias(output))
