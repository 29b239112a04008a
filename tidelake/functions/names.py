"""Column-name normalisation for ingested files and database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalized_name(name: str) -> str:
    """Lower-case a column name and turn each space into an underscore; nothing else changes."""
    return name.lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name`, keeping order, types and values.

    Raises ``ValueError`` before any data is touched when two names collide after
    normalisation (``Home Team`` and ``home_team``), since Spark would accept the rename and only
    fail later, at the write.
    """
    new_names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    if new_names == df.columns:
        return df
    return df.toDF(*new_names)
