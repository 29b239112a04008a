"""Database writers over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, truncate: bool = False) -> None:
    """Overwrite a database table.

    Spark drops and recreates the table on overwrite, losing constraints and grants; ``truncate=True``
    keeps the table definition and only replaces its rows.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    if truncate:
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
