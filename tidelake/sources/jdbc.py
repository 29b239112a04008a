"""Database tables over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Split:
    """Parallel read of a JDBC table: ``num_partitions`` range scans over a numeric column.

    The range between the column's least and greatest value, asked of the database first, is cut evenly.
    """

    column: str
    num_partitions: int


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              split: Split | None = None) -> DataFrame:
    """Full scan of one database table; without ``split`` a single task reads it."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split is None:
        return reader.load()
    bounds = f"(SELECT min({split.column}) AS low, max({split.column}) AS high FROM {table}) bounds"
    low, high = reader.option("dbtable", bounds).load().first()
    reader = reader.option("dbtable", table)
    if low is None:
        return reader.load()
    return (
        reader.option("partitionColumn", split.column)
        .option("lowerBound", str(low))
        .option("upperBound", str(high))
        .option("numPartitions", str(split.num_partitions))
        .load()
    )


@dataclass(frozen=True)
class TableRef:
    """Where a flow reads or writes a table: a JDBC table, or a lake table by path and format.

    Flows take ``TableRef`` so that the same job runs against a database in production and a
    Parquet stand-in where no database is available.
    """

    format: str
    location: str
    options: dict = field(default_factory=dict)

    @staticmethod
    def jdbc(url: str, table: str, **options) -> "TableRef":
        return TableRef("jdbc", f"{url}#{table}", {"url": url, "dbtable": table, **options})

    @staticmethod
    def lake(path: str, format: str = "parquet") -> "TableRef":
        return TableRef(format, path)

    def read(self, spark: SparkSession, split: Split | None = None) -> DataFrame:
        if self.format == "jdbc":
            props = {k: v for k, v in self.options.items() if k not in ("url", "dbtable")}
            return read_jdbc(spark, self.options["url"], self.options["dbtable"], props, split)
        return spark.read.format(self.format).load(self.location)
