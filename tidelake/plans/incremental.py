"""Keep a curated copy of a source table current by loading only what changed since the last run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import use_utc
from tidelake.sinks.files import path_exists
from tidelake.sinks.keyed import KeyedTable


class IncrementalLoad:
    """A curated table under ``work``, merged by ``keys``, and the time each run has read up to.

    The source needs a column that tells when a row last changed. Rows where it is null may have changed at
    any time, so every run reads them. Rows deleted from the source stay in the copy.
    """

    def __init__(self, work: str, schema: str, keys: list[str], changed_at: str, buckets: int = 16):
        self.changed_at = changed_at
        self.marks = f"{work.rstrip('/')}/marks"
        self.table = KeyedTable(f"{work.rstrip('/')}/curated", f"{schema}, run int", keys, buckets=buckets)

    def mark(self, spark: SparkSession, run: int) -> dt.datetime | None:
        """The time up to which the runs before ``run`` have read the source; null before the first."""
        if not path_exists(spark, self.marks):
            return None
        marks = spark.read.schema("mark timestamp, run int").parquet(self.marks)
        return marks.where(F.col("run") < run).agg(F.max("mark")).first()[0]

    def changes(self, source: DataFrame, mark: dt.datetime | None) -> DataFrame:
        """The rows that a run has to read; the filter reaches the source's scan or database."""
        if mark is None:
            return source
        return source.where(F.col(self.changed_at).isNull() | (F.col(self.changed_at) >= F.lit(mark)))

    def load(self, source: DataFrame, run: int, started: dt.datetime) -> DataFrame:
        """Load run number ``run``, which began at ``started``, and return the curated table.

        Rows carry the run that read them. The mark is stored last: a run that fails is repeated from
        the same mark, and repeating a finished run changes nothing.
        """
        spark = source.sparkSession
        use_utc(spark)
        self.table.merge(self.changes(source, self.mark(spark, run)).withColumn("run", F.lit(run)), f"run-{run}")
        spark.range(1).select(F.lit(started).cast("timestamp").alias("mark")).write.mode("overwrite").parquet(f"{self.marks}/run={run}")
        return self.table.read(spark)
