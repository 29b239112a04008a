"""A Parquet table with one row per key, into which batches of changed rows are merged.

The table is split into buckets by a hash of its key. A merge reads and rewrites only the buckets that its
rows fall into; Spark replaces exactly those folders (dynamic partition overwrite). Each merge first writes
the new buckets beside the table. If it stops while they replace the old ones, merging the same step again
takes them from there, so no row depends on a half-replaced bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.sinks.files import discard_own, path_exists

BUCKET = "key_bucket"


class KeyedTable:
    """One table: where it lies, its columns (DDL), its key, and what makes one row newer than another.

    ``newer`` orders rows of one key. Of equal ones, the row merged last counts; without ``newer`` it
    always does. Choose ``buckets`` such that one bucket is a file or a few.
    """

    def __init__(self, path: str, schema: str, keys: list[str], newer: Column | None = None, buckets: int = 16):
        self.path = path.rstrip("/")
        self.schema = f"{schema}, {BUCKET} int"
        self.keys = keys
        self.newer = F.lit(0) if newer is None else newer
        self.buckets = buckets

    def _stored(self, spark: SparkSession, path: str) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows; a table that nothing was merged into is empty."""
        return self._stored(spark, self.path).drop(BUCKET)

    def newest(self, rows: DataFrame, order: Column) -> DataFrame:
        """The row of greatest ``order`` per key, collapsed map-side before the shuffle."""
        columns = [c for c in rows.columns if c not in self.keys]
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), order).alias("__row"))
        return best.select(*self.keys, "__row.*").select(*rows.columns)

    def merge(self, rows: DataFrame, step: int | str) -> None:
        """Merge rows into the table. ``step`` names the merge; one that is complete is not repeated."""
        spark = rows.sparkSession
        merged = f"{self.path}-merges/{step}"
        if path_exists(spark, f"{merged}/done"):
            return
        prepared = path_exists(spark, f"{merged}/new/_SUCCESS")
        if not prepared:
            self._prepare(rows, merged)
        self._replace(spark, merged)
        spark.range(1).write.mode("overwrite").parquet(f"{merged}/done")
        if not prepared:
            discard_own(spark, f"{merged}/changes")
            discard_own(spark, f"{merged}/new")

    def _prepare(self, rows: DataFrame, merged: str) -> None:
        """Write the new content of every bucket that the rows fall into."""
        spark = rows.sparkSession
        placed = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        self.newest(placed, self.newer).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{merged}/changes")
        changes = self._stored(spark, f"{merged}/changes")
        touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]  # at most self.buckets
        current = self._stored(spark, self.path).where(F.col(BUCKET).isin(touched))
        both = current.withColumn("__new", F.lit(0)).unionByName(changes.withColumn("__new", F.lit(1)))
        result = self.newest(both, F.struct(self.newer, "__new")).drop("__new")
        result.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{merged}/new")

    def _replace(self, spark: SparkSession, merged: str) -> None:
        """Put the prepared buckets in the place of the old ones."""
        buckets = self._stored(spark, f"{merged}/new")
        buckets.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
