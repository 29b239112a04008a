"""Regular upkeep of a Parquet table: merge small files, and list replaced ones once their retention time is over.

Files that have reached the target size are never rewritten. Which files make up the table is told by a
listing that each run stores: new files in the table's folder join it, merged ones are marked as retired. A run
that fails leaves the listing before it in force; files that it wrote are in no listing and are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.maintenance.compaction import file_listing
from tidelake.maintenance.files import is_live
from tidelake.maintenance.packing import compaction_plan
from tidelake.maintenance.vacuum import vacuum_candidates
from tidelake.sinks.files import location_column, path_exists

LISTING = (
    "path string, table_path string, length bigint, modified_at timestamp, added_version bigint, retired_at timestamp, root string"
)
RUN = "upkeep_run"


def _listed(files: DataFrame, table: str, root: str, version: int) -> DataFrame:
    return files.select(
        "path", F.lit(table).alias("table_path"), "length", "modified_at", F.lit(version).cast("bigint").alias("added_version"),
        F.lit(None).cast("timestamp").alias("retired_at"), F.lit(root).alias("root"),
    )


def read_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The rows of the listed files, with the columns of their partition folders.

    The paths pass through the Spark driver, which also holds them for any table that it reads.
    """
    parts = [
        spark.read.option("basePath", r["root"]).parquet(*r["paths"]).withColumn("file_path", F.col("_metadata.file_path")).drop(RUN)
        for r in files.groupBy("root").agg(F.collect_list("path").alias("paths")).orderBy("root").collect()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


class TableUpkeep:
    """Upkeep of the table in folder ``table``; listings and merged files lie under ``work``."""

    def __init__(self, table: str, work: str, target_bytes: int = 134_217_728, retention_hours: int = 168,
                 partition_by: tuple[str, ...] = ()):
        self.table, self.work = table.rstrip("/"), work.rstrip("/")
        self.target_bytes, self.retention_hours, self.partition_by = target_bytes, retention_hours, partition_by

    def files(self, spark: SparkSession) -> DataFrame:
        """The newest stored listing; empty before the first run."""
        listings = f"{self.work}/listings"
        if not path_exists(spark, listings):
            return spark.createDataFrame([], LISTING)
        stored = spark.read.schema(f"{LISTING}, version int").parquet(listings)
        return stored.where(F.col("version") == F.lit(self._version(spark))).drop("version")

    def _version(self, spark: SparkSession) -> int:
        listings = f"{self.work}/listings"
        if not path_exists(spark, listings):
            return 0
        return spark.read.schema(f"{LISTING}, version int").parquet(listings).agg(F.max("version")).first()[0] or 0

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows as of the last run."""
        return read_files(spark, self.files(spark).where(is_live())).drop("file_path")

    def run(self, spark: SparkSession, now) -> DataFrame:
        """Merge small files, those that came since the last run included; returns the new listing."""
        version = self._version(spark) + 1
        known = self.files(spark)
        found = _listed(file_listing(spark, self.table), self.table, self.table, version)
        files = known.unionByName(found.join(known.select("path"), "path", "left_anti"))
        plan = compaction_plan(files, self.target_bytes).where("group_files > 1").select("path", "folder", "merge_group")
        merged = self._merge(spark, files, plan, version)
        retired = F.when(F.col("merged"), F.lit(now).cast("timestamp")).otherwise(F.col("retired_at"))
        after = files.join(plan.select("path", F.lit(True).alias("merged")), "path", "left").withColumn("retired_at", retired).drop("merged")
        after = after.unionByName(merged) if merged is not None else after
        after.write.parquet(f"{self.work}/listings/version={version}")
        return self.files(spark)

    def expired(self, spark: SparkSession, now) -> DataFrame:
        """Files that runs replaced longer than the retention time ago, from whichever run.

        Nothing is deleted here: readers may still use an older listing. Whoever owns the folders passes the
        listing to :func:`tidelake.maintenance.vacuum.vacuum_files` when they are to go.
        """
        return vacuum_candidates(self.files(spark), now, self.retention_hours)

    def _merge(self, spark: SparkSession, files: DataFrame, plan: DataFrame, version: int) -> DataFrame | None:
        """Write each planned group as one file; returns the listing of the new files, if there are any."""
        groups = plan.select("folder", "merge_group").distinct()
        count = groups.count()
        if not count:
            return None
        numbered = groups.withColumn("number", F.row_number().over(Window.orderBy("folder", "merge_group")) - 1)
        numbers = plan.join(numbered, ["folder", "merge_group"]).select(location_column("path").alias("location"), "number")
        rows = read_files(spark, files.join(plan.select("path"), "path", "left_semi"))
        # File paths of rows are URL-encoded, those of listings are not.
        place = location_column(F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B"))))
        placed = rows.withColumn("location", place).join(numbers, "location", "left").withColumn(
            "number", F.coalesce("number", F.raise_error(F.concat(F.lit("no group for file "), F.col("location"))).cast("int"))
        )
        target = f"{self.work}/merged/{RUN}={uuid.uuid4().hex}"
        placed.repartitionById(count, F.col("number")).drop("location", "file_path", "number").write.partitionBy(*self.partition_by).parquet(target)
        return _listed(file_listing(spark, target), self.table, f"{self.work}/merged", version)
