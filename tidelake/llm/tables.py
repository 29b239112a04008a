"""Intermediate tables and connected groups shared by the corpus operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.session import new_work_dir
from tidelake.sinks.files import discard_own

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``stored`` wrote and ``discard`` has not deleted yet.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and read only the columns they need. The
    shuffle files behind the table have served their purpose and are deleted with the end of the write.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once no step to come reads them."""
    for table in tables:
        discard_own(table.sparkSession, _FOLDERS.pop(table))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member that each linked id can reach: columns ``id``, ``group``.

    ``links`` has integer columns ``a`` and ``b``; ids without a link have no row. Each turn hangs every
    id's neighbours on the smallest id among them, first towards larger, then towards smaller
    neighbours, which leaves stars after a number of turns that grows with the logarithm of the
    largest group. Only links are shuffled and each turn is stored, so no group is gathered anywhere.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(root, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
        )
        turned = stored(small, "links")
        # Stars: nobody hangs on two ids, and no one that others hang on hangs on another.
        unsettled = turned.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").unionByName(
            turned.select("a").join(turned.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        )
        discard(edges)
        edges = turned
        if unsettled.isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct()
    )
