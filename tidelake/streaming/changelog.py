"""Streams maintained as change logs (running aggregates, deduplicated tables) or merged into keyed tables.

Parquet tables cannot update rows in place, so change-log streams write each micro-batch's result to
its own ``batch_id=<n>`` partition of a log (an idempotent overwrite: a batch replayed after a
failure replaces its own output, never doubling it) and readers resolve the log into the current
table (merge on read). Each batch is pre-reduced before it is written, so a hot key adds at most
one row per batch to the log. ``compact_log`` folds a log into one resolved snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.sinks.files import path_exists
from tidelake.sinks.keyed import KeyedTable


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Replace the log partition of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{log.rstrip('/')}/batch_id={batch_id}")


def start_changelog(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], log: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run ``reduce`` on every micro-batch and write its result to the batch's log partition."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), log, batch_id)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_merging(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], table: KeyedTable, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Merge the rows that ``prepare`` makes of each micro-batch into a keyed table."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch), f"batch-{batch_id}")
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_log(spark: SparkSession, log: str, schema: str | None = None) -> DataFrame:
    """All rows of a change log (with their ``batch_id``).

    With a ``schema`` (DDL of the logged columns), a log that no batch has written yet reads as an
    empty table instead of failing.
    """
    if schema and not path_exists(spark, log):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id int")
    return reader.parquet(log)


# --- running aggregates ---------------------------------------------------------------------

def window_counts(batch: DataFrame, keys: list[Column], measures: dict[str, Column]) -> DataFrame:
    """Partial sums of one batch: ``keys`` and summed ``measures``."""
    return batch.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(name) for name, c in measures.items()])


def resolve_sums(log: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Totals over all batches of a log of partial sums."""
    return log.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


# --- first and latest row per key -------------------------------------------------------------

def pick(batch: DataFrame, keys: list[str], order: Column, latest: bool) -> DataFrame:
    """Per key, the row with the least (or greatest, when ``latest``) ``order``; other keys untouched."""
    cols = [c for c in batch.columns if c not in keys]
    chooser = F.max_by if latest else F.min_by
    picked = batch.groupBy(*keys).agg(chooser(F.struct(*cols), order).alias("__row"))
    return picked.select(*keys, *[F.col("__row." + c).alias(c) for c in cols]).select(*batch.columns)


def first_per_key(batch: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Rows whose keys are all non-null keep only the first per key by ``order``; others all stay.

    ``order`` must tell any two messages apart: rows with a null key are grouped by it, in the same pass.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    alone = batch.withColumn("__alone", F.when(any_null, order))
    return pick(alone, [*keys, "__alone"], order, latest=False).drop("__alone")


def latest_per_key(batch: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` per key."""
    return pick(batch, keys, order, latest=True)


def compact_log(spark: SparkSession, log: str, resolve: Callable[[DataFrame], DataFrame], target: str) -> DataFrame:
    """Write the resolved current table of a log to ``target`` (a snapshot readers can scan directly)."""
    resolve(read_log(spark, log)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
