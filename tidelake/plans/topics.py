"""Broker-level checks over a topic's envelopes: offsets per partition and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.running import running_aggregate

from tidelake.plans.contacts import topic_source
from tidelake.session import use_utc
from tidelake.sources.topics import read_topic


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: message count, offset range and broker-time range, to check what a consumer
    should have read."""
    use_utc(spark)
    msgs = read_topic(spark, topic_source(tables_dir))
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    )


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, chunks: int | None = None) -> DataFrame:
    """Add ``max_earlier``: the greatest ``value`` among rows of the same keys with a lower ``order``.

    A topic partition can hold a large share of all messages, so this is the chunked running
    aggregate of :mod:`tidelake.operators.running`, not one window per key.
    """
    return running_aggregate(df, keys, order, value, "max", include_current=False, output="max_earlier", chunks=chunks)


def late_messages(spark: SparkSession, tables_dir: str, tolerance_seconds: int = 600) -> DataFrame:
    """Messages whose broker time is more than ``tolerance_seconds`` behind earlier messages of their partition."""
    use_utc(spark)
    msgs = read_topic(spark, topic_source(tables_dir)).select("topic", "partition", "offset", "timestamp")
    marked = running_max_before(msgs, ["topic", "partition"], "offset", "timestamp")
    lateness = (F.unix_micros("max_earlier") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return marked.select("topic", "partition", "offset", "timestamp", "max_earlier", lateness.alias("lateness_seconds")) \
        .filter(F.col("lateness_seconds") > tolerance_seconds)


# Reference SQL (DuckDB) over the topic envelope table.
PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY ALL
"""

LATE_MESSAGES_SQL = """
WITH w AS (SELECT topic, "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
           FROM topic_messages)
SELECT topic, "partition", "offset", "timestamp", max_earlier,
       (epoch_us(max_earlier) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM w WHERE epoch_us(max_earlier) - epoch_us("timestamp") > 600000000
"""


def late_contacts_by_partition(spark: SparkSession, tables_dir: str, tolerance_seconds: int = 600) -> DataFrame:
    """Per contact-topic partition and UTC day of broker time: messages, late messages and worst lateness.

    A message is late when its broker time is more than ``tolerance_seconds`` behind an earlier
    message of its partition; the share of late messages tells how much lateness a stream must allow.
    """
    use_utc(spark)
    msgs = read_topic(spark, topic_source(tables_dir), ["contacts.v1"]).select("topic", "partition", "offset", "timestamp")
    marked = running_max_before(msgs, ["topic", "partition"], "offset", "timestamp")
    lateness = (F.unix_micros("max_earlier") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    is_late = F.coalesce(lateness > tolerance_seconds, F.lit(False))
    return marked.groupBy("partition", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_late, 1)).alias("late_messages"),
        F.max(F.when(is_late, lateness)).alias("max_lateness_seconds"),
    )


LATE_CONTACTS_BY_PARTITION_SQL = """
WITH w AS (SELECT "partition", "timestamp",
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
           FROM topic_messages WHERE topic = 'contacts.v1'),
l AS (SELECT *, (epoch_us(max_earlier) - epoch_us("timestamp")) / 1e6 AS lateness FROM w)
SELECT "partition", CAST("timestamp" AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE lateness > 600) AS late_messages,
       max(lateness) FILTER (WHERE lateness > 600) AS max_lateness_seconds
FROM l GROUP BY ALL
"""
