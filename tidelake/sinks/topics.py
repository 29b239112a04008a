"""Publishing messages to a topic.

``publish_topic`` sends keyless (or keyed) binary messages. On Kafka, a failed send fails the Spark
job (no error is swallowed). On a Parquet topic folder, messages are appended as broker envelopes:
partition is the Spark partition that wrote the message, offsets rise above all earlier ones, and the broker
time is the write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.sinks.files import path_exists
from tidelake.sources.topics import ENVELOPE, TopicSource


def publish_topic(messages: DataFrame, target: TopicSource, topic: str) -> None:
    """Send ``messages`` (columns ``key``, ``value``; key may be null) to ``topic``."""
    if target.format == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("topic", topic)
        for key, value in target.options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    spark, last = messages.sparkSession, None
    if path_exists(spark, target.path):
        last = spark.read.schema(ENVELOPE).parquet(target.path).agg(F.max("offset")).first()[0]
    next_offset = 0 if last is None else last + 1
    envelopes = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + F.lit(next_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    envelopes.write.mode("append").parquet(target.path)
