"""Topic ingestion streams.

Progress lives in each query's checkpoint folder: a restart resumes after the last committed
micro-batch. The Parquet file sink commits each batch's files in its own metadata log, so readers
of the target never see a partial or repeated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.payloads import CONTACT_FIELDS, decode_avro_contacts, parse_contact_json
from tidelake.sinks.files import path_exists
from tidelake.sources.topics import TopicSource, read_topic_stream


def append_stream(df: DataFrame, path: str, checkpoint: str, format: str = "parquet", trigger: dict | None = None,
                  partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed append of a streaming DataFrame to a table.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to process what is there and stop); the default is continuous
    micro-batches.
    """
    writer = df.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Schemas of the rows the topic streams write.
CONTACT_ROWS = ("username string, first_name string, last_name string, email string, date_created timestamp, "
                "timestamp timestamp")
RAW_MESSAGES = "partition int, offset bigint, timestamp timestamp, value binary"


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a file-sink stream has committed; an empty table when no batch has run yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def decode_contacts(messages: DataFrame, codec: str, keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Contact fields from envelopes: ``codec`` is 'json' or 'avro' (bare record of five strings)."""
    if codec == "json":
        return parse_contact_json(messages, keep=keep)
    if codec == "avro":
        return decode_avro_contacts(messages, keep=keep)
    raise ValueError(f"unknown codec {codec!r}")


def topic_to_table(spark: SparkSession, source: TopicSource, topic: str, target: str, checkpoint: str,
                   codec: str = "json", starting: str = "earliest", trigger: dict | None = None) -> StreamingQuery:
    """Stream one topic's contact messages, decode them and append them to ``target``.

    Output columns: the five contact fields then the broker ``timestamp``; every message gives one
    row, unreadable payloads giving null fields.
    """
    messages = read_topic_stream(spark, source, [topic], starting=starting)
    rows = decode_contacts(messages, codec).select(*CONTACT_FIELDS, "timestamp")
    return append_stream(rows, target, checkpoint, trigger=trigger)


def consume_topic(spark: SparkSession, source: TopicSource, topic: str, group: str, sink: str, groups_root: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Read raw messages as a named consumer group and append their bytes to ``sink``.

    Each group keeps its progress in its own checkpoint under ``groups_root``, so groups resume
    independently. Values are not parsed: null stays null and empty stays empty.
    """
    messages = read_topic_stream(spark, source, [topic], group=group)
    rows = messages.select("partition", "offset", "timestamp", "value")
    return append_stream(rows, sink, f"{groups_root.rstrip('/')}/{group}", trigger=trigger)
