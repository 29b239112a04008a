"""Topics: a Kafka topic, or a folder of Parquet files holding the broker envelope.

The envelope is ``key, value, topic, partition, offset, timestamp, timestampType``, the columns
Spark's Kafka source produces, so every job downstream is the same for both kinds of source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidelake.sinks.files import is_file

ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


@dataclass(frozen=True)
class TopicSource:
    """A broker (``format='kafka'`` plus connection options) or a Parquet folder of envelopes.

    A Parquet topic has no offsets of its own to resume from; a stream over it keeps its progress in
    the file source's checkpoint, and ``starting='latest'`` becomes a broker-time cutoff.
    """

    format: str
    path: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def parquet(path: str) -> "TopicSource":
        return TopicSource("parquet", path)

    @staticmethod
    def kafka(bootstrap_servers: str, **options) -> "TopicSource":
        return TopicSource("kafka", None, {"kafka.bootstrap.servers": bootstrap_servers, **options})

    def _folder_and_glob(self, spark: SparkSession) -> tuple[str, str | None]:
        path = self.path.rstrip("/")
        if is_file(spark, path):
            # One Parquet file: stream its folder filtered to that name (a file path cannot stream).
            return (path.rsplit("/", 1)[0], path.rsplit("/", 1)[1]) if "/" in path else (".", path)
        return path, None


def _select_topics(df: DataFrame, topics: list[str] | None) -> DataFrame:
    return df if not topics else df.filter(F.col("topic").isin(*topics))


def read_topic(spark: SparkSession, source: TopicSource, topics: list[str] | None = None) -> DataFrame:
    """The whole backlog of the topics, from the earliest offset, as a batch DataFrame."""
    if source.format == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        for key, value in source.options.items():
            reader = reader.option(key, value)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*ENVELOPE.fieldNames())
    return _select_topics(spark.read.schema(ENVELOPE).parquet(source.path), topics)


def read_topic_stream(spark: SparkSession, source: TopicSource, topics: list[str] | None = None,
                      starting: str = "earliest", starting_time=None, max_files_per_trigger: int | None = None,
                      group: str | None = None) -> DataFrame:
    """Subscribe to topics as a streaming DataFrame of envelopes.

    ``starting='latest'`` skips the backlog on a first start (Kafka), or keeps only messages whose
    broker time is at or after ``starting_time`` (Parquet, where it is required). A restart always resumes from the
    query's checkpoint. ``group`` names the Kafka consumer group the stream reads as.
    """
    if source.format == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        if group:
            reader = reader.option("kafka.group.id", group)
        for key, value in source.options.items():
            reader = reader.option(key, value)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*ENVELOPE.fieldNames())
    if starting == "latest" and starting_time is None:
        raise ValueError("a Parquet topic has no latest offset: give starting_time")
    folder, glob = source._folder_and_glob(spark)
    reader = spark.readStream.schema(ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = _select_topics(reader.parquet(folder), topics)
    if starting == "latest":
        df = df.filter(F.col("timestamp") >= F.lit(starting_time).cast("timestamp"))
    return df
