"""Streaming jobs over the topic backlog, each run to completion with an ``availableNow`` trigger.

Each job keeps its progress in a checkpoint folder, so running it again on the same folders after
new messages arrive processes only those messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.payloads import CONTACT_FIELDS
from tidelake.plans.contacts import CONTACT_TOPIC, CONTACTS_PARSED_SQL, parsed_contacts, topic_source
from tidelake.plans.metrics import HOLD_SECONDS, LOOKBACK_SECONDS, MEMORY, STEP_SECONDS, TOTAL_THRESHOLD
from tidelake.session import new_work_dir, use_utc
from tidelake.sinks.keyed import KeyedTable
from tidelake.sources.files import read_table_stream, table
from tidelake.sources.topics import read_topic_stream
from tidelake.streaming.alerts import AlertRule, current_alerts, start_alert_stream
from tidelake.streaming.changelog import (
    first_per_key, read_log, resolve_sums, start_changelog, start_merging, window_counts,
)
from tidelake.streaming.topics import CONTACT_ROWS, RAW_MESSAGES, consume_topic, read_sink, run_available
from tidelake.streaming.topics import topic_to_table as stream_topic_to_table

ONCE = {"availableNow": True}
CONSUMER_GROUP = "contacts-readers"


def _topic_to_table(spark: SparkSession, tables_dir: str, codec: str, out: str | None = None) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, f"topic_to_table_{codec}", out)
    query = stream_topic_to_table(spark, topic_source(tables_dir), CONTACT_TOPIC, f"{work}/table",
                                  f"{work}/checkpoint", codec=codec, trigger=ONCE)
    run_available(query)
    return read_sink(spark, f"{work}/table", CONTACT_ROWS)


def topic_to_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Contact messages streamed from the topic, JSON payload parsed, appended with a checkpoint.

    Running again with the same ``out`` folder resumes from its checkpoint and appends only new messages.
    """
    return _topic_to_table(spark, tables_dir, "json", out)


def topic_to_table_avro(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Contact messages streamed from the topic, bare Avro payload decoded, appended with a checkpoint."""
    return _topic_to_table(spark, tables_dir, "avro", out)


def consume_topic_group(spark: SparkSession, tables_dir: str, group: str = CONSUMER_GROUP,
                        out: str | None = None) -> DataFrame:
    """Raw contact messages consumed by a named group into a sink; returns the sink's rows."""
    use_utc(spark)
    work = new_work_dir(spark, "consume_topic_group", out)
    query = consume_topic(spark, topic_source(tables_dir), CONTACT_TOPIC, group, f"{work}/sink", f"{work}/groups",
                          trigger=ONCE)
    run_available(query)
    return read_sink(spark, f"{work}/sink", RAW_MESSAGES)


# --- running message rate ------------------------------------------------------------------------

RATE_KEYS = ["topic", "partition", "window_start"]
RATE_SCHEMA = "topic string, partition int, window_start timestamp, messages bigint, bytes bigint"


def rate_partials(batch: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic, partition and UTC minute of one micro-batch."""
    keyed = batch.select("topic", "partition", F.date_trunc("minute", "timestamp").alias("window_start"),
                         F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"))
    return window_counts(keyed, RATE_KEYS, {"messages": F.lit(1), "bytes": F.col("bytes")})


def topic_message_rate(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running per-minute message and byte counts per topic partition; late messages count in their window."""
    use_utc(spark)
    work = new_work_dir(spark, "topic_message_rate", out)
    stream = read_topic_stream(spark, topic_source(tables_dir))
    run_available(start_changelog(stream, rate_partials, f"{work}/log", f"{work}/checkpoint", trigger=ONCE))
    return resolve_sums(read_log(spark, f"{work}/log", RATE_SCHEMA), RATE_KEYS, ["messages", "bytes"])


# --- deduplicated contact stream -----------------------------------------------------------------

DEDUP_KEYS = ["username", "date_created"]
def arrival_order() -> F.Column:
    """Broker time, then partition, then offset: the order in which messages count as first."""
    return F.struct("timestamp", "partition", "offset")
DEDUP_COLUMNS = ["partition", "offset", *CONTACT_FIELDS, "timestamp"]
DEDUP_SCHEMA = ("partition int, offset bigint, username string, first_name string, last_name string, email string, "
                "date_created timestamp, timestamp timestamp")


def dedup_batch(batch: DataFrame) -> DataFrame:
    rows = parsed_contacts(batch).select(*DEDUP_COLUMNS)
    return first_per_key(rows, DEDUP_KEYS, arrival_order())


def contacts_dedup_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Contact messages streamed into a table, repeats of (username, date_created) dropped.

    Among messages sharing both (non-null) values the first by broker time, partition and offset is
    kept; the log is resolved on read with the same rule.
    """
    use_utc(spark)
    work = new_work_dir(spark, "contacts_dedup_stream", out)
    stream = read_topic_stream(spark, topic_source(tables_dir), [CONTACT_TOPIC])
    run_available(start_changelog(stream, dedup_batch, f"{work}/log", f"{work}/checkpoint", trigger=ONCE))
    log = read_log(spark, f"{work}/log", DEDUP_SCHEMA).select(*DEDUP_COLUMNS)
    return first_per_key(log, DEDUP_KEYS, arrival_order())


# --- newest record per contact -------------------------------------------------------------------

STATE_COLUMNS = ["username", "first_name", "last_name", "email", "date_created", "source_partition", "source_offset"]
STATE_SCHEMA = ("username string, first_name string, last_name string, email string, date_created timestamp, "
                    "timestamp timestamp, source_partition int, source_offset bigint")
def record_order() -> F.Column:
    """Creation time, then broker time, partition and offset: the order in which records are newer."""
    return F.struct("date_created", "timestamp", "source_partition", "source_offset")


def current_records(path: str, buckets: int = 16) -> KeyedTable:
    """The table that holds each username's newest record."""
    return KeyedTable(path, STATE_SCHEMA, ["username"], record_order(), buckets)


def newest_records(batch: DataFrame) -> DataFrame:
    """The readable contact records of a batch of messages, named by the message they came in."""
    rows = parsed_contacts(batch).filter(F.col("username").isNotNull() & F.col("date_created").isNotNull())
    return rows.select(*CONTACT_FIELDS, "timestamp", F.col("partition").alias("source_partition"),
                       F.col("offset").alias("source_offset"))


def contact_current_state(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The newest record per username, in a table that each batch of the contact stream is merged into.

    A record replaces the current one only when it is newer by creation time (then broker time,
    partition, offset), so a late message never overwrites a newer record. A repeated batch changes nothing.
    """
    use_utc(spark)
    work = new_work_dir(spark, "contact_current_state", out)
    current = current_records(f"{work}/contacts")
    stream = read_topic_stream(spark, topic_source(tables_dir), [CONTACT_TOPIC])
    run_available(start_merging(stream, newest_records, current, f"{work}/checkpoint", trigger=ONCE))
    return current.read(spark).select(*STATE_COLUMNS)


# --- continuously evaluated memory alert ---------------------------------------------------------

def memory_alert_stream(spark: SparkSession, tables_dir: str, lateness_seconds: int = 600,
                        out: str | None = None) -> DataFrame:
    """The high-memory rule evaluated over the metric samples as they stream in.

    Each tick is written once, when the newest sample is ``lateness_seconds`` ahead of it; the ticks after
    that are evaluated on reading. Samples in files that are there at the first start may be in any order.
    """
    use_utc(spark)
    work = new_work_dir(spark, "memory_alert_stream", out)
    rule = AlertRule(TOTAL_THRESHOLD, HOLD_SECONDS, STEP_SECONDS, LOOKBACK_SECONDS, lateness_seconds)
    stream = read_table_stream(spark, f"{tables_dir.rstrip('/')}/metric_samples.parquet").where(F.col("metric") == MEMORY)
    run_available(start_alert_stream(stream, rule, f"{work}/ticks", f"{work}/checkpoint", trigger=ONCE))
    return current_alerts(table(spark, tables_dir, "metric_samples").where(F.col("metric") == MEMORY), rule, f"{work}/ticks")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the final tables the streams produce, over the topic envelope table.
# ---------------------------------------------------------------------------------------------

TOPIC_TO_TABLE_SQL = f"""
WITH {CONTACTS_PARSED_SQL}
SELECT username, first_name, last_name, email, date_created, "timestamp" FROM contacts_parsed
"""

CONSUME_TOPIC_GROUP_SQL = """
SELECT "partition", "offset", "timestamp", value FROM topic_messages WHERE topic = 'contacts.v1'
"""

TOPIC_MESSAGE_RATE_SQL = """
SELECT topic, "partition", date_trunc('minute', "timestamp") AS window_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS bytes
FROM topic_messages GROUP BY ALL
"""

CONTACTS_DEDUP_STREAM_SQL = f"""
WITH {CONTACTS_PARSED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY username, date_created ORDER BY "timestamp", "partition", "offset") AS rn
      FROM contacts_parsed)
SELECT "partition", "offset", username, first_name, last_name, email, date_created, "timestamp" FROM r
WHERE username IS NULL OR date_created IS NULL OR rn = 1
"""

CONTACT_CURRENT_STATE_SQL = f"""
WITH {CONTACTS_PARSED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY username
                                   ORDER BY date_created DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM contacts_parsed WHERE username IS NOT NULL AND date_created IS NOT NULL)
SELECT username, first_name, last_name, email, date_created, "partition" AS source_partition, "offset" AS source_offset
FROM r WHERE rn = 1
"""
