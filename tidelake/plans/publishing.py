"""Publishing jobs: search-index bulk files, contact messages to a topic, and the publish-then-ingest loop."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.payloads import CONTACT_FIELDS, encode_avro_record
from tidelake.session import new_work_dir, use_utc
from tidelake.sinks.files import overwrite_table
from tidelake.sinks.search import read_bulk_files, to_index_actions, write_bulk_index
from tidelake.sinks.topics import publish_topic
from tidelake.sources.files import table
from tidelake.sources.topics import TopicSource
from tidelake.streaming.topics import CONTACT_ROWS, read_sink, run_available, topic_to_table

log = logging.getLogger(__name__)

USERS_INDEX = "users"
USER_FIELDS = ("name", "street", "city", "zip")
CONTACT_TOPIC = "contacts.v1"


def table_to_index(spark: SparkSession, tables_dir: str, batch_size: int = 1000,
                   out: str | None = None) -> DataFrame:
    """User rows as bulk-load requests for index ``users``; returns the documents parsed back."""
    users = table(spark, tables_dir, "user_docs").select(*USER_FIELDS)
    path = f"{new_work_dir(spark, 'table_to_index', out)}/bulk"
    written = write_bulk_index(to_index_actions(users, USERS_INDEX), path, batch_size)
    log.info("%d documents for index %s written to %s", written, USERS_INDEX, path)
    schema = ", ".join(f"{c} string" for c in USER_FIELDS)
    return read_bulk_files(spark, path, schema)


def split_publishable(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(publishable, quarantined): rows with all five fields set, and rows with a null field."""
    complete = F.lit(True)
    for c in CONTACT_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return contacts.filter(complete), contacts.filter(~complete)


def contact_messages(contacts: DataFrame) -> DataFrame:
    """Keyless messages whose value is the bare Avro record of the five contact strings."""
    return contacts.select(F.lit(None).cast("binary").alias("key"),
                           encode_avro_record(list(CONTACT_FIELDS)).alias("value"))


def publish_contacts(contacts: DataFrame, target: TopicSource, topic: str, quarantine: str) -> None:
    """Quarantine rows with a null field, publish the others as Avro messages."""
    good, bad = split_publishable(contacts.select(*CONTACT_FIELDS))
    overwrite_table(bad, quarantine)
    publish_topic(contact_messages(good), target, topic)


def table_to_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish contact rows as keyless Avro messages; returns the published messages' key and value."""
    use_utc(spark)
    work = new_work_dir(spark, "table_to_topic", out)
    target = TopicSource.parquet(f"{work}/topic")
    publish_contacts(table(spark, tables_dir, "contacts"), target, CONTACT_TOPIC, f"{work}/quarantine")
    return spark.read.parquet(target.path).filter(F.col("topic") == CONTACT_TOPIC).select("key", "value")


def publish_and_ingest_contacts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish contacts as Avro messages, stream them back into a table; returns the landed rows."""
    use_utc(spark)
    work = new_work_dir(spark, "publish_and_ingest", out)
    target = TopicSource.parquet(f"{work}/topic")
    publish_contacts(table(spark, tables_dir, "contacts"), target, CONTACT_TOPIC, f"{work}/quarantine")
    query = topic_to_table(spark, target, CONTACT_TOPIC, f"{work}/landed", f"{work}/checkpoint", codec="avro",
                           trigger={"availableNow": True})
    run_available(query)
    return read_sink(spark, f"{work}/landed", CONTACT_ROWS).select(*CONTACT_FIELDS)


# Reference SQL (DuckDB).
TABLE_TO_INDEX_SQL = "SELECT 'users' AS _index, name, street, city, zip FROM user_docs"

PUBLISH_AND_INGEST_CONTACTS_SQL = r"""
SELECT username, first_name, last_name, email,
  CASE WHEN regexp_full_match(date_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN try_cast(date_created AS TIMESTAMP) END AS date_created
FROM contacts
WHERE username IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND date_created IS NOT NULL
"""
