"""Jobs that bring contact records of several sources together, and recover those that were set aside."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.payloads import (
    CONTACT_FIELDS, decode_avro_contacts, evaluated_once, iso_offset_timestamp, json_document, parse_contact_json, plain_timestamp,
)
from tidelake.plans.contacts import CONTACT_TOPIC, CONTACTS_PARSED_SQL, corrupt_payload_quarantine, parsed_contacts, topic_source
from tidelake.plans.objects import LANDING_BUCKET, contact_document_rows
from tidelake.session import new_work_dir, use_utc
from tidelake.sinks.keyed import KeyedTable
from tidelake.sources.files import table
from tidelake.sources.objects import read_json_objects
from tidelake.sources.topics import read_topic

SOURCES = ("table", "topic", "object")
REPLAYED = (
    "partition int, offset bigint, element int, codec string, username string, first_name string, last_name string, email string, "
    "date_created timestamp, timestamp timestamp"
)


def contact_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``username, email, at, source`` of every contact record in the table, the topic and the object store."""
    kept = table(spark, tables_dir, "contacts").select(
        "username", "email", F.coalesce(plain_timestamp("date_created"), iso_offset_timestamp("date_created")).alias("at"), F.lit("table").alias("source")
    )
    sent = parsed_contacts(read_topic(spark, topic_source(tables_dir), [CONTACT_TOPIC]), keep=())
    sent = sent.select("username", "email", F.col("date_created").alias("at"), F.lit("topic").alias("source"))
    docs = read_json_objects(table(spark, tables_dir, "bucket_objects"), LANDING_BUCKET, keep=("modified_at",))
    docs = docs.where(F.col("object_key").startswith("contacts/") & F.schema_of_variant("doc").startswith("OBJECT"))
    landed = contact_document_rows(docs, keep=("modified_at",)).select("username", "email", F.col("modified_at").alias("at"), F.lit("object").alias("source"))
    return kept.unionByName(sent).unionByName(landed).where("username IS NOT NULL")


def contact_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per username over all sources: its newest email, its number of emails, and its records per source.

    Records are first collapsed per username and email, map-side, so a username that sends a large share of
    all messages reaches the second step as a few rows.
    """
    use_utc(spark)
    counts = [F.count(F.when(F.col("source") == s, 1)).alias(f"{s}_records") for s in SOURCES]
    per_email = contact_records(spark, tables_dir).groupBy("username", "email").agg(F.max("at").alias("at"), *counts)
    newest = F.max(F.when(F.col("email").isNotNull(), F.struct("at", "email")))
    return per_email.groupBy("username").agg(
        newest["email"].alias("email"), F.count("email").alias("emails"), *(F.sum(f"{s}_records").alias(f"{s}_records") for s in SOURCES)
    )


def recovered_contacts(quarantined: DataFrame) -> DataFrame:
    """Contacts in messages set aside as no JSON object: Avro records, and the objects in JSON arrays."""
    keep = ("partition", "offset", "timestamp")
    avro = decode_avro_contacts(quarantined.where("reason = 'malformed'"), keep=keep).where("username IS NOT NULL")
    avro = avro.withColumn("element", F.lit(0)).withColumn("codec", F.lit("avro"))
    documents = evaluated_once(quarantined.where("reason = 'not_object'"), "doc", json_document("value"))
    elements = documents.select(*keep, F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("element", "item"))
    objects = elements.where(F.schema_of_variant("item").startswith("OBJECT")).withColumn("value", F.to_json("item"))
    json = parse_contact_json(objects, keep=(*keep, "element")).withColumn("codec", F.lit("json"))
    return avro.unionByName(json).select("partition", "offset", "element", "codec", *CONTACT_FIELDS, "timestamp")


def quarantine_replay(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Recover contacts from quarantined messages into the table of recovered contacts, and return it.

    The table is keyed by message and element, so replaying a message again adds nothing. Messages without a
    contact stay in quarantine, in a table beside it.
    """
    use_utc(spark)
    work = new_work_dir(spark, "quarantine_replay", out)
    quarantined = corrupt_payload_quarantine(spark, tables_dir, f"{work}/messages")
    contacts = KeyedTable(f"{work}/contacts", REPLAYED, ["partition", "offset", "element"])
    contacts.merge(recovered_contacts(quarantined), f"replay-{uuid.uuid4().hex}")
    recovered = contacts.read(spark)
    left = quarantined.join(recovered.select("partition", "offset").distinct(), ["partition", "offset"], "left_anti")
    left.write.mode("overwrite").parquet(f"{work}/quarantine")
    return recovered


CONTACT_DIRECTORY_SQL = f"""
WITH {CONTACTS_PARSED_SQL},
objects AS (
  SELECT modified_at, CASE WHEN json_valid(txt) THEN txt::JSON END AS j
  FROM (SELECT modified_at, try(decode(content)) AS txt FROM bucket_objects
        WHERE bucket = 'landing' AND starts_with(object_key, 'contacts/') AND ends_with(object_key, '.json'))),
records AS (
  SELECT username, email, 'table' AS source,
    CASE WHEN regexp_full_match(date_created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
              THEN try_cast(date_created AS TIMESTAMP)
         WHEN regexp_full_match(date_created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
              THEN try_cast(date_created AS TIMESTAMPTZ)::TIMESTAMP END AS made_at
  FROM contacts
  UNION ALL SELECT username, email, 'topic', date_created FROM contacts_parsed
  UNION ALL SELECT CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END,
                   CASE WHEN json_type(j, '$.profile.emails[0]') = 'VARCHAR' THEN json_extract_string(j, '$.profile.emails[0]') END,
                   'object', modified_at::TIMESTAMP FROM objects WHERE json_type(j) = 'OBJECT'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY email IS NULL, made_at DESC NULLS LAST, email DESC) AS rn
           FROM records WHERE username IS NOT NULL)
SELECT username, max(email) FILTER (WHERE rn = 1) AS email, count(DISTINCT email) AS emails,
       count(*) FILTER (WHERE source = 'table') AS table_records, count(*) FILTER (WHERE source = 'topic') AS topic_records,
       count(*) FILTER (WHERE source = 'object') AS object_records
FROM ranked GROUP BY username
"""
