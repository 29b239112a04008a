"""Jobs over the contact topic and the contact records waiting to be published.

The contact topic carries JSON contact payloads (``contacts.v1``); the audit topic (``audit.log``)
carries ``{"actor", "action", "at"}`` events. One username can send a large share of all messages,
so every keyed step here aggregates map-side before its shuffle, and no step gathers a user's
messages into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.payloads import (
    CONTACT_FIELDS, PLAIN_TIMESTAMP, contact_date_is_bad, is_json_object,
    evaluated_once, iso_offset_timestamp, json_document, opened_document, parse_contact_json, sealed_document,
)
from tidelake.operators.sketches import approx_distinct, heavy_hitters
from tidelake.session import allow_repeated_keys, new_work_dir, use_utc
from tidelake.sinks.files import overwrite_table
from tidelake.sources.files import table
from tidelake.sources.topics import TopicSource, read_topic

CONTACT_TOPIC = "contacts.v1"
AUDIT_TOPIC = "audit.log"


def topic_source(tables_dir: str) -> TopicSource:
    """The topic backlog kept as a Parquet table of broker envelopes."""
    return TopicSource.parquet(f"{tables_dir.rstrip('/')}/topic_messages.parquet")


def parsed_contacts(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Contact messages with the five parsed fields followed by ``keep`` envelope columns."""
    return parse_contact_json(messages, keep=keep)


def _contact_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return parsed_contacts(read_topic(spark, topic_source(tables_dir), [CONTACT_TOPIC]))


def distinct_users_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct usernames per UTC day of arrival (HLL sketches merged per day)."""
    msgs = _contact_messages(spark, tables_dir)
    return msgs.groupBy(F.to_date("timestamp").alias("day")).agg(approx_distinct("username").alias("approx_users"))


def email_domain(email) -> F.Column:
    """Text after the last '@', lower-cased and not trimmed; null when there is no '@'."""
    e = F.col(email) if isinstance(email, str) else email
    return F.when(e.contains("@"), F.lower(F.substring_index(e, "@", -1)))


def top_email_domains(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` email domains with the most distinct usernames, with their message counts.

    Distinct users per domain come from a (domain, username) pre-aggregation, so a hot user or
    domain is collapsed map-side; the final ordering keeps only the top rows of each partition.
    """
    msgs = _contact_messages(spark, tables_dir).select("username", email_domain("email").alias("domain"))
    msgs = msgs.filter(F.col("domain").isNotNull())
    pairs = msgs.groupBy("domain", "username").agg(F.count(F.lit(1)).alias("n"))
    per_domain = pairs.groupBy("domain").agg(
        F.count("username").alias("users"), F.sum("n").cast("bigint").alias("messages")
    )
    top = per_domain.orderBy(F.desc("users"), F.asc("domain")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("users"), F.asc("domain"))).alias("rank"), "domain", "users", "messages"
    )


def hot_user_report(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Usernames sending at least ``share`` of the messages that carry a username (exact counts)."""
    msgs = _contact_messages(spark, tables_dir).filter(F.col("username").isNotNull())
    counts = msgs.groupBy("username").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    return counts.filter(F.col("messages") >= total * F.lit(share)).select(
        "username", "messages", (F.col("messages") / total).cast("double").alias("share")
    )


def hot_users_approx(spark: SparkSession, tables_dir: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """One-pass estimate of usernames sending at least ``share`` of messages (Misra-Gries).

    Estimates are at most ``error * n`` below the true counts, so every user at ``share`` is
    reported and none below ``share - error``.
    """
    msgs = _contact_messages(spark, tables_dir).filter(F.col("username").isNotNull())
    hits = heavy_hitters(msgs, "username", share, error)
    return hits.select("username", F.col("approx_count").cast("bigint").alias("approx_messages"))


def contact_events_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct usernames per UTC day of the contact's creation time (late ones included)."""
    msgs = _contact_messages(spark, tables_dir).filter(F.col("date_created").isNotNull())
    per_user = msgs.groupBy(F.to_date("date_created").alias("day"), "username").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count("username").alias("users")
    )


def quarantine_reason(value: str = "value", doc: F.Column | None = None) -> F.Column:
    """Why a contact payload cannot be read, or null when it can (``doc``: the parsed payload)."""
    v = F.col(value)
    doc = json_document(value) if doc is None else doc
    is_object = is_json_object(value, doc)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(~is_object, F.lit("not_object"))
        .when(contact_date_is_bad(doc), F.lit("bad_date"))
    )


def corrupt_payload_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Contact messages set aside with the reason their payload cannot be read as a contact.

    Writes the quarantine table and the clean contacts table (only readable messages) side by side
    and returns the quarantine table as written.
    """
    use_utc(spark)
    allow_repeated_keys(spark)
    msgs = evaluated_once(read_topic(spark, topic_source(tables_dir), [CONTACT_TOPIC]), "__sealed", sealed_document("value"))
    docs = evaluated_once(msgs, "__doc", opened_document("value", F.col("__sealed")))
    judged = docs.select("partition", "offset", "timestamp", "value", quarantine_reason("value", F.col("__doc")).alias("reason"))
    reason = F.col("reason")
    # Only readable payloads are parsed into contact fields.
    split = judged.withColumn("clean", F.when(reason.isNull(), F.col("value"))).withColumn("value", F.when(reason.isNotNull(), F.col("value")))
    contacts = parse_contact_json(split, value="clean", keep=("partition", "offset", "timestamp", "reason", "value"))
    routed = contacts.withColumn("route", F.when(reason.isNull(), F.lit("contacts")).otherwise(F.lit("quarantine")))
    # One pass routes every message; each route is its own table folder.
    out = f"{new_work_dir(spark, 'corrupt_payload_quarantine', out)}/routed_messages"
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    quarantine = spark.read.schema(routed.schema).parquet(out).filter(F.col("route") == "quarantine")
    return quarantine.select("partition", "offset", "timestamp", "reason", "value")


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries: messages repeating, byte for byte, an earlier payload of the topic.

    Payloads are grouped by their SHA-256 digest and length, so only digests travel through the
    shuffle. Group statistics are one row per payload (merged map-side); the join back to the
    messages splits a hot payload's partition through adaptive skew-join handling.
    """
    use_utc(spark)
    msgs = read_topic(spark, topic_source(tables_dir), [CONTACT_TOPIC])
    msgs = msgs.filter(F.octet_length("value") > 0).select(
        "partition", "offset", "timestamp", F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("len")
    )
    groups = msgs.groupBy("digest", "len").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    ).filter(F.col("copies") >= 2)
    joined = msgs.join(groups, ["digest", "len"])
    not_first = ~((F.col("partition") == F.col("first.partition")) & (F.col("offset") == F.col("first.offset")))
    return joined.filter(not_first).select(
        "partition", "offset", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), "copies",
    )


def topic_backfill_to_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Batch-load the whole contact backlog, parsed from JSON, into a table keyed by partition and offset.

    The table is overwritten, so a rerun gives the same rows.
    """
    use_utc(spark)
    target = target or f"{new_work_dir(spark, 'topic_backfill')}/contacts"
    msgs = read_topic(spark, topic_source(tables_dir), [CONTACT_TOPIC])
    rows = parsed_contacts(msgs, keep=("partition", "offset", "timestamp"))
    rows = rows.select("partition", "offset", *CONTACT_FIELDS, "timestamp")
    overwrite_table(rows, target)
    return spark.read.parquet(target)


def audit_time(text: F.Column) -> F.Column:
    """ISO 8601 text in UTC: with 'Z' or an offset, or zone-less (read as UTC)."""
    zone_less = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z")
    return F.coalesce(iso_offset_timestamp(text), F.when(zone_less, text.try_cast("timestamp")))


def audit_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events per actor, action and UTC day; unreadable events are left out."""
    use_utc(spark)
    allow_repeated_keys(spark)
    msgs = read_topic(spark, topic_source(tables_dir), [AUDIT_TOPIC])
    doc = F.col("__doc")
    events = evaluated_once(msgs, "__doc", json_document("value")).select(
        F.try_variant_get(doc, "$.actor", "string").alias("actor"),
        F.try_variant_get(doc, "$.action", "string").alias("action"),
        audit_time(F.try_variant_get(doc, "$.at", "string")).alias("at"),
    )
    events = events.filter(F.col("actor").isNotNull() & F.col("action").isNotNull() & F.col("at").isNotNull())
    return events.groupBy("actor", "action", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("events"))


def validation_reason() -> F.Column:
    """The first rule a contact record breaks, or null for a valid record."""
    cols = [F.col(c) for c in CONTACT_FIELDS]
    any_null = F.lit(False)
    any_blank = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
        any_blank = any_blank | c.rlike(r"^\s*$")
    email = F.col("email")
    good_email = email.rlike(r"^[^@]+@[^@]+$")
    good_date = F.col("date_created").rlike(PLAIN_TIMESTAMP) & F.col("date_created").try_cast("timestamp").isNotNull()
    return (
        F.when(any_null, F.lit("null_field"))
        .when(any_blank, F.lit("blank_field"))
        .when(~good_email, F.lit("bad_email"))
        .when(~good_date, F.lit("bad_date"))
    )


def validate_contacts(contacts: DataFrame) -> DataFrame:
    """Every record, unchanged, with ``reason`` (null when the record may be published)."""
    return contacts.select(*CONTACT_FIELDS, validation_reason().alias("reason"))


def contacts_validation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Route contact records to a clean table or to quarantine with the reason; returns all rows."""
    use_utc(spark)
    checked = validate_contacts(table(spark, tables_dir, "contacts"))
    out = f"{new_work_dir(spark, 'contacts_validation', out)}/routed_contacts"
    # One pass routes every record: route=clean is the clean table, route=quarantine the quarantine.
    route = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    routed = checked.withColumn("route", route)
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select(*CONTACT_FIELDS, "reason")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the contact jobs, over the input tables registered as views.
# ---------------------------------------------------------------------------------------------

# Contact messages parsed as the jobs parse them (a CTE named contacts_parsed, plus contact_docs).
CONTACTS_PARSED_SQL = r"""
contact_docs AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(txt) THEN txt::JSON END AS j
  FROM (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
        FROM topic_messages WHERE topic = 'contacts.v1')
),
contact_dates AS (
  SELECT *, json_type(j, '$.date_created') AS dc_type, json_extract_string(j, '$.date_created') AS dc_text
  FROM contact_docs
),
contacts_parsed AS (
  SELECT "partition", "offset", "timestamp", value, j, dc_type,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.username') END AS username,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.first_name') END AS first_name,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.last_name') END AS last_name,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.email') END AS email,
    CASE WHEN json_type(j) <> 'OBJECT' THEN NULL
         WHEN dc_type = 'VARCHAR' AND regexp_full_match(dc_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_cast(dc_text AS TIMESTAMP)
         WHEN dc_type = 'VARCHAR' AND regexp_full_match(dc_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              THEN try_cast(dc_text AS TIMESTAMPTZ)::TIMESTAMP
         WHEN dc_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN to_timestamp(CAST(dc_text AS DOUBLE))::TIMESTAMP
    END AS date_created
  FROM contact_dates
)"""

TOP_EMAIL_DOMAINS_SQL = f"""
WITH {CONTACTS_PARSED_SQL},
d AS (SELECT username, lower(regexp_extract(email, '@([^@]*)$', 1)) AS domain
      FROM contacts_parsed WHERE contains(email, '@')),
per AS (SELECT domain, count(DISTINCT username) AS users, count(*) AS messages FROM d GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY users DESC, domain) AS INTEGER) AS rank, domain, users, messages
FROM per ORDER BY users DESC, domain LIMIT 10
"""

HOT_USER_REPORT_SQL = f"""
WITH {CONTACTS_PARSED_SQL},
u AS (SELECT username FROM contacts_parsed WHERE username IS NOT NULL),
c AS (SELECT username, count(*) AS messages FROM u GROUP BY username)
SELECT username, messages, messages / (SELECT count(*) FROM u)::DOUBLE AS share
FROM c WHERE messages >= 0.01 * (SELECT count(*) FROM u)
"""

CONTACT_EVENTS_PER_DAY_SQL = f"""
WITH {CONTACTS_PARSED_SQL}
SELECT CAST(date_created AS DATE) AS day, count(*) AS messages, count(DISTINCT username) AS users
FROM contacts_parsed WHERE date_created IS NOT NULL GROUP BY 1
"""

CORRUPT_PAYLOAD_QUARANTINE_SQL = f"""
WITH {CONTACTS_PARSED_SQL},
r AS (SELECT "partition", "offset", "timestamp", value,
        CASE WHEN value IS NULL THEN 'null'
             WHEN octet_length(value) = 0 THEN 'empty'
             WHEN j IS NULL THEN 'malformed'
             WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
             WHEN dc_type IS NOT NULL AND dc_type <> 'NULL' AND date_created IS NULL THEN 'bad_date'
        END AS reason
      FROM contacts_parsed)
SELECT "partition", "offset", "timestamp", reason, value FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_PAYLOADS_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp", value FROM topic_messages
           WHERE topic = 'contacts.v1' AND value IS NOT NULL AND octet_length(value) > 0),
r AS (SELECT *, count(*) OVER (PARTITION BY value) AS copies,
        first_value("partition") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS first_partition,
        first_value("offset") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS first_offset
      FROM m)
SELECT "partition", "offset", first_partition, first_offset, copies FROM r
WHERE copies >= 2 AND NOT ("partition" = first_partition AND "offset" = first_offset)
"""

TOPIC_BACKFILL_TO_TABLE_SQL = f"""
WITH {CONTACTS_PARSED_SQL}
SELECT "partition", "offset", username, first_name, last_name, email, date_created, "timestamp" FROM contacts_parsed
"""

AUDIT_ACTION_COUNTS_SQL = r"""
WITH a AS (SELECT CASE WHEN json_valid(txt) THEN txt::JSON END AS j
           FROM (SELECT try(decode(value)) AS txt FROM topic_messages WHERE topic = 'audit.log' AND value IS NOT NULL)),
e AS (SELECT json_extract_string(j, '$.actor') AS actor, json_extract_string(j, '$.action') AS action,
             json_extract_string(j, '$.at') AS t FROM a WHERE json_type(j) = 'OBJECT'),
p AS (SELECT actor, action,
        CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
               THEN try_cast(t AS TIMESTAMPTZ)::TIMESTAMP
             WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
               THEN try_cast(t AS TIMESTAMP) END AS at_time
      FROM e)
SELECT actor, action, CAST(at_time AS DATE) AS day, count(*) AS events FROM p
WHERE actor IS NOT NULL AND action IS NOT NULL AND at_time IS NOT NULL GROUP BY ALL
"""

CONTACTS_VALIDATION_SQL = r"""
SELECT username, first_name, last_name, email, date_created,
  CASE WHEN username IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR date_created IS NULL
         THEN 'null_field'
       WHEN regexp_full_match(username, '\s*') OR regexp_full_match(first_name, '\s*') OR regexp_full_match(last_name, '\s*')
         OR regexp_full_match(email, '\s*') OR regexp_full_match(date_created, '\s*') THEN 'blank_field'
       WHEN NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'bad_email'
       WHEN NOT (regexp_full_match(date_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                 AND try_cast(date_created AS TIMESTAMP) IS NOT NULL) THEN 'bad_date'
  END AS reason
FROM contacts
"""
