"""Writers leave neighbouring tables alone, and payloads with trailing text are malformed."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidelake.functions.hashing import bucket_of
from tidelake.functions.payloads import contact_struct, decode_avro_strings, json_document, parse_contact_json, plain_timestamp
from tidelake.maintenance.compaction import compact_table
from tidelake.maintenance.vacuum import vacuum_files
from tidelake.operators.sketches import approx_distinct
from tidelake.plans import contacts
from tidelake.plans.ingestion import extract_transform_load
from tidelake.plans.metrics import MEMORY
from tidelake.plans.streams import memory_alert_stream
from tidelake.sinks.files import overlaps
from tidelake.sinks.landing import land_files
from tidelake.sinks.topics import publish_topic
from tidelake.sources.jdbc import TableRef
from tidelake.sources.topics import ENVELOPE, TopicSource, read_topic_stream


def test_routed_output_keeps_a_neighbouring_table(spark, small_tables, tmp_path):
    neighbour = str(tmp_path / "neighbour")
    spark.range(3).write.parquet(neighbour)
    contacts.contacts_validation(spark, small_tables, out=str(tmp_path)).count()
    assert spark.read.parquet(neighbour).count() == 3


def test_flow_refuses_a_target_that_holds_its_source(spark, tmp_path):
    source = str(tmp_path / "zone" / "source")
    spark.range(3).write.parquet(source)
    with pytest.raises(ValueError, match="overlaps"):
        extract_transform_load(
            spark, TableRef.lake(source), str(tmp_path / "raw"), str(tmp_path / "curated"), TableRef.lake(str(tmp_path / "zone"))
        )
    assert spark.read.parquet(source).count() == 3


def test_tables_of_one_database_do_not_overlap():
    assert not overlaps("jdbc:postgresql://host/db#a", "jdbc:postgresql://host/db#b")
    assert overlaps("/lake/a", "file:///lake/a/b") and not overlaps("/lake/a", "/lake/ab")


# Made-up payloads for the test.
@pytest.mark.parametrize(
    "payload, username",
    [('{"username":"a"}', "a"), ('{"username":"a"} junk', None), ('{"username":"a"}\n{"username":"b"}', None), ('{"username":"a"},{}', None), ("[1", None), ("", None),
     ('{"username":"a"},{}] junk', None), ('{"username":"a"},0] junk', None), ('{"username":"a"},{"end":"a"}] junk', None)],
)
def test_text_after_a_document_makes_it_malformed(spark, payload, username):
    row = spark.createDataFrame([(payload,)], "value string").select(
        contact_struct("value").getField("username").alias("u"), json_document("value").isNotNull().alias("valid")
    ).first()
    assert (row["u"], row["valid"]) == (username, username is not None)


def test_payloads_are_parsed_once_and_by_one_rule(spark, tmp_path):
    """Made-up messages: a repeated key and a date in epoch milliseconds are read, not set aside."""
    payloads = ['{"username":"a","username":"b"}', '{"username":"c","date_created":1772000000000}', '{"username":"d"},0] junk']
    rows = [(None, p.encode(), "contacts.v1", 0, i, dt.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(tmp_path / "topic_messages.parquet"))
    bad = contacts.corrupt_payload_quarantine(spark, str(tmp_path)).collect()
    assert [(r["offset"], r["reason"]) for r in bad] == [(2, "malformed")]
    per_user = contacts.hot_user_report(spark, str(tmp_path))
    assert {r["username"] for r in per_user.collect()} == {"b", "c"}
    parsed = parse_contact_json(spark.read.parquet(str(tmp_path / "topic_messages.parquet"))).where("username > 'a'")
    plan = parsed.groupBy("username").count()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_null_number_keys_hash_and_dates_end_at_the_text_end(spark):
    rows = spark.createDataFrame([(None,), (5,)], "k int")
    assert rows.where(bucket_of(4, "k").isNull()).count() == 0
    assert spark.range(1).select(plain_timestamp(F.lit("2026-03-05 10:11:12\n"))).first()[0] is None


def test_random_bytes_never_fail_the_avro_decoder(spark):
    dice = random.Random(3)
    # Made-up payloads: a text whose first bytes read as a length beyond 32 bits, and random bytes.
    payloads = [("😀 hello".encode(),), (b"",), (None,)] + [(dice.randbytes(dice.randrange(40)),) for _ in range(300)]
    decoded = decode_avro_strings(spark.createDataFrame(payloads, "value binary"), keep=()).collect()
    assert len(decoded) == len(payloads) and all(v is None for v in decoded[0])


def test_landing_and_publishing_again(spark, tmp_path):
    store = spark.createDataFrame([("b", "k", bytearray(b"x"))], "bucket string, object_key string, content binary")
    first, again = (sorted(land_files(store, str(tmp_path / "lake")).collect()) for _ in range(2))
    assert first == again and len(first) == 1
    topic = TopicSource.parquet(str(tmp_path / "topic"))
    for _ in range(2):
        publish_topic(spark.range(4).select(F.lit(None).alias("key"), F.col("id").cast("string").alias("value")), topic, "t")
    messages = spark.read.parquet(topic.path)
    assert messages.count() == messages.select("partition", "offset").distinct().count() == 8
    with pytest.raises(ValueError, match="starting_time"):
        read_topic_stream(spark, topic, starting="latest")


def test_empty_text_counts_as_a_value(spark):
    users = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "u string")
    assert users.select(approx_distinct("u")).first()[0] == 3


def test_vacuum_after_compaction_deletes_exactly_the_old_files(spark, tmp_path):
    source, target = str(tmp_path / "old"), str(tmp_path / "new")
    spark.range(100).repartition(5).write.parquet(source)
    files = compact_table(spark, source, target)
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=169)
    assert vacuum_files(files, dt.datetime.now(dt.timezone.utc), 168).count() == 0
    vacuum_files(files, later, 168, dry_run=False, owned_root=str(tmp_path))
    assert not list((tmp_path / "old").glob("*.parquet")) and spark.read.parquet(target).count() == 100
    with pytest.raises(ValueError, match="format"):
        compact_table(spark, target, str(tmp_path / "other"), format="delta")


def test_alert_job_emits_every_tick_once_over_restarts(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    # Made-up samples: one series above the threshold, its later half arriving first.
    def add(seconds):
        rows = [("s", start + dt.timedelta(seconds=s), 2.0, MEMORY) for s in seconds]
        frame = spark.createDataFrame(rows, "series string, ts timestamp, value double, metric string")
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "metric_samples.parquet"))
    add(range(300, 600, 5))
    add(range(0, 300, 5))
    run = lambda: [r.tick for r in memory_alert_stream(spark, str(tmp_path), out=str(tmp_path / "job")).collect()]
    ticks = run()
    assert sorted(ticks) == [start + dt.timedelta(seconds=s) for s in range(0, 895, 5)]
    assert sorted(run()) == sorted(ticks)
    add([900])
    ticks = run()
    assert sorted(ticks) == [start + dt.timedelta(seconds=s) for s in (*range(0, 895, 5), *range(900, 1200, 5))]
    add(range(1900, 2000, 5))
    assert sorted(run()) == [start + dt.timedelta(seconds=s) for s in (*range(0, 895, 5), *range(900, 1200, 5), *range(1900, 2295, 5))]


def test_alerts_end_when_samples_after_a_restart_are_low(spark, tmp_path):
    """Made-up samples: five minutes above the threshold, and after a restart below it."""
    start = dt.datetime(2026, 3, 2)
    for value, seconds in ((2.0, range(0, 300, 5)), (0.5, range(300, 600, 5))):
        rows = [("s", start + dt.timedelta(seconds=s), value, MEMORY) for s in seconds]
        frame = spark.createDataFrame(rows, "series string, ts timestamp, value double, metric string")
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "metric_samples.parquet"))
        ticks = memory_alert_stream(spark, str(tmp_path), out=str(tmp_path / "job"))
        assert ticks.count() == (119 if value > 1 else 60)
