"""Streams survive restarts: no message lost or written twice, alert ticks emitted once."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tidelake.operators import metrics as M
from tidelake.sources.files import read_table_stream
from tidelake.sources.topics import ENVELOPE, TopicSource
from tidelake.streaming.alerts import AlertRule, current_alerts, start_alert_stream
from tidelake.streaming.changelog import latest_per_key, read_log, start_changelog
from tidelake.streaming.topics import consume_topic, run_available, topic_to_table

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
ONCE = {"availableNow": True}


def envelopes(spark, start, n, topic="contacts.v1"):
    # Made-up contact messages for the test.
    rows = []
    for i in range(start, start + n):
        payload = json.dumps({"username": f"user{i % 7}", "first_name": "A", "last_name": "B", "email": f"u{i}@x.nl",
                              "date_created": f"2026-03-02 00:00:{i % 60:02d}"}).encode()
        rows.append((None, payload, topic, i % 3, i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_topic_to_table_resumes_after_restart(spark, tmp_path):
    topic_dir, target, checkpoint = str(tmp_path / "topic"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    envelopes(spark, 0, 40).write.parquet(topic_dir, mode="append")
    envelopes(spark, 1000, 5, topic="audit.log").write.parquet(topic_dir, mode="append")
    source = TopicSource.parquet(topic_dir)
    run_available(topic_to_table(spark, source, "contacts.v1", target, checkpoint, trigger=ONCE))
    assert spark.read.parquet(target).count() == 40
    envelopes(spark, 40, 25).write.parquet(topic_dir, mode="append")
    run_available(topic_to_table(spark, source, "contacts.v1", target, checkpoint, trigger=ONCE))
    out = spark.read.parquet(target)
    assert out.count() == 65
    assert out.select("email").distinct().count() == 65


def test_consumer_groups_keep_separate_progress(spark, tmp_path):
    topic_dir = str(tmp_path / "topic")
    envelopes(spark, 0, 10).write.parquet(topic_dir, mode="append")
    source = TopicSource.parquet(topic_dir)
    groups = str(tmp_path / "groups")
    run_available(consume_topic(spark, source, "contacts.v1", "g1", str(tmp_path / "s1"), groups, trigger=ONCE))
    envelopes(spark, 10, 10).write.parquet(topic_dir, mode="append")
    run_available(consume_topic(spark, source, "contacts.v1", "g1", str(tmp_path / "s1"), groups, trigger=ONCE))
    run_available(consume_topic(spark, source, "contacts.v1", "g2", str(tmp_path / "s2"), groups, trigger=ONCE))
    for sink in ("s1", "s2"):
        rows = spark.read.parquet(str(tmp_path / sink))
        assert rows.count() == 20 and rows.select("partition", "offset").distinct().count() == 20


def test_upsert_log_keeps_newest_record_whatever_the_arrival(spark, tmp_path):
    folder = str(tmp_path / "in")
    older = [("a", T0 + dt.timedelta(hours=1), 1), ("b", T0, 2)]
    newer = [("a", T0 + dt.timedelta(hours=2), 3)]
    late = [("a", T0, 4)]
    schema = "username string, date_created timestamp, n int"
    for rows in (older, newer, late):
        spark.createDataFrame(rows, schema).write.parquet(folder, mode="append")
    stream = read_table_stream(spark, folder, max_files_per_trigger=1)
    log = str(tmp_path / "log")

    def reduce(batch):
        return latest_per_key(batch, ["username"], F.struct("date_created", "n"))
    run_available(start_changelog(stream, reduce, log, str(tmp_path / "ckpt"), trigger=ONCE))
    current = latest_per_key(read_log(spark, log).drop("batch_id"), ["username"], F.struct("date_created", "n"))
    assert {r.username: r.n for r in current.collect()} == {"a": 3, "b": 2}


def _samples(n_series=4, n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_series):
        t = 0.0
        for _ in range(n):
            t += rnd.choice([4.0, 5.0, 6.0, 5.0, 40.0])
            rows.append((f"mem{{pod=\"p{s}\"}}", T0 + dt.timedelta(seconds=t), rnd.choice([0.0, 0.4, 0.9, 2.0])))
    rows += rows[:20]  # repeated samples
    return rows


SAMPLES = "series string, ts timestamp, value double"


def _states(frame):
    return sorted((r.tick, round(r.total, 6), r.state, r.active_since) for r in frame.collect())


def test_alert_stream_equals_batch_at_every_stop(spark, tmp_path):
    rows = sorted(_samples(), key=lambda r: r[1])
    dice = random.Random(9)
    folder, rule = str(tmp_path / "samples"), AlertRule(1.0, 60, 5, 300, lateness_seconds=60)
    written = []
    for part in range(4):
        chunk = rows[part * len(rows) // 4:(part + 1) * len(rows) // 4]
        dice.shuffle(chunk)
        if part:  # within the allowed lateness, samples may arrive late
            chunk += held
        held = [r for r in chunk if part < 3 and r[1] > max(c[1] for c in chunk) - dt.timedelta(seconds=30)][::3]
        chunk = [r for r in chunk if r not in held]
        spark.createDataFrame(chunk, SAMPLES).coalesce(1).write.parquet(folder, mode="append")
        stream = read_table_stream(spark, folder, 1)
        run_available(start_alert_stream(stream, rule, str(tmp_path / "ticks"), str(tmp_path / "ckpt"), trigger=ONCE))
        so_far = spark.read.parquet(folder)
        expected = M.sustained_alert(M.metric_total(so_far), rule.threshold, rule.hold_seconds, rule.step_seconds)
        assert _states(current_alerts(so_far, rule, str(tmp_path / "ticks"))) == _states(expected)
        ticks = {r.tick: r for r in spark.read.parquet(str(tmp_path / "ticks")).collect()}
        assert spark.read.parquet(str(tmp_path / "ticks")).count() == len(ticks)
        written.append(ticks)
    assert len(written[0]) < len(written[-1])
    for earlier, later in zip(written, written[1:]):
        assert all(later[tick] == row for tick, row in earlier.items())


def test_stream_job_rerun_on_same_folder_adds_nothing(spark, small_tables, tmp_path):
    from tidelake.plans import streams

    first = streams.topic_to_table(spark, small_tables, out=str(tmp_path / "job")).count()
    again = streams.topic_to_table(spark, small_tables, out=str(tmp_path / "job")).count()
    assert first > 0 and again == first
    rate = streams.topic_message_rate(spark, small_tables, out=str(tmp_path / "rate"))
    rerun = streams.topic_message_rate(spark, small_tables, out=str(tmp_path / "rate"))
    assert sorted(rate.collect()) == sorted(rerun.collect())


def test_topic_stream_over_a_parquet_named_folder(spark, tmp_path):
    folder = str(tmp_path / "contacts.parquet")  # a folder, as Spark writes it
    envelopes(spark, 0, 12).write.parquet(folder)
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_available(topic_to_table(spark, TopicSource.parquet(folder), "contacts.v1", target, checkpoint, trigger=ONCE))
    assert spark.read.parquet(target).count() == 12


def test_compact_log_folds_batches_into_a_snapshot(spark, tmp_path):
    from tidelake.streaming.changelog import compact_log, resolve_sums, write_batch

    log = str(tmp_path / "log")
    schema = "topic string, n long"
    write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), log, 0)
    write_batch(spark.createDataFrame([("a", 3)], schema), log, 1)
    write_batch(spark.createDataFrame([("a", 3)], schema), log, 1)  # replayed batch replaces itself
    snapshot = compact_log(spark, log, lambda df: resolve_sums(df, ["topic"], ["n"]), str(tmp_path / "snap"))
    assert sorted(tuple(r) for r in snapshot.collect()) == [("a", 4), ("b", 2)]


def test_stream_jobs_on_an_empty_topic(spark, tmp_path):
    from tidelake.plans import streams

    folder = tmp_path / "tables"
    spark.createDataFrame([], ENVELOPE).write.parquet(str(folder / "topic_messages.parquet"))
    for job in (streams.topic_message_rate, streams.contacts_dedup_stream, streams.contact_current_state,
                streams.topic_to_table, streams.topic_to_table_avro, streams.consume_topic_group):
        assert job(spark, str(folder)).count() == 0
