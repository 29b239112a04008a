"""Contacts recovered from messages that are no JSON object."""

import datetime as dt

from tests.test_payloads import avro_record
from tidelake.plans.directory import quarantine_replay
from tidelake.sources.topics import ENVELOPE


def test_replay_recovers_avro_records_and_array_elements(spark, tmp_path):
    """Made-up messages of each kind."""
    values = [
        avro_record("a", "", "L", "a@x", "2026-03-02 00:00:01"), avro_record("b", "", "L", "b@x", "soon"), avro_record("a", "x"),
        b'[{"username":"c","date_created":5}, 3, {"username":7}, null, [{"username":"no"}], {}]', b'{"username":"fine"}', b"[]", b'"text"', b"", None,
        b'{"username":"d","date_created":"never"}', b'[{"username":"c","date_created":5}]',
    ]
    at = dt.datetime(2026, 3, 2)
    rows = [(None, v, "contacts.v1", 0, i, at, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(tmp_path / "topic_messages.parquet"))
    five = dt.datetime(1970, 1, 1, 0, 0, 5)
    expected = {
        (0, 0, "avro", "a", dt.datetime(2026, 3, 2, 0, 0, 1)), (1, 0, "avro", "b", None), (3, 0, "json", "c", five), (3, 2, "json", "7", None),
        (3, 5, "json", None, None), (10, 0, "json", "c", five),
    }
    for _ in range(2):
        found = quarantine_replay(spark, str(tmp_path), out=str(tmp_path / "job")).collect()
        assert len(found) == 6 and {(r["offset"], r["element"], r["codec"], r["username"], r["date_created"]) for r in found} == expected
    left = spark.read.parquet(str(tmp_path / "job/quarantine"))
    assert {r["offset"] for r in left.collect()} == {2, 5, 6, 7, 8, 9}
