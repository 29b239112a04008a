"""Avro jobs over the real tables, against a decoder and encoder written from the Avro rules."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.test_payloads import avro_record
from tidelake.plans import publishing, streams

FIELDS = ("username", "first_name", "last_name", "email", "date_created")
PLAIN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def decode(value):
    """Five length-prefixed UTF-8 strings with nothing left over, or None."""
    if value is None:
        return None
    pos, out = 0, []
    for _ in FIELDS:
        shift = z = 0
        while True:
            if pos >= len(value) or shift > 28:
                return None
            b = value[pos]
            pos += 1
            z |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                break
        if z & 1:
            return None
        n = z >> 1
        if pos + n > len(value):
            return None
        try:
            out.append(value[pos:pos + n].decode("utf-8"))
        except UnicodeDecodeError:
            return None
        pos += n
    return tuple(out) if pos == len(value) else None


def as_time(text):
    if text is None or not PLAIN.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_to_table_avro_matches_python_decoder(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no tables")
    msgs = [r for r in pq.read_table(os.path.join(tables, "topic_messages.parquet")).to_pylist()
            if r["topic"] == "contacts.v1"]
    expected = []
    for r in msgs:
        d = decode(r["value"])
        row = (None,) * 5 if d is None else d[:4] + (as_time(d[4]),)
        expected.append(row + (r["timestamp"].replace(tzinfo=None),))
    got = [tuple(r) for r in streams.topic_to_table_avro(spark, tables).collect()]
    key = repr
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_to_topic_bytes(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no tables")
    rows = pq.read_table(os.path.join(tables, "contacts.parquet")).to_pylist()
    expected = sorted(avro_record(*(r[f] for f in FIELDS)) for r in rows if all(r[f] is not None for f in FIELDS))
    got = publishing.table_to_topic(spark, tables).collect()
    assert all(r.key is None for r in got)
    assert sorted(bytes(r.value) for r in got) == expected
