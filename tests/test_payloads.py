"""Contact payload codecs: JSON parsing rules and bare Avro records."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelake.functions.payloads import CONTACT_FIELDS, decode_avro_contacts, decode_avro_strings, encode_avro_record, \
    parse_contact_json


def _varint(n: int) -> bytes:
    z = n * 2
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_record(*fields: str) -> bytes:
    """Brute-force encoder written from the Avro rules, to check the column expressions."""
    return b"".join(_varint(len(f.encode())) + f.encode() for f in fields)


def contacts_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONTACT_FIELDS))


def test_avro_golden_bytes(spark):
    df = contacts_df(spark, [("ab", "Zoë", "Li", "a@b.nl", "2024-01-01 00:00:00")])  # made-up contact
    value = df.select(encode_avro_record(list(CONTACT_FIELDS)).alias("v")).first().v
    assert len(value) == 38
    assert bytes(value[:8]) == bytes.fromhex("046162085a6fc3ab")
    assert bytes(value) == avro_record("ab", "Zoë", "Li", "a@b.nl", "2024-01-01 00:00:00")


def test_avro_long_length_prefixes(spark):
    for n, prefix in [(0, "00"), (63, "7e"), (64, "8001"), (8192, "808001")]:
        df = contacts_df(spark, [("x" * n, "a", "b", "c", "d")])
        value = bytes(df.select(encode_avro_record(list(CONTACT_FIELDS)).alias("v")).first().v)
        assert value.hex().startswith(prefix), n


def test_avro_null_field_gives_null_record(spark):
    df = contacts_df(spark, [(None, "a", "b", "c", "d")])
    assert df.select(encode_avro_record(list(CONTACT_FIELDS)).alias("v")).first().v is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[st.text(max_size=80) for _ in CONTACT_FIELDS]), min_size=1, max_size=20))
def test_avro_round_trip(spark, rows):
    df = contacts_df(spark, rows)
    encoded = df.select(encode_avro_record(list(CONTACT_FIELDS)).alias("value"), F.lit(1).alias("n"))
    assert [bytes(r.value) for r in encoded.collect()] == [avro_record(*r) for r in rows]
    decoded = decode_avro_strings(encoded, keep=("n",)).collect()
    assert [tuple(r[c] for c in CONTACT_FIELDS) for r in decoded] == rows


def test_avro_rejects_malformed_payloads(spark):
    good = avro_record("u", "f", "l", "e@x", "2024-01-01 00:00:00")
    # Made-up broken payloads for the test: truncated, trailing bytes, too few fields, JSON, bad UTF-8.
    payloads = [good[:-3], good + b"\x00", avro_record("a", "b", "c", "d"), b'{"username": "a"}', b"", None,
                _varint(2) + b"\xff\xfe" + avro_record("b", "c", "d", "e")]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    for row in decode_avro_contacts(df, keep=()).collect():
        assert all(row[c] is None for c in CONTACT_FIELDS)
    ok = decode_avro_contacts(spark.createDataFrame([(good,)], "value binary"), keep=()).first()
    assert ok.username == "u" and ok.date_created == dt.datetime(2024, 1, 1)


def test_json_contact_rules(spark):
    # Made-up payloads covering each parsing rule.
    payloads = [
        b'{"username": 744173, "first_name": "Zo\xc3\xab", "last_name": " pad ", "email": "a@b", '
        b'"date_created": "2026-03-05 10:11:12.345678"}',
        b'{"username": "a", "date_created": "2026-03-05 10:11:12"}',
        b'{"username": "a", "date_created": "2026-03-16T00:56:05+01:00"}',
        b'{"username": "a", "date_created": 1773597813}',
        b'{"username": "a", "date_created": "2026-02-30 10:00:00"}',
        b'{"username": "a", "date_created": "yesterday"}',
        b'{"Username": "a", "extra": 1, "date_created": "2026-03-05 10:11:12"}',
        b'[{"username": "a"}]',
        b'{"username": "a", "date_cre',
        b"",
        None,
        b"\x1cjan\x06Jan",
        b"{'username': 'a'}",
        b'{"username": "a", "first_name": NaN}',
    ]
    df = spark.createDataFrame([(p, i) for i, p in enumerate(payloads)], "value binary, i int")
    rows = {r.i: r for r in parse_contact_json(df, keep=("i",)).collect()}
    assert rows[0].username == "744173" and rows[0].first_name == "Zoë" and rows[0].last_name == " pad "
    assert rows[0].date_created == dt.datetime(2026, 3, 5, 10, 11, 12, 345678)
    assert rows[1].date_created == dt.datetime(2026, 3, 5, 10, 11, 12)
    assert rows[2].date_created == dt.datetime(2026, 3, 15, 23, 56, 5)
    assert rows[3].date_created == dt.datetime(2026, 3, 15, 18, 3, 33)
    assert rows[4].username == "a" and rows[4].date_created is None
    assert rows[5].username == "a" and rows[5].date_created is None
    assert rows[6].username is None and rows[6].date_created == dt.datetime(2026, 3, 5, 10, 11, 12)
    for i in (7, 8, 9, 10, 11, 12, 13):
        assert all(rows[i][c] is None for c in CONTACT_FIELDS), i
