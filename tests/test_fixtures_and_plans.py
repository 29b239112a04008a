"""Edge cases from the fixture tables, and the plan shape of the row-wise operators."""

import datetime as dt

from pyspark.sql import functions as F

from tidelake.functions.names import normalize_columns
from tidelake.functions.payloads import (
    CONTACT_FIELDS, decode_avro_strings, encode_avro_record, parse_contact_json, parse_json_payload, payload_to_text,
)
from tidelake.maintenance.vacuum import vacuum_candidates
from tidelake.operators import metrics as M
from tidelake.operators.states import all_in_state
from tidelake.operators.transforms import filter_expired, filter_keywords, flatten_struct, hash_bucket, project_nested
from tidelake.sinks.search import to_index_actions

NOW = dt.datetime(2026, 3, 16, 0, 0, 0)


def test_header_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Home Team` int, `Half-time  Goals` int, `a.b` int")
    assert normalize_columns(df).columns == ["home_team", "half-time__goals", "a.b"]


def test_vacuum_retention_table(spark):
    hours = dt.timedelta(hours=1)
    files = spark.createDataFrame([
        ("live", "t", 1, NOW - 1000 * hours, 1, None),
        ("retired_1h", "t", 1, NOW - 1000 * hours, 1, NOW - hours),
        ("retired_168h", "t", 1, NOW - 1000 * hours, 1, NOW - 168 * hours),
        ("retired_169h", "t", 1, NOW - 1000 * hours, 1, NOW - 169 * hours),
        ("orphan_169h", "t", 1, NOW - 169 * hours, None, None),
    ], "path string, table_path string, length long, modified_at timestamp, added_version long, retired_at timestamp")
    deleted = sorted(r.path for r in vacuum_candidates(files, NOW, 168).collect())
    assert deleted == ["orphan_169h", "retired_169h"]


def test_alert_states_with_gap(spark):
    t0 = dt.datetime(2026, 3, 2)
    totals = [(0, 1.0)] + [(s, 2.0) for s in range(5, 66, 5)] + [(70, 0.5), (75, 2.0), (85, 2.0)]
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=s), v) for s, v in totals], "tick timestamp, total double")
    states = {int((r.tick - t0).total_seconds()): (r.state, int((r.active_since - t0).total_seconds()))
              for r in M.sustained_alert(df, 1.0, 60, 5).collect()}
    assert 0 not in states and 70 not in states and 80 not in states
    assert all(states[s] == ("pending", 5) for s in range(5, 61, 5))
    assert states[65] == ("firing", 5)
    assert states[75] == ("pending", 75) and states[85] == ("pending", 85)


def test_samples_between_ticks_count_once_as_the_later(spark):
    t0 = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([("s", t0 + dt.timedelta(seconds=1), 1.0), ("s", t0 + dt.timedelta(seconds=3), 7.0)],
                               "series string, ts timestamp, value double")
    row = M.metric_total(df).orderBy("tick").first()
    assert (row.tick, row.total, row.series) == (t0 + dt.timedelta(seconds=5), 7.0, 1)


def test_all_in_state_on_empty_input_is_false(spark):
    empty = spark.createDataFrame([], "phase string")
    assert all_in_state(empty, "phase", "Running", []).first()[0] is False
    only_null = spark.createDataFrame([(None,)], "phase string")
    assert all_in_state(only_null, "phase", "Running", []).first()[0] is False


def test_expiry_boundary(spark):
    day = dt.timedelta(seconds=86_400)
    df = spark.createDataFrame([("exact", "Succeeded", NOW - day), ("older", "Failed", NOW - day - dt.timedelta(seconds=1)),
                                ("running", "Running", NOW - 10 * day)], "name string, phase string, created timestamp")
    got = [r.name for r in filter_expired(df, "phase", ["Failed", "Succeeded"], "created", NOW, 86_400).collect()]
    assert got == ["older"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_wise_operators_do_not_shuffle_or_call_python(spark, tmp_path):
    path = str(tmp_path / "rows")
    # Made-up row holding one value of every kind the operators touch.
    spark.createDataFrame(
        [("Jan de Vries", "Kade 2, UTRECHT", b'{"username": "a"}', ("x", "y"), [1, 2], dt.datetime(2026, 3, 1), "Failed")],
        "name string, address string, value binary, s struct<a:string,b:string>, arr array<int>, created timestamp, "
        "phase string",
    ).write.parquet(path)
    df = spark.read.parquet(path).withColumn("timestamp", F.col("created"))
    contacts = df.select(*[F.col("name").alias(c) for c in CONTACT_FIELDS], "timestamp")
    encoded = contacts.select(encode_avro_record(list(CONTACT_FIELDS)).alias("value"), "timestamp")
    steps = [
        normalize_columns(df.withColumnRenamed("name", "Full Name")),
        hash_bucket(df, ["name"]),
        filter_keywords(df, "address", ["eindhoven", "utrecht"]),
        flatten_struct(df, "s", ["timestamp"]),
        to_index_actions(df.select("name", "address"), "users"),
        project_nested(df, {"first": F.get(F.col("arr"), 0), "a": F.col("s.a")}, required=["first"]),
        filter_expired(df, "phase", ["Failed"], "created", NOW, 86_400),
        payload_to_text(df),
        parse_json_payload(df, "username string"),
        parse_contact_json(df),
        encoded,
        decode_avro_strings(encoded),
    ]
    for step in steps:
        plan = _plan(step)
        assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan, plan
