"""Sinks, maintenance, ingestion flows and object jobs on small made-up inputs."""

import csv
import datetime as dt
import hashlib
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from tidelake.maintenance.compaction import compact_table
from tidelake.maintenance.vacuum import vacuum_files
from tidelake.plans.ingestion import csv_to_table, extract_transform_load
from tidelake.plans.objects import parse_csv_objects
from tidelake.plans.people import append_loads
from tidelake.sinks.files import append_table
from tidelake.sinks.landing import land_files
from tidelake.sources.jdbc import TableRef
from tidelake.sources.objects import read_json_objects

T0 = dt.datetime(2026, 3, 16, 0, 0, 0)


def test_append_table_checks_schema_and_keeps_duplicates(spark, tmp_path):
    path = str(tmp_path / "people")
    # Made-up person rows for the test.
    batch = spark.createDataFrame([(1, "Jan de Vries"), (1, "Jan de Vries")], "load_id long, name string")
    append_table(batch, path, partition_by="load_id")
    append_table(batch.withColumn("load_id", F.lit(2).cast("long")), path, partition_by="load_id")
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(3, 1)], "load_id long, name int"), path, partition_by="load_id")


def test_compaction_keeps_rows_and_vacuum_spares_live_files(spark, tmp_path):
    source, target = str(tmp_path / "t"), str(tmp_path / "t2")
    df = spark.range(1000).withColumn("x", F.col("id") % 7)
    df.repartition(20).write.parquet(source)
    retired = compact_table(spark, source, target, target_bytes=1 << 30)
    assert sorted(spark.read.parquet(target).collect()) == sorted(df.collect())
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) == 1
    assert vacuum_files(retired, F.current_timestamp(), 168, dry_run=True).count() == 0
    # Made-up listing: one live file, one retired long ago, one never committed.
    files = spark.createDataFrame([
        (f"{source}/a.parquet", source, 1, T0 - dt.timedelta(days=30), 1, None),
        (f"{source}/b.parquet", source, 1, T0 - dt.timedelta(days=30), 1, T0 - dt.timedelta(days=20)),
        (f"{source}/c.parquet", source, 1, T0 - dt.timedelta(hours=168), None, None),
    ], "path string, table_path string, length long, modified_at timestamp, added_version long, retired_at timestamp")
    listed = [r.path for r in vacuum_files(files, T0, 168).collect()]
    assert listed == [f"{source}/b.parquet"]
    with pytest.raises(ValueError):
        vacuum_files(files.filter(F.col("retired_at").isNotNull()), T0, 168, dry_run=False, owned_root=str(tmp_path))


def test_csv_to_table_normalises_names_and_refuses_collisions(spark, tmp_path):
    src = tmp_path / "in.csv"
    src.write_text("Match ID,Home Team\n0065280,Zoë \n,x\n")  # made-up CSV for the test
    out = csv_to_table(spark, str(src), str(tmp_path / "out"))
    assert out.columns == ["match_id", "home_team"]
    assert sorted(out.collect(), key=str) == sorted([("0065280", "Zoë "), (None, "x")], key=str)
    bad = tmp_path / "bad.csv"
    bad.write_text("Home Team,home_team\n1,2\n")
    with pytest.raises(ValueError):
        csv_to_table(spark, str(bad), str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_extract_transform_load_runs_twice_and_refuses_its_input(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([(1, "a"), (2, None)], "`Customer ID` long, Name string").write.parquet(src)
    source, target = TableRef.lake(src), TableRef.lake(str(tmp_path / "target"))
    for _ in range(2):
        out = extract_transform_load(spark, source, str(tmp_path / "raw"), str(tmp_path / "cur"), target)
    assert out.columns == ["customer_id", "name"] and out.count() == 2
    assert spark.read.parquet(src).count() == 2
    with pytest.raises(ValueError):
        extract_transform_load(spark, source, str(tmp_path / "raw"), str(tmp_path / "cur"), source)


def store(spark, objects):
    rows = [("landing", k, len(v), dt.datetime(2026, 3, 2), v) for k, v in objects.items()]
    return spark.createDataFrame(rows, "bucket string, object_key string, size long, modified_at timestamp, content binary")


def test_land_files_copies_bytes_and_checksums(spark, tmp_path):
    objects = {"a/x.json": b'{"a": 1}', "a/_tmp.json": b"", "b/.crc": b"\x00\xff"}
    out = land_files(store(spark, objects), str(tmp_path / "lake")).collect()
    for r in out:
        assert r.sha256 == hashlib.sha256(objects[r.object_key]).hexdigest() and r.length == len(objects[r.object_key])
        assert (tmp_path / "lake" / "files" / "landing" / r.object_key).read_bytes() == objects[r.object_key]


def test_csv_objects_match_python_csv(spark):
    # Made-up CSV objects with quotes, empty fields, blank lines and repeats.
    texts = {"csv/1.csv": 'username,first_name,last_name,email\na,"Zoë","van der Berg",a@x\n\nb,,"",b@x\na,"Zoë","van der Berg",a@x\n',
             "csv/2.csv": "username,first_name,last_name,email\r\nc,C,D,c@x\r\n"}
    got = sorted(tuple(r)[2:] for r in parse_csv_objects(store(spark, {k: v.encode() for k, v in texts.items()})).collect())
    expected = []
    for text in texts.values():
        for rec in list(csv.reader(io.StringIO(text)))[1:]:
            if rec:
                expected.append(tuple(x if x != "" else None for x in rec))
    assert got == sorted(expected)


def test_read_json_objects_whole_documents(spark):
    # Made-up documents: object over lines, array, scalars, JSON null, malformed and empty.
    docs = {"a.json": b'{\n "b": [1, 2],\n "a": "Zo\xc3\xab"\n}', "b.json": b"[1, 2]", "c.json": b"7", "d.json": b'"t"',
            "e.json": b"null", "f.json": b"{bad", "g.json": b"", "h.csv": b"x"}
    rows = {r.object_key: r for r in read_json_objects(store(spark, docs), "landing").collect()}
    assert set(rows) == {k for k in docs if k.endswith(".json")}
    for key in ("a.json", "b.json", "c.json", "d.json", "e.json"):
        assert rows[key].valid and json.loads(rows[key].doc.toJson()) == json.loads(docs[key])
    assert not rows["f.json"].valid and rows["f.json"].doc is None and not rows["g.json"].valid


def test_scan_store_names_buckets_and_keys(spark, tmp_path):
    from tidelake.sources.objects import scan_store

    for name, data in {"landing/a/b.json": b"{}", "landing/c.csv": b"x,y\n", "exports/d.json": b"[1]"}.items():
        target = tmp_path / "store" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)
    rows = sorted((r.bucket, r.object_key, r.size, bytes(r.content)) for r in scan_store(spark, str(tmp_path / "store")).collect())
    assert rows == [("exports", "d.json", 3, b"[1]"), ("landing", "a/b.json", 2, b"{}"), ("landing", "c.csv", 4, b"x,y\n")]


def test_list_objects_top_level_and_declared_schema(spark):
    from tidelake.sources.objects import list_objects

    objs = store(spark, {"a.json": b'{"n": 1}', "dir/b.json": b'{"n": 2}'})
    assert [r.object_key for r in list_objects(objs, "landing", recursive=False).collect()] == ["a.json"]
    assert list_objects(objs, "missing").count() == 0
    parsed = read_json_objects(objs, "landing", schema="n int").select("object_key", "parsed.n").collect()
    assert sorted((r.object_key, r.n) for r in parsed) == [("a.json", 1), ("dir/b.json", 2)]


def test_json_schema_profile_merges_types(spark, tmp_path):
    from tidelake.plans.objects import json_schema_profile

    # Made-up documents: a field that is a number in one and a string in another, nesting, bad JSON.
    docs = {"a.json": b'{"n": 1, "p": {"x": "a"}, "t": [{"k": 1}, {"k": 2}]}',
            "b.json": b'{"n": "two", "p": {"x": "b", "y": true}}', "c.json": b"{bad"}
    rows = [("landing", k, len(v), dt.datetime(2026, 3, 2), v) for k, v in docs.items()]
    schema = "bucket string, object_key string, size long, modified_at timestamp, content binary"
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "bucket_objects.parquet"))
    got = {r.path: (r.type, r.documents) for r in json_schema_profile(spark, str(folder)).collect()}
    assert got["$.n"] == ("VARIANT", 2)  # a number in one document, a string in the other
    assert got["$.p.x"] == ("STRING", 2)
    assert got["$.p.y"] == ("BOOLEAN", 1)
    assert got["$"][1] == 2
    assert got["$.t[]"][1] == 1 and got["$.t[].k"] == ("BIGINT", 1)


def test_routing_jobs_with_nothing_to_quarantine(spark, tmp_path):
    from tidelake.plans.contacts import contacts_validation, corrupt_payload_quarantine
    from tidelake.sources.topics import ENVELOPE

    folder = tmp_path / "tables"
    # Made-up clean inputs: one valid contact record and one readable contact message.
    records = spark.createDataFrame([("a", "A", "B", "a@x.nl", "2026-03-02 10:00:00")],
                                    "username string, first_name string, last_name string, email string, "
                                    "date_created string")
    records.write.parquet(str(folder / "contacts.parquet"))
    payload = b'{"username": "a", "date_created": "2026-03-02 10:00:00"}'
    messages = spark.createDataFrame([(None, payload, "contacts.v1", 0, 1, dt.datetime(2026, 3, 2), 0)], ENVELOPE)
    messages.write.parquet(str(folder / "topic_messages.parquet"))
    assert [r.reason for r in contacts_validation(spark, str(folder)).collect()] == [None]
    assert corrupt_payload_quarantine(spark, str(folder)).count() == 0


def test_overwrite_refuses_its_own_input(spark, tmp_path):
    from tidelake.sinks.files import overwrite_table

    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        overwrite_table(spark.read.parquet(path).filter("id > 1"), path)
    assert spark.read.parquet(path).count() == 5


def test_vacuum_deletes_only_listed_files_in_its_own_folder(spark, tmp_path):
    table = tmp_path / "owned" / "t"
    table.mkdir(parents=True)
    for name in ("old.parquet", "live.parquet"):
        (table / name).write_bytes(b"x")
    files = spark.createDataFrame([
        (f"file://{table}/old.parquet", str(table), 1, T0 - dt.timedelta(days=30), 1, T0 - dt.timedelta(days=20)),
        (f"file://{table}/live.parquet", str(table), 1, T0 - dt.timedelta(days=30), 2, None),
    ], "path string, table_path string, length long, modified_at timestamp, added_version long, retired_at timestamp")
    listed = vacuum_files(files, T0, 168, dry_run=False, owned_root=str(tmp_path / "owned"))
    assert [r.path for r in listed.collect()] == [f"file://{table}/old.parquet"]
    assert not (table / "old.parquet").exists() and (table / "live.parquet").exists()
    with pytest.raises(ValueError):
        vacuum_files(files, T0, 168, dry_run=False, owned_root=str(tmp_path / "elsewhere"))


def test_write_once_and_overwrite_sinks(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from tidelake.sinks.files import create_parquet, overwrite_parquet

    path = str(tmp_path / "raw")
    create_parquet(spark.range(3), path)
    with pytest.raises(AnalysisException):
        create_parquet(spark.range(4), path)
    overwrite_parquet(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7


def test_loads_are_appended_without_a_job_for_each(spark, tmp_path):
    def append(loads: int, name: str) -> tuple[int, list]:
        rows = spark.range(4 * loads).select((F.col("id") % loads).alias("load_id"), F.lit("a").alias("name"))
        spark.sparkContext.setJobGroup(name, name)
        found = append_loads(rows, str(tmp_path / "people"), str(tmp_path / name)).orderBy("load_id").collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), [tuple(r) for r in found]

    few, report = append(3, "few")
    assert report == [(0, 4, 4), (1, 4, 8), (2, 4, 12)]
    many, report = append(40, "many")
    assert report[:4] == [(0, 8, 8), (1, 8, 16), (2, 8, 24), (3, 4, 28)] and len(report) == 40
    assert many < few + 20
