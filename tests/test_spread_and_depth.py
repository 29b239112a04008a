"""Running aggregates with far apart keys, profiles of deep documents, and standings and lag on small rows."""

from pyspark.sql import functions as F

from tidelake.operators import running
from tidelake.plans import consumers, matches, objects


def test_keys_with_far_apart_orders_each_spread_over_chunks(spark, monkeypatch):
    rows = [("a", i, i % 7) for i in range(400)] + [("b", 10**9 + i, i % 5) for i in range(400)] + [(None, 3, 1), (None, 4, 2)]
    chunks = {}
    joined = running.with_summary

    def watched(left, summary, keys):
        if "__chunk" in keys:
            chunks.update({r[keys[0]]: r["n"] for r in summary.groupBy(keys[0]).agg(F.count("*").alias("n")).collect()})
        return joined(left, summary, keys)

    monkeypatch.setattr(running, "with_summary", watched)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    found = {(r["k"], r["o"]): r["total"] for r in running.running_aggregate(df, ["k"], "o", "v", output="total", chunks=20).collect()}
    totals, expected = {}, {}
    for k, o, v in rows:
        totals[k] = expected[k, o] = totals.get(k, 0) + v
    assert found == expected
    assert chunks["a"] == chunks["b"] == 20


def test_schema_profile_reaches_every_level(spark, tmp_path):
    doc = '{"a":{"b":[{"c":{"d":{"e":{"f":1}}}}]},"text":"}}]\\\\\\" {["}'
    rows = [("landing", "x.json", len(doc), None, bytearray(doc.encode()))]
    spark.createDataFrame(rows, "bucket string, object_key string, size long, modified_at timestamp, content binary") \
        .write.parquet(str(tmp_path / "bucket_objects.parquet"))
    paths = {r["path"] for r in objects.json_schema_profile(spark, str(tmp_path)).collect()}
    assert paths == {"$", "$.text", "$.a", "$.a.b", "$.a.b[]", "$.a.b[].c", "$.a.b[].c.d", "$.a.b[].c.d.e", "$.a.b[].c.d.e.f"}


def test_schema_profile_of_200_levels(spark, tmp_path):
    """Made-up documents: one nested 200 deep, in objects and arrays by turns, and a flat one."""
    deep = '{"a":[' * 100 + "1" + "]}" * 100
    rows = [("landing", f"{i}.json", 0, None, bytearray(d.encode())) for i, d in enumerate([deep, '{"a":"x"}'])]
    spark.createDataFrame(rows, "bucket string, object_key string, size long, modified_at timestamp, content binary") \
        .write.parquet(str(tmp_path / "bucket_objects.parquet"))
    found = {r["path"]: r["documents"] for r in objects.json_schema_profile(spark, str(tmp_path)).collect()}
    assert len(found) == 201 and found["$"] == found["$.a"] == 2 and found["$" + ".a[]" * 100] == 1


def test_standings_count_each_match_once_and_share_ranks(spark, tmp_path):
    games = [("1", "1990", "Group A", "X", "2", "1", "Y"), ("1", "1990", "Group A", "X", "2", "1", "Y"),
             ("2", "1990", "Group A", "Z", "0", "0", "W"), ("3", "1990", "Final", "X", "9", "0", "Z"), ("4", "1990", "Group A", "X", "?", "0", "Z")]
    columns = "match_id string, year string, stage string, home_team string, home_goals string, away_goals string, away_team string"
    spark.createDataFrame(games, columns).write.parquet(str(tmp_path / "match_results.parquet"))
    found = {r["team"]: (r["points"], r["goals_for"], r["rank"]) for r in matches.group_standings(spark, str(tmp_path)).collect()}
    assert found == {"X": (3, 2, 1), "Z": (1, 0, 2), "W": (1, 0, 2), "Y": (0, 1, 4)}


def test_lag_counts_messages_and_keeps_uncommitted_partitions(spark, tmp_path):
    spark.sql("""SELECT * FROM VALUES ('g', 't', 0, 9L, timestamp'2026-01-01'), ('g', 't', 0, 5L, timestamp'2026-01-02')
                 AS v(group_id, topic, partition, committed_offset, committed_at)""").write.parquet(str(tmp_path / "group_offsets.parquet"))
    spark.sql("""SELECT CAST(NULL AS BINARY) key, CAST(NULL AS BINARY) value, 't' topic, p partition, o offset,
                 timestamp'2026-01-01' timestamp, 0 timestampType
                 FROM VALUES (0, 1L), (0, 5L), (0, 9L), (1, 0L), (1, 7L) AS v(p, o)""").write.parquet(str(tmp_path / "topic_messages.parquet"))
    found = {r["partition"]: (r["committed_offset"], r["newest_offset"], r["lag"], r["messages_behind"])
             for r in consumers.consumer_group_lag(spark, str(tmp_path)).collect()}
    assert found == {0: (5, 9, 5, 2), 1: (None, 7, None, 2)}
