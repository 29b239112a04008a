"""Jobs over the offsets that consumer groups have committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.running import running_aggregate
from tidelake.plans.contacts import topic_source
from tidelake.session import use_utc
from tidelake.sources.files import table
from tidelake.sources.topics import read_topic


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind, for every partition of the topics it reads.

    The latest commit of a partition counts, even after a higher one. ``lag`` is the distance in offsets;
    offsets have gaps, so ``messages_behind`` counts the messages themselves. Commits take their place among
    the messages of their partition and read off a chunked running count, so no message is joined with
    every group.
    """
    use_utc(spark)
    commits = table(spark, tables_dir, "group_offsets")
    messages = read_topic(spark, topic_source(tables_dir)).select("topic", "partition", "offset")
    keys = ["topic", "partition"]
    current = commits.groupBy("group_id", *keys).agg(F.max(F.struct("committed_at", "committed_offset")).alias("c"))
    current = current.select("group_id", *keys, "c.committed_offset", "c.committed_at")
    held = messages.groupBy(*keys).agg(F.max("offset").alias("newest_offset"), F.count(F.lit(1)).alias("messages"))

    # A commit stands before the message of its own offset, which is the next one to read.
    places = messages.select(F.lit(None).cast("string").alias("group_id"), *keys, (F.col("offset") * 2 + 1).alias("place"), F.lit(1).alias("message"))
    marks = current.filter(F.col("committed_offset").isNotNull()).select("group_id", *keys, (F.col("committed_offset") * 2).alias("place"), F.lit(0).alias("message"))
    counted = running_aggregate(places.unionByName(marks), keys, "place", "message", "sum", output="consumed")
    consumed = counted.filter(F.col("message") == 0).select("group_id", *keys, "consumed")

    partitions = commits.select(*keys).union(held.select(*keys)).distinct()
    wanted = commits.select("group_id", "topic").distinct().join(partitions, "topic")
    found = wanted.join(current, ["group_id", *keys], "left").join(held, keys, "left").join(consumed, ["group_id", *keys], "left")
    distance = F.col("newest_offset") + 1 - F.col("committed_offset")
    return found.select(
        "group_id", *keys, "committed_offset", "committed_at", "newest_offset",
        F.when(distance < 0, F.lit(0)).otherwise(distance).cast("bigint").alias("lag"),
        (F.coalesce("messages", F.lit(0)) - F.coalesce("consumed", F.lit(0))).cast("bigint").alias("messages_behind"),
    )


# Reference SQL (DuckDB) over the committed offsets and the topic envelopes.
CONSUMER_GROUP_LAG_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) AS rn FROM group_offsets) WHERE rn = 1),
p AS (SELECT topic, "partition" FROM group_offsets UNION SELECT topic, "partition" FROM topic_messages),
w AS (SELECT DISTINCT g.group_id, p.topic, p."partition" FROM group_offsets g JOIN p USING (topic))
SELECT w.group_id, w.topic, w."partition", any_value(c.committed_offset) AS committed_offset, any_value(c.committed_at) AS committed_at,
       max(m."offset") AS newest_offset,
       CASE WHEN max(m."offset") IS NOT NULL AND any_value(c.committed_offset) IS NOT NULL
            THEN greatest(0, max(m."offset") + 1 - any_value(c.committed_offset)) END AS lag,
       count(m."offset") FILTER (WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset) AS messages_behind
FROM w LEFT JOIN cur c ON (c.group_id, c.topic, c."partition") = (w.group_id, w.topic, w."partition")
LEFT JOIN topic_messages m ON m.topic = w.topic AND m."partition" = w."partition"
GROUP BY w.group_id, w.topic, w."partition"
"""
