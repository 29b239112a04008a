"""Jobs over pod listings: expiry for clean-up, the driver to follow, readiness, phase counts, lifecycles.

A listing is the set of ``pods`` rows sharing ``listed_at``; a pod is listed many times as it moves
Pending -> Running -> Succeeded or Failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.operators.ordering import latest_matching
from tidelake.operators.states import all_in_state_expr as all_running_expr
from tidelake.operators.transforms import filter_expired
from tidelake.session import new_work_dir, use_utc
from tidelake.sources.files import table

JOB_NAMESPACE = "spark-jobs"
FINISHED_PHASES = ("Failed", "Succeeded")
# Later phases win when one listing shows a pod in two phases; Succeeded and Failed rank equal.
PHASE_RANK = {"Unknown": 1, "Pending": 2, "Running": 3, "Succeeded": 4, "Failed": 4}


def _pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "pods").select(
        "listed_at",
        F.col("metadata.namespace").alias("namespace"),
        F.col("metadata.name").alias("name"),
        F.col("metadata.creationTimestamp").alias("creation"),
        F.col("status.phase").alias("phase"),
    )


def iso_utc(text: F.Column) -> F.Column:
    """ISO 8601 text in UTC ('2026-03-02T01:08:11Z') as a timestamp; null when unreadable."""
    return text.try_cast("timestamp")


def pod_restart_loops(spark: SparkSession, tables_dir: str, most: int = 3, span_seconds: int = 3600) -> DataFrame:
    """Pods that fell back from Running to Pending or Failed more than ``most`` times within ``span_seconds``.

    Events are taken in the order of their resource version, each once; those without a known phase are
    passed over.
    """
    use_utc(spark)
    pod = ["namespace", "name"]
    events = table(spark, tables_dir, "pod_events").filter(F.col("phase") != "Unknown")
    events = events.repartition(*pod).dropDuplicates([*pod, "resource_version"])
    before = F.lag("phase").over(Window.partitionBy(*pod).orderBy("resource_version"))
    setbacks = events.withColumn("before", before).filter((F.col("before") == "Running") & F.col("phase").isin("Pending", "Failed"))
    recent = Window.partitionBy(*pod).orderBy(F.unix_micros("seen_at")).rangeBetween(-span_seconds * 1_000_000, 0)
    counted = setbacks.withColumn("in_span", F.count(F.lit(1)).over(recent))
    return counted.groupBy(*pod).agg(
        F.count(F.lit(1)).alias("setbacks"), F.max("in_span").alias("most_in_hour"),
        F.min(F.when(F.col("in_span") > most, F.col("seen_at"))).alias("first_loop_at"),
    ).filter(F.col("most_in_hour") > most)


def expired_pods(spark: SparkSession, tables_dir: str, namespace: str = JOB_NAMESPACE,
                 as_of: str = "2026-03-16 00:00:00", ttl_seconds: int = 86_400, out: str | None = None) -> DataFrame:
    """Finished pods of ``namespace`` created more than ``ttl_seconds`` before ``as_of``, for deletion.

    Writes the deletion list, one folder of pod names per namespace (``namespace=<ns>/``, one
    name per line, never gathered into one row), and returns one row per pod with its creation
    time and the finished phase shown.
    """
    p = _pods(spark, tables_dir).filter(F.col("namespace") == namespace)
    per_pod = p.groupBy("namespace", "name").agg(
        F.min(iso_utc(F.col("creation"))).alias("created"),
        F.max(F.when(F.col("phase").isin(*FINISHED_PHASES), F.col("phase"))).alias("phase"),
    )
    expired = filter_expired(per_pod, "phase", list(FINISHED_PHASES), "created", as_of, ttl_seconds)
    out = new_work_dir(spark, "expired_pods", out)
    expired.select("namespace", "name").write.mode("overwrite").partitionBy("namespace").text(f"{out}/deletions")
    return expired.select("namespace", "name", "created", "phase")


def latest_running_driver(spark: SparkSession, tables_dir: str, namespace: str = JOB_NAMESPACE) -> DataFrame:
    """Per listing, the newest running driver pod of ``namespace`` (by creation text, then name): the
    one whose logs to follow."""
    p = _pods(spark, tables_dir)
    where = (F.col("namespace") == namespace) & (F.col("phase") == "Running") & F.col("name").contains("driver")
    newest = latest_matching(p, where, [F.col("creation").desc_nulls_last(), F.col("name").desc()], ["listed_at"])
    return newest.select("listed_at", "name", F.col("creation").alias("created"))


def namespace_all_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per namespace and listing: are all pods Running (nulls skipped), and how many pods - the
    readiness check that gates deployments."""
    p = _pods(spark, tables_dir)
    return p.groupBy("namespace", "listed_at").agg(
        all_running_expr(F.col("phase"), "Running").alias("all_running"), F.count_distinct("name").alias("pods")
    )


def pod_phase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pods per listing, namespace and phase (a null phase is its own group), for a status dashboard."""
    p = _pods(spark, tables_dir)
    return p.groupBy("listed_at", "namespace", "phase").agg(F.count_distinct("name").alias("pods"))


def _phase_rank(phase: F.Column) -> F.Column:
    """Position of a phase in the lifecycle order; null and unlisted phases rank lowest."""
    ranked = F.when(F.lit(False), F.lit(0))
    for name, r in PHASE_RANK.items():
        ranked = ranked.when(phase == name, F.lit(r))
    return ranked.otherwise(F.lit(0))


def pod_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pod: creation, first and last listing, first time Running, and the phase at the last listing."""
    p = _pods(spark, tables_dir)
    last_state = F.struct(F.col("listed_at"), _phase_rank(F.col("phase")).alias("rank"), F.col("phase"))
    return p.groupBy("namespace", "name").agg(
        F.min(iso_utc(F.col("creation"))).alias("created"),
        F.min("listed_at").alias("first_listed"),
        F.max("listed_at").alias("last_listed"),
        F.min(F.when(F.col("phase") == "Running", F.col("listed_at"))).alias("first_running"),
        F.max(last_state).getField("phase").alias("final_phase"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the pod listing table.
# ---------------------------------------------------------------------------------------------

EXPIRED_PODS_SQL = """
WITH p AS (SELECT metadata.namespace AS namespace, metadata.name AS name,
                  try_cast(metadata.creationTimestamp AS TIMESTAMPTZ) AS c, status.phase AS phase
           FROM pods WHERE metadata.namespace = 'spark-jobs'),
g AS (SELECT namespace, name, min(c) AS created,
             max(CASE WHEN phase IN ('Failed', 'Succeeded') THEN phase END) AS phase
      FROM p GROUP BY namespace, name)
SELECT namespace, name, created, phase FROM g
WHERE phase IS NOT NULL AND created < TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 86400 SECOND
"""

LATEST_RUNNING_DRIVER_SQL = """
WITH r AS (SELECT listed_at, metadata.name AS name, metadata.creationTimestamp AS created,
             row_number() OVER (PARTITION BY listed_at
                                ORDER BY metadata.creationTimestamp DESC NULLS LAST, metadata.name DESC) AS rn
           FROM pods WHERE metadata.namespace = 'spark-jobs' AND status.phase = 'Running'
                     AND contains(metadata.name, 'driver'))
SELECT listed_at, name, created FROM r WHERE rn = 1
"""

NAMESPACE_ALL_RUNNING_SQL = """
SELECT metadata.namespace AS namespace, listed_at, coalesce(bool_and(status.phase = 'Running'), false) AS all_running,
       count(DISTINCT metadata.name) AS pods
FROM pods GROUP BY ALL
"""

POD_PHASE_COUNTS_SQL = """
SELECT listed_at, metadata.namespace AS namespace, status.phase AS phase, count(DISTINCT metadata.name) AS pods
FROM pods GROUP BY ALL
"""

POD_LIFECYCLE_SQL = """
WITH p AS (SELECT metadata.namespace AS namespace, metadata.name AS name, listed_at, status.phase AS phase,
             try_cast(metadata.creationTimestamp AS TIMESTAMPTZ) AS c,
             CASE status.phase WHEN 'Unknown' THEN 1 WHEN 'Pending' THEN 2 WHEN 'Running' THEN 3
                               WHEN 'Succeeded' THEN 4 WHEN 'Failed' THEN 4 ELSE 0 END AS r
           FROM pods)
SELECT namespace, name, min(c) AS created, min(listed_at) AS first_listed, max(listed_at) AS last_listed,
       min(listed_at) FILTER (WHERE phase = 'Running') AS first_running,
       arg_max(phase, epoch_us(listed_at) * 100 + r * 10 + CASE WHEN phase = 'Succeeded' THEN 2 ELSE 0 END
                      + CASE WHEN phase IS NOT NULL THEN 1 ELSE 0 END) AS final_phase
FROM p GROUP BY namespace, name
"""

POD_RESTART_LOOPS_SQL = """
WITH e AS (SELECT DISTINCT ON (namespace, name, resource_version) * FROM pod_events WHERE phase <> 'Unknown'),
b AS (SELECT *, lag(phase) OVER (PARTITION BY namespace, name ORDER BY resource_version) AS before FROM e),
s AS (SELECT namespace, name, seen_at, count(*) OVER (PARTITION BY namespace, name ORDER BY epoch_us(seen_at)
                                                      RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS n
      FROM b WHERE before = 'Running' AND phase IN ('Pending', 'Failed'))
SELECT namespace, name, count(*) AS setbacks, max(n) AS most_in_hour, min(seen_at) FILTER (WHERE n > 3) AS first_loop_at
FROM s GROUP BY namespace, name HAVING max(n) > 3
"""
