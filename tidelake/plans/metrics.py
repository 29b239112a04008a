"""Monitoring jobs over scraped container metrics: instant totals, alert rules, rollups and health.

Memory is a gauge (``container_memory_usage_bytes``); CPU is a cumulative counter
(``container_cpu_usage_seconds_total``) that can reset. Rules are evaluated every 5 s, each series
giving its latest sample within 5 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators import metrics as M
from tidelake.operators.ordering import top_k
from tidelake.operators.sketches import approx_distinct
from tidelake.session import use_utc
from tidelake.sources.files import table

MEMORY = "container_memory_usage_bytes"
CPU = "container_cpu_usage_seconds_total"
STEP_SECONDS = 5
LOOKBACK_SECONDS = 300
# High-memory rule: total memory above 1 held for one minute.
TOTAL_THRESHOLD = 1.0
HOLD_SECONDS = 60
# Per-container rule: one container above 2,000,000,000 bytes for a minute.
CONTAINER_THRESHOLD = 2_000_000_000.0


def _samples(spark: SparkSession, tables_dir: str, metric: str | None = None) -> DataFrame:
    use_utc(spark)
    df = table(spark, tables_dir, "metric_samples")
    return df if metric is None else df.filter(F.col("metric") == metric)


def memory_total_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total container memory at each 5 s tick and the number of contributing series."""
    mem = _samples(spark, tables_dir, MEMORY).select("series", "ts", "value")
    return M.metric_total(mem, STEP_SECONDS, LOOKBACK_SECONDS).select("tick", "total", "series")


def memory_total_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container memory per namespace at each 5 s tick."""
    mem = _samples(spark, tables_dir, MEMORY).select("series", "namespace", "ts", "value")
    return M.metric_total(mem, STEP_SECONDS, LOOKBACK_SECONDS, by=("namespace",)) \
        .select("tick", "namespace", "total", "series")


def _memory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    mem = _samples(spark, tables_dir, MEMORY).select("series", "ts", "value")
    return M.metric_total(mem, STEP_SECONDS, LOOKBACK_SECONDS)


def memory_alert_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of the high-memory rule at each tick where the total is above the threshold."""
    return M.sustained_alert(_memory_totals(spark, tables_dir), TOTAL_THRESHOLD, HOLD_SECONDS, STEP_SECONDS) \
        .select("tick", "total", "state", "active_since")


def memory_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per episode of the high-memory rule: start, end, whether and when it fired, peak."""
    runs = M.alert_runs(_memory_totals(spark, tables_dir), "total", TOTAL_THRESHOLD, STEP_SECONDS)
    return M.alert_episodes(runs, "total", HOLD_SECONDS, peak="peak_total")


def pod_memory_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of one container's memory staying above the per-container threshold, per series."""
    mem = _samples(spark, tables_dir, MEMORY).select(
        "series", "ts", "value",
        M.series_label("namespace", "namespace").alias("namespace"), M.series_label("pod", "pod").alias("pod"),
    )
    deduped = M.dedupe_samples(mem, carry=("namespace", "pod"))
    contributions = M.series_ticks(deduped, STEP_SECONDS, LOOKBACK_SECONDS, carry=("namespace", "pod"))
    runs = M.alert_runs(contributions, "value", CONTAINER_THRESHOLD, STEP_SECONDS, by=("series",))
    episodes = runs.groupBy("series", "active_since").agg(
        F.min("namespace").alias("namespace"), F.min("pod").alias("pod"),
        F.max("tick").alias("last_tick"), F.max("value").alias("peak"),
    )
    fired = (F.unix_micros("last_tick") - F.unix_micros("active_since")) >= HOLD_SECONDS * M.MICROS
    return episodes.select("series", "namespace", "pod", "active_since", "last_tick", fired.alias("fired"), "peak")


def metric_rollup_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series downsampled to one-minute count, min, max, mean and last value, so long-range
    dashboards read minutes instead of raw scrapes."""
    return M.rollup(_samples(spark, tables_dir).select("series", "ts", "value"), "minute")


def metric_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of container memory per namespace and hour."""
    mem = _samples(spark, tables_dir, MEMORY).select("series", "namespace", "ts", "value")
    deduped = M.dedupe_samples(mem, carry=("namespace",))
    return M.quantiles(deduped, [F.col("namespace"), F.date_trunc("hour", "ts").alias("hour")])


def cpu_usage_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute increase and rate of CPU-seconds counters per series, resets handled."""
    cpu = _samples(spark, tables_dir, CPU).select("series", "ts", "value")
    return M.counter_increase(cpu, "minute", 60).select("series", "minute", "increase", "rate")


def top_memory_pods(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pods with the highest peak memory per namespace and UTC day."""
    mem = _samples(spark, tables_dir, MEMORY)
    peaks = mem.groupBy(F.to_date("ts").alias("day"), "namespace", "pod").agg(F.max("value").alias("peak"))
    ranked = top_k(peaks, k, [F.desc("peak"), F.asc("pod")], ["day", "namespace"])
    return ranked.select("day", "namespace", "rank", "pod", "peak")


def scrape_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: rows, distinct samples, repeats, missed scrapes (gaps over 7.5 s) and time span."""
    return M.scrape_gaps(_samples(spark, tables_dir).select("series", "ts"), 7.5)


def series_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per namespace and hour (HLL sketches)."""
    df = _samples(spark, tables_dir).select("namespace", "series", "ts")
    return df.groupBy("namespace", F.date_trunc("hour", "ts").alias("hour")).agg(
        approx_distinct("series").alias("approx_series")
    )


def series_staleness(spark: SparkSession, tables_dir: str, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Per series: samples, last sample time, and whether it stopped reporting.

    A series is stale when its last sample is more than the lookback before the newest sample of
    the table, i.e. it no longer contributes to the instant totals at the end of the data.
    """
    df = _samples(spark, tables_dir).select("series", "ts")
    per_series = df.groupBy("series").agg(F.count(F.lit(1)).alias("samples"), F.max("ts").alias("last_ts"))
    newest = per_series.select(F.max("last_ts")).scalar()
    behind = (F.unix_micros(newest) - F.unix_micros("last_ts")) / F.lit(float(M.MICROS))
    return per_series.select("series", "samples", "last_ts", behind.alias("seconds_behind"),
                             (behind > lookback_seconds).alias("stale"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Tick values are stated by brute force: every tick between the first
# sample and the last one plus the lookback is joined to the samples in its window (t - 300 s, t].
# ---------------------------------------------------------------------------------------------

# Per (tick, series): the latest memory sample in the lookback window (a CTE named contributions).
MEMORY_CONTRIBUTIONS_SQL = """
s AS (SELECT series, ts, max(value) AS value, min(namespace) AS namespace,
             min(coalesce(nullif(regexp_extract(series, 'namespace="([^"]*)"', 1), ''), namespace)) AS ns_label,
             min(coalesce(nullif(regexp_extract(series, 'pod="([^"]*)"', 1), ''), pod)) AS pod
      FROM metric_samples WHERE metric = 'container_memory_usage_bytes' GROUP BY series, ts),
ticks AS (SELECT unnest(range(CAST(ceil(epoch_us(min(ts)) / 5000000.0) AS BIGINT) * 5000000,
                              epoch_us(max(ts)) + 300000000, 5000000)) AS t FROM s),
contributions AS (
  SELECT ticks.t, s.series, arg_max(s.namespace, s.ts) AS namespace, arg_max(s.ns_label, s.ts) AS ns_label,
         arg_max(s.pod, s.ts) AS pod,
         arg_max(s.value, s.ts) AS value
  FROM ticks JOIN s ON epoch_us(s.ts) <= ticks.t AND epoch_us(s.ts) > ticks.t - 300000000
  GROUP BY ticks.t, s.series
)"""

MEMORY_TOTAL_PER_TICK_SQL = f"""
WITH {MEMORY_CONTRIBUTIONS_SQL}
SELECT make_timestamp(t) AS tick, sum(value) AS total, count(*) AS series FROM contributions GROUP BY t
"""

MEMORY_TOTAL_BY_NAMESPACE_SQL = f"""
WITH {MEMORY_CONTRIBUTIONS_SQL}
SELECT make_timestamp(t) AS tick, namespace, sum(value) AS total, count(*) AS series FROM contributions GROUP BY t, namespace
"""

# Runs of ticks above the threshold: a tick starts a run unless the tick 5 s before is above too.
MEMORY_RUNS_SQL = f"""
{MEMORY_CONTRIBUTIONS_SQL},
totals AS (SELECT t, sum(value) AS total FROM contributions GROUP BY t),
above AS (SELECT t, total, CASE WHEN lag(t) OVER (ORDER BY t) = t - 5000000 THEN 0 ELSE 1 END AS starts
          FROM totals WHERE total > 1),
grouped AS (SELECT *, sum(starts) OVER (ORDER BY t) AS run FROM above),
runs AS (SELECT *, min(t) OVER (PARTITION BY run) AS a FROM grouped)"""

MEMORY_ALERT_STATES_SQL = f"""
WITH {MEMORY_RUNS_SQL}
SELECT make_timestamp(t) AS tick, total, CASE WHEN t - a < 60000000 THEN 'pending' ELSE 'firing' END AS state,
       make_timestamp(a) AS active_since
FROM runs
"""

MEMORY_ALERT_EPISODES_SQL = f"""
WITH {MEMORY_RUNS_SQL}
SELECT make_timestamp(a) AS active_since, make_timestamp(max(t)) AS last_tick, max(t) - a >= 60000000 AS fired,
       CASE WHEN max(t) - a >= 60000000 THEN make_timestamp(a + 60000000) END AS fired_at,
       count(*) AS ticks, max(total) AS peak_total
FROM runs GROUP BY a
"""

POD_MEMORY_ALERTS_SQL = f"""
WITH {MEMORY_CONTRIBUTIONS_SQL},
above AS (SELECT series, ns_label AS namespace, pod, t, value,
            CASE WHEN lag(t) OVER (PARTITION BY series ORDER BY t) = t - 5000000 THEN 0 ELSE 1 END AS starts
          FROM contributions WHERE value > 2000000000),
grouped AS (SELECT *, sum(starts) OVER (PARTITION BY series ORDER BY t) AS run FROM above)
SELECT series, min(namespace) AS namespace, min(pod) AS pod, make_timestamp(min(t)) AS active_since,
       make_timestamp(max(t)) AS last_tick, max(t) - min(t) >= 60000000 AS fired, max(value) AS peak
FROM grouped GROUP BY series, run
"""

METRIC_ROLLUP_1M_SQL = """
WITH s AS (SELECT series, ts, max(value) AS value FROM metric_samples GROUP BY series, ts)
SELECT series, date_trunc('minute', ts) AS minute, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_max(value, ts) AS last_value
FROM s GROUP BY ALL
"""

CPU_USAGE_RATE_SQL = """
WITH s AS (SELECT series, ts, max(value) AS value FROM metric_samples
           WHERE metric = 'container_cpu_usage_seconds_total' GROUP BY series, ts),
p AS (SELECT series, ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev FROM s)
SELECT series, date_trunc('minute', ts) AS minute,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) / 60 AS rate
FROM p WHERE prev IS NOT NULL GROUP BY ALL
"""

TOP_MEMORY_PODS_SQL = """
WITH peaks AS (SELECT CAST(ts AS DATE) AS day, namespace, pod, max(value) AS peak FROM metric_samples
               WHERE metric = 'container_memory_usage_bytes' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, namespace ORDER BY peak DESC, pod) AS INTEGER) AS rank FROM peaks)
SELECT day, namespace, rank, pod, peak FROM r WHERE rank <= 10
"""

SCRAPE_HEALTH_SQL = """
WITH d AS (SELECT series, ts, count(*) AS n FROM metric_samples GROUP BY series, ts),
g AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series ORDER BY ts)) AS delta FROM d)
SELECT series, sum(n) AS rows, count(*) AS samples, sum(n) - count(*) AS repeated,
       count(*) FILTER (WHERE delta > 7500000) AS gaps, min(ts) AS first_ts, max(ts) AS last_ts
FROM g GROUP BY series
"""

SERIES_STALENESS_SQL = """
WITH p AS (SELECT series, count(*) AS samples, max(ts) AS last_ts FROM metric_samples GROUP BY series)
SELECT series, samples, last_ts, (epoch_us((SELECT max(last_ts) FROM p)) - epoch_us(last_ts)) / 1e6 AS seconds_behind,
       (epoch_us((SELECT max(last_ts) FROM p)) - epoch_us(last_ts)) / 1e6 > 300 AS stale
FROM p
"""
