"""Metric time-series evaluation: instant sums at evaluation ticks, alert runs, rollups and rates.

Samples are rows ``(series, ts, value)`` plus label columns. The evaluation model is the usual
one for scraped gauges: at tick ``t`` (a whole multiple of ``step`` since the epoch) a series
contributes its latest sample with ``t - lookback < ts <= t``.

Plan shape: samples are shuffled once by ``series`` (repeated samples are collapsed and each
sample's successor found in that one partitioning), each sample is expanded to the ticks it is
the latest for (at most ``lookback / step`` ticks), and the per-tick sums are a partial-then-final
aggregation keyed by tick. The number of ticks grows with the time span, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.running import with_summary

MICROS = 1_000_000
#: Ticks whose runs are found together in one task.
STRETCH_TICKS = 10_000


def dedupe_samples(samples: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (series, ts): repeated samples count once, with their greatest value.

    A series is identified by its ``series`` text alone. ``carry`` names label columns to keep;
    should repeated rows disagree on them, the least value is kept. The data is partitioned by
    ``series`` first, so later per-series windows reuse this shuffle.
    """
    return (
        samples.repartition("series")
        .groupBy("series", "ts")
        .agg(F.max("value").alias("value"), *[F.min(c).alias(c) for c in carry])
    )


def series_label(name: str, fallback: str | None = None) -> Column:
    """A label's value from the series text (``metric{a="x",b="y"}``), else the ``fallback`` column."""
    parsed = F.regexp_extract(F.col("series"), name + r'="([^"]*)"', 1)
    value = F.when(parsed != "", parsed)
    return F.coalesce(value, F.col(fallback)) if fallback else value


def series_ticks(samples: DataFrame, step_seconds: int = 5, lookback_seconds: int = 300,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """``(series, tick, value, *carry)``: the value each series contributes at each tick.

    A sample at ``ts`` is the series' latest for ticks in ``[ts, min(next_ts, ts + lookback))``;
    ``samples`` must already hold one row per (series, ts) (see :func:`dedupe_samples`).
    """
    step = step_seconds * MICROS
    w = Window.partitionBy("series").orderBy("ts")
    ts = F.unix_micros(F.col("ts"))
    nxt = F.unix_micros(F.lead("ts").over(w))
    end = F.least(F.coalesce(nxt, ts + lookback_seconds * MICROS), ts + lookback_seconds * MICROS)
    # Integer arithmetic on microseconds: the first tick at or after ts, the last tick before end.
    step_col = F.lit(step).cast("bigint")
    first = ts + F.pmod(-ts, step_col)
    last = (end - 1) - F.pmod(end - 1, step_col)
    spans = samples.select("series", "value", *carry, first.alias("__first"), last.alias("__last"))
    ticks = spans.filter(F.col("__first") <= F.col("__last")).select(
        "series", "value", *carry,
        F.explode(F.sequence("__first", "__last", F.lit(step).cast("bigint"))).alias("__tick"),
    )
    return ticks.select("series", F.timestamp_micros("__tick").alias("tick"), "value", *carry)


def metric_total(samples: DataFrame, step_seconds: int = 5, lookback_seconds: int = 300,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Sum across series at each tick, each series giving its latest sample within the lookback.

    Output: ``tick, *by, total, series`` (series counts the contributing series); only ticks where
    at least one series contributes appear.
    """
    deduped = dedupe_samples(samples, carry=by)
    contributions = series_ticks(deduped, step_seconds, lookback_seconds, carry=by)
    return contributions.groupBy("tick", *by).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("series")
    )


def alert_runs(values: DataFrame, value: str, threshold: float, step_seconds: int = 5,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Ticks with ``value > threshold`` and the first tick of the run each belongs to (``active_since``).

    A run is a maximal sequence of ticks ``step`` apart that are all above the threshold; a missing tick or
    one at or below it ends the run. Time is cut into stretches of ``STRETCH_TICKS``, each with a task of its
    own. A summary per stretch tells whether its first run goes on from the stretch before and since when its
    last run is open, so a run of any length spreads over as many tasks as it has stretches.
    """
    step = step_seconds * MICROS
    above = values.filter(F.col(value) > F.lit(threshold))
    above = above.withColumn("__stretch", F.floor(F.unix_micros("tick") / F.lit(step * STRETCH_TICKS)))
    inside = Window.partitionBy(*by, "__stretch").orderBy("tick")
    follows = F.coalesce(F.unix_micros("tick") - F.unix_micros(F.lag("tick").over(inside)) == step, F.lit(False))
    local = above.withColumn("__start", F.when(~follows, F.col("tick"))).withColumn("__since", F.max("__start").over(inside)).drop("__start")
    ends = local.groupBy(*by, "__stretch").agg(F.min("tick").alias("__first"), F.max("tick").alias("__last"), F.max("__since").alias("__open"))
    order = Window.partitionBy(*by).orderBy("__stretch")
    goes_on = F.coalesce(F.unix_micros("__first") - F.unix_micros(F.lag("__last").over(order)) == step, F.lit(False))
    ends = ends.withColumn("__goes_on", goes_on)
    # A stretch that is one run from the stretch before to its end opens none of its own.
    opened = F.when(~F.col("__goes_on") | (F.col("__open") != F.col("__first")), F.col("__open"))
    carried = F.last(opened, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(*by, "__stretch", F.when(F.col("__goes_on"), F.col("__first")).alias("__first"), carried.alias("__carried"))
    joined = with_summary(local, ends, [*by, "__stretch"])
    since = F.when(F.col("__since") == F.col("__first"), F.col("__carried")).otherwise(F.col("__since"))
    return joined.withColumn("active_since", since).drop("__stretch", "__since", "__first", "__carried")


def alert_state(tick: Column, active_since: Column, hold_seconds: int) -> Column:
    """'pending' while the run is younger than ``hold``, 'firing' from then on."""
    held = F.unix_micros(tick) - F.unix_micros(active_since)
    return F.when(held < hold_seconds * MICROS, F.lit("pending")).otherwise(F.lit("firing"))


def sustained_alert(totals: DataFrame, threshold: float, hold_seconds: int = 60, step_seconds: int = 5,
                    value: str = "total", by: tuple[str, ...] = ()) -> DataFrame:
    """Per tick above the threshold: ``tick, *by, <value>, state, active_since``."""
    runs = alert_runs(totals, value, threshold, step_seconds, by)
    return runs.select("tick", *by, value, alert_state(F.col("tick"), F.col("active_since"), hold_seconds).alias("state"),
                       "active_since")


def alert_episodes(runs: DataFrame, value: str, hold_seconds: int = 60, by: tuple[str, ...] = (),
                   peak: str = "peak_total") -> DataFrame:
    """One row per run: first and last tick, whether it lasted ``hold`` (fired), tick count, peak."""
    hold = F.make_dt_interval(secs=F.lit(hold_seconds))
    episodes = runs.groupBy(*by, "active_since").agg(
        F.max("tick").alias("last_tick"), F.count(F.lit(1)).alias("ticks"), F.max(value).alias(peak)
    )
    fired = (F.unix_micros("last_tick") - F.unix_micros("active_since")) >= hold_seconds * MICROS
    return episodes.select(
        *by, "active_since", "last_tick", fired.alias("fired"),
        F.when(fired, F.col("active_since") + hold).alias("fired_at"), "ticks", peak,
    )


def rollup(samples: DataFrame, unit: str = "minute") -> DataFrame:
    """Per series and truncated time: samples, min, max, mean and the value at the greatest ts."""
    deduped = dedupe_samples(samples)
    return deduped.groupBy("series", F.date_trunc(unit, "ts").alias(unit)).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max_by("value", "ts").alias("last_value"),
    )


def counter_increase(samples: DataFrame, unit: str = "minute", unit_seconds: int = 60) -> DataFrame:
    """Increase of cumulative counters per series and time unit, handling counter resets.

    For consecutive samples (a, b) the increase is ``b - a``, or ``b`` when the counter went down
    (it restarted from zero in between); it belongs to the unit holding b. Nothing is extrapolated.
    """
    deduped = dedupe_samples(samples)
    w = Window.partitionBy("series").orderBy("ts")
    prev = F.lag("value").over(w)
    pairs = deduped.select("series", "ts", "value", prev.alias("prev")).filter(F.col("prev").isNotNull())
    inc = F.when(F.col("value") >= F.col("prev"), F.col("value") - F.col("prev")).otherwise(F.col("value"))
    out = pairs.groupBy("series", F.date_trunc(unit, "ts").alias(unit)).agg(F.sum(inc).alias("increase"))
    return out.withColumn("rate", F.col("increase") / F.lit(float(unit_seconds)))


def quantiles(samples: DataFrame, by: list[Column], probabilities: tuple[float, ...] = (0.5, 0.95, 0.99),
              names: tuple[str, ...] = ("p50", "p95", "p99"), accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group (Greenwald-Khanna summaries, mergeable).

    Each reported value is one of the group's values, with rank error at most ``1 / accuracy``.
    """
    q = F.percentile_approx("value", list(probabilities), accuracy)
    agg = samples.groupBy(*by).agg(F.count(F.lit(1)).alias("samples"), q.alias("__q"))
    keys = [c for c in agg.columns if c not in ("samples", "__q")]
    return agg.select(*keys, "samples", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def scrape_gaps(samples: DataFrame, gap_seconds: float = 7.5) -> DataFrame:
    """Per series: rows, distinct timestamps, repeats, gaps longer than ``gap_seconds``, time span."""
    per_ts = samples.repartition("series").groupBy("series", "ts").agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.partitionBy("series").orderBy("ts")
    delta = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    marked = per_ts.withColumn("__gap", (delta > F.lit(int(gap_seconds * MICROS))).cast("int"))
    return marked.groupBy("series").agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("samples"),
        (F.sum("__rows") - F.count(F.lit(1))).alias("repeated"),
        F.coalesce(F.sum("__gap"), F.lit(0)).cast("bigint").alias("gaps"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
