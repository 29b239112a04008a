"""Continuous evaluation of a sustained-threshold alert over a stream of metric samples.

The rule adds up, at every tick, the newest sample of each series, and fires when the total stays above a
threshold. As a stream, it runs in three steps whose state lives in Spark's state store, under the query's
checkpoint:

1. per series, samples wait until the watermark has passed them. A timer then hands on what the series
   contributes to the ticks that have become final;
2. an aggregation adds up the contributions per tick;
3. one run, over ticks only, carries on from the last tick: since when the total is above the threshold.

Every final tick is written once and never revised, and a restart goes on from the checkpoint. The ticks
after the watermark can still change. :func:`current_alerts` works them out from the newest samples when it
reads, so the written and the open ticks together equal the evaluation of all samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidelake.operators import metrics as M
from tidelake.streaming.topics import append_stream, read_sink

TICKS = "tick timestamp, total double, active_since timestamp"
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class AlertRule:
    """A threshold on the total over all series, how long it must hold, and how the total is evaluated.

    Samples may arrive ``lateness_seconds`` behind the newest one; later ones no longer count.
    """

    threshold: float
    hold_seconds: int = 60
    step_seconds: int = 5
    lookback_seconds: int = 300
    lateness_seconds: int = 600


def _micros(times: pd.Series) -> np.ndarray:
    return times.to_numpy("datetime64[us]").astype(np.int64)


class SeriesTicks(StatefulProcessor):
    """Hands on a series' values with the ticks they count for, once those are behind the watermark."""

    def __init__(self, rule: AlertRule):
        self.step = rule.step_seconds * M.MICROS
        self.lookback = rule.lookback_seconds * M.MICROS

    def init(self, handle) -> None:
        self.handle = handle
        self.samples = handle.getValueState("samples", "ts array<bigint>, value array<double>, done bigint")

    def _next_tick(self, after: int) -> int:
        """The first tick at or after a time, as a timer's milliseconds."""
        return -(-after // self.step) * self.step // 1000

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ts, value, done = self.samples.get() if self.samples.exists() else ([], [], None)
        parts = [(np.array(ts, np.int64), np.array(value, float))]
        parts += [(_micros(r["ts"]), r["value"].to_numpy(float)) for r in rows]
        ts, value = (np.concatenate(side) for side in zip(*parts, strict=True))
        order = np.lexsort((value, ts))
        last = np.append(np.diff(ts[order]) > 0, True)  # of repeated samples the greatest value counts
        ts, value = ts[order][last], value[order][last]
        self.samples.update((ts.tolist(), value.tolist(), done))
        self.handle.registerTimer(self._next_tick(int(ts[0]) if done is None else max(int(ts[0]), done + 1)))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.samples.exists():
            return
        now = timerValues.getCurrentWatermarkInMs()
        final = now * 1000 // self.step * self.step
        ts, value, done = self.samples.get()
        ts, value = np.array(ts, np.int64), np.array(value, float)
        end = np.minimum(np.append(ts[1:], np.iinfo(np.int64).max), ts + self.lookback)
        from_tick = -(-ts // self.step) * self.step
        if done is not None:
            from_tick = np.maximum(from_tick, done + self.step)
        to_tick = np.minimum((end - 1) // self.step * self.step, final)
        counts = from_tick <= to_tick
        open_still = end > final + self.step if final else np.ones(len(ts), bool)
        if open_still.any():
            self.samples.update((ts[open_still].tolist(), value[open_still].tolist(), final))
            self.handle.registerTimer(self._next_tick(max(final + self.step, int(ts[open_still][0]))))
        else:
            self.samples.clear()
        if counts.any():
            yield pd.DataFrame({
                "evaluated": pd.Timestamp(now, unit="ms"), "first": from_tick[counts], "last": to_tick[counts], "value": value[counts],
            })


class AlertRun(StatefulProcessor):
    """Tells for each tick since when the total has been above the threshold."""

    def __init__(self, rule: AlertRule):
        self.threshold = rule.threshold
        self.step = rule.step_seconds * M.MICROS

    def init(self, handle) -> None:
        self.run = handle.getValueState("run", "since bigint, tick bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ticks = pd.concat(list(rows)).sort_values("tick", ignore_index=True)
        tick, above = _micros(ticks["tick"]), ticks["total"].to_numpy() > self.threshold
        since, before = self.run.get() if self.run.exists() else (None, None)
        goes_on = np.append(since is not None and before == tick[0] - self.step, above[:-1] & (np.diff(tick) == self.step))
        start = np.where(goes_on, np.iinfo(np.int64).min, tick)
        if goes_on[0]:
            start[0] = since
        start = np.maximum.accumulate(start)
        self.run.update((int(start[-1]) if above[-1] else None, int(tick[-1])))
        ticks["active_since"] = pd.Series(start.astype("datetime64[us]")).where(above)
        yield ticks[["tick", "total", "active_since"]]


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Timers and typed state need this store; a query keeps the one it starts with."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def start_alert_stream(samples: DataFrame, rule: AlertRule, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start evaluating ``rule`` over a stream of ``series, ts, value``; final ticks are appended to ``path``."""
    timed = samples.select("series", "ts", "value").withWatermark("ts", f"{rule.lateness_seconds} seconds")
    spans = timed.groupBy("series").transformWithStateInPandas(
        SeriesTicks(rule), "evaluated timestamp, first bigint, last bigint, value double", "Append", "EventTime", eventTimeColumnName="evaluated"
    )
    step = F.lit(rule.step_seconds * M.MICROS).cast("bigint")
    ticks = spans.select("evaluated", "value", F.explode(F.sequence("first", "last", step)).alias("tick"))
    totals = ticks.groupBy("evaluated", "tick").agg(F.sum("value").alias("total"))
    one_run = totals.select(F.lit(0).alias("rule"), "evaluated", F.timestamp_micros("tick").alias("tick"), "total").groupBy("rule")
    runs = one_run.transformWithStateInPandas(AlertRun(rule), TICKS, "Append", "None")
    with _state_in_rocksdb(samples.sparkSession):
        return append_stream(runs, path, checkpoint, trigger=trigger)


def current_alerts(samples: DataFrame, rule: AlertRule, path: str) -> DataFrame:
    """The state of every tick above the threshold: ``tick, total, state, active_since``.

    Final ticks come from ``path``. Those after them are evaluated from ``samples``, the table behind the
    stream, of which only the end is read.
    """
    spark = samples.sparkSession
    written = read_sink(spark, path, TICKS)
    last = written.agg(F.max_by(F.struct("tick", "active_since"), "tick").alias("last")).first()["last"]
    rest = samples.select("series", "ts", "value")
    if last is not None:
        rest = rest.where(F.col("ts") > F.lit(last["tick"]) - F.make_dt_interval(secs=F.lit(rule.lookback_seconds)))
    totals = M.metric_total(rest, rule.step_seconds, rule.lookback_seconds)
    if last is not None:
        totals = totals.where(F.col("tick") > F.lit(last["tick"]))
    tail = M.alert_runs(totals, "total", rule.threshold, rule.step_seconds).select("tick", "total", "active_since")
    if last is not None and last["active_since"] is not None:
        first = F.lit(last["tick"]) + F.make_dt_interval(secs=F.lit(rule.step_seconds))
        tail = tail.withColumn("active_since", F.when(F.col("active_since") == first, F.lit(last["active_since"])).otherwise(F.col("active_since")))
    alerts = written.where("active_since IS NOT NULL").unionByName(tail)
    return alerts.select("tick", "total", M.alert_state(F.col("tick"), F.col("active_since"), rule.hold_seconds).alias("state"), "active_since")
