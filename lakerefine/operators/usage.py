"""What runs used: host load while they ran, and their share of the platform's cost.

Runs and samples meet where they overlap in time. Time is cut into equal slices: a run is listed in
every slice it touches, a sample lies in one, so they meet once at most. A task holds one slice with
its samples in order of time, where a run's samples are a range. It passes on one row per run and
counter, never the pairs of runs and samples, whose number grows with the square of the log.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.timeseries import DAY, utc_date
from lakerefine.operators.telemetry import HOST_COUNTERS, contains_ci

FINAL = ("Succeeded", "Failed", "Cancelled")


def run_times(runs: DataFrame) -> DataFrame:
    """``run_id, pipeline_name, started_at, ended_at`` of every run that ended.

    A run starts with its earliest row, or earlier if a row's duration reaches further back.
    """
    begun = F.timestamp_micros(F.unix_micros("ts") - F.col("duration_ms") * 1000)
    return runs.groupBy("run_id").agg(
        F.min("pipeline_name").alias("pipeline_name"), F.min(F.least("ts", begun)).alias("started_at"),
        F.max(F.when(F.col("status").isin(*FINAL), F.col("ts"))).alias("ended_at")).where("ended_at is not null")


def _slice(time: str | Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def _in_slices(times: DataFrame, seconds: int) -> DataFrame:
    """``times`` once for every slice it touches, with ``slice`` and ``inside``: whether it covers the whole slice."""
    first, last = _slice("started_at", seconds), _slice("ended_at", seconds)
    return times.withColumn("slice", F.explode(F.sequence(first, last))).withColumn(
        "inside", (F.col("slice") > first) & (F.col("slice") < last))


def _each_range(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Sum, minimum and maximum of ``values[first:end]``, for ranges that hold something."""
    # What lies between two ranges is reduced too and skipped; one more value lets a range end with the last.
    bounds, padded = np.stack([first, end], 1).ravel(), np.append(values, 0.0)
    return {name: reduce.reduceat(padded, bounds)[::2] for name, reduce in
            (("total", np.add), ("least", np.fmin), ("most", np.maximum))}


def _load_in_slice(counters: tuple[str, ...]):
    def load(times: pd.DataFrame, samples: pd.DataFrame) -> pd.DataFrame:
        """One row per run and counter with what the slice adds to it."""
        times, parts = times.sort_values("started", ignore_index=True), []
        start, end = times["started"].to_numpy(), times["ended"].to_numpy()
        for counter in counters:
            of_counter = samples[samples["counter_name"] == counter].sort_values("at")
            at, value = of_counter["at"].to_numpy(), of_counter["value"].to_numpy()
            low, high = np.searchsorted(at, start), np.searchsorted(at, end, side="right")
            part = times[["run_id", "pipeline_name", "started", "ended"]].assign(
                counter_name=counter, n=high - low, hosts=0, total=np.nan, least=np.nan, most=np.nan)
            some = np.flatnonzero(high > low)
            if len(some):
                for name, values in _each_range(value, low[some], high[some]).items():
                    part.loc[some, name] = values
                hosts = np.zeros(len(times), dtype="int64")
                for _, of_host in of_counter.groupby("computer", sort=False):
                    # A host counts where the run meets it first: what it sent before that is older than the run.
                    sent = of_host["at"].to_numpy()
                    next_one = np.searchsorted(sent, start)
                    older = (next_one > 0) | (of_host["before"].iloc[0] < start)
                    hosts += older & (np.append(sent, np.iinfo("int64").max)[next_one] <= end)
                part["hosts"] = hosts
            parts.append(part)
        return pd.concat(parts)

    return load


def run_resource_use(runs: DataFrame, samples: DataFrame, counters=tuple(HOST_COUNTERS),
                     slice_seconds: int = DAY) -> DataFrame:
    """Number, mean and range of host counter samples in the time of each run, one row per run and counter.

    Both ends of a run are included. Samples without a value are left out; repeated ones count each time,
    repeated run rows change nothing. Counters without samples in a run have counts of 0 and null values.
    """
    wanted = (samples.where(F.col("counter_name").isin(*counters) & F.col("counter_value").isNotNull() & F.col("ts").isNotNull())
              .select("counter_name", "computer", F.col("counter_value").cast("double").alias("value"),
                      F.unix_micros("ts").alias("at"), _slice("ts", slice_seconds).alias("slice")))
    host = ["counter_name", "computer"]
    # When each host sent its last sample before the slice.
    before = wanted.groupBy(*host, "slice").agg(F.max("at").alias("last")).select(
        *host, "slice", F.lag("last").over(Window.partitionBy(*host).orderBy("slice")).alias("before"))
    sent = wanted.join(before, [*host, "slice"], "left").withColumn("before", F.coalesce("before", F.lit(-2 ** 63)))
    times = _in_slices(run_times(runs), slice_seconds).select(
        "run_id", "pipeline_name", F.unix_micros("started_at").alias("started"), F.unix_micros("ended_at").alias("ended"), "slice")
    run = "run_id string, pipeline_name string, started long, ended long, counter_name string"
    load = times.groupBy("slice").cogroup(sent.groupBy("slice")).applyInPandas(
        _load_in_slice(tuple(counters)), f"{run}, n long, hosts long, total double, least double, most double")
    # pandas has one sign for nothing and for what is not a number.
    total, least, most = (F.when(F.col("n") > 0, F.coalesce(c, F.lit(float("nan")))) for c in ("total", "least", "most"))
    return load.groupBy("run_id", "pipeline_name", "started", "ended", "counter_name").agg(
        F.sum("hosts").alias("host_count"), F.sum("n").alias("sample_count"), F.sum(total).alias("total"),
        F.min(least).alias("min_value"), F.max(most).alias("max_value")).select(
        "run_id", "pipeline_name", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "counter_name", "host_count", "sample_count", (F.col("total") / F.nullif("sample_count", F.lit(0))).alias("avg_value"),
        "min_value", "max_value")


def cost_by_pipeline(costs: DataFrame, runs: DataFrame, group_part: str = "etl") -> DataFrame:
    """Each day's cost of the matching resource groups, split over the pipelines by their run time on that day.

    Runs that cross midnight (UTC) count on each day with the time spent there. A day's cost without
    any run time stays in one row without a pipeline, so allocated costs add up to the costs.
    """
    daily = costs.where(contains_ci("resource_group", group_part)).groupBy(utc_date("ts").alias("usage_date")).agg(
        F.sum("cost").cast("double").alias("cost"))
    opens = F.col("slice") * DAY * 1_000_000
    time = (F.least(F.unix_micros("ended_at"), opens + DAY * 1_000_000)
            - F.greatest(F.unix_micros("started_at"), opens))
    used = (_in_slices(run_times(runs), DAY).withColumn("time", time).where("time > 0")
            .groupBy(F.date_from_unix_date(F.col("slice").cast("int")).alias("usage_date"), "pipeline_name")
            .agg(F.count(F.lit(1)).alias("run_count"), F.sum("time").alias("time")))
    on_day = used.groupBy("usage_date").agg(F.sum("time").alias("day_time"))
    share = F.coalesce(F.col("time") / F.col("day_time"), F.lit(1.0))
    return daily.join(used, "usage_date", "left").join(on_day, "usage_date", "left").select(
        "usage_date", "pipeline_name", F.coalesce("run_count", F.lit(0)).alias("run_count"),
        F.coalesce(F.col("time") / 1e6, F.lit(0.0)).alias("run_seconds"), (F.col("cost") * share).alias("allocated_cost"))
