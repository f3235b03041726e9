"""Failures close in time as one incident, from whole logs or from logs that are still coming in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.jsontext import error_message

GAP_SECONDS = 1800


def failures(runs: DataFrame, activities: DataFrame, status: Column | None = None) -> DataFrame:
    """The failed rows of both logs; ``activity_run_id`` is null for a run's own."""
    both = [log.where((F.col("status") if status is None else status) == "Failed").select("pipeline_name", "ts", "run_id", step, "error")
            for log, step in ((runs, F.lit(None).cast("string").alias("activity_run_id")), (activities, "activity_run_id"))]
    message = error_message("error")
    return both[0].unionByName(both[1]).withColumn("message", F.when(message != "", message)).drop("error")


def _first_error():
    return F.min(F.when(F.col("message").isNotNull(), F.struct("ts", "message")))


def failure_incidents(runs: DataFrame, activities: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per incident: failures of a pipeline that follow each other within ``gap_seconds``.

    Failures in the same stretch of ``gap_seconds`` always belong together, so they are first
    reduced to one row per stretch. Only these rows are put in order: per pipeline they
    grow with the time the log covers, however many failures one pipeline has.
    """
    gap = gap_seconds * 1_000_000
    failed = failures(runs, activities).withColumn("stretch", F.floor(F.unix_micros("ts") / gap))
    stretches = failed.groupBy("pipeline_name", "stretch").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), _first_error().alias("error"))
    order = Window.partitionBy("pipeline_name").orderBy("stretch")
    opens = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap, F.lit(True))
    placed = stretches.withColumn("incident", F.sum(opens.cast("long")).over(order))
    times = placed.groupBy("pipeline_name", "incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.min("error")["message"].alias("first_error"))
    counted = (failed.select("pipeline_name", "stretch", "run_id", "activity_run_id").distinct()
               .join(placed.select("pipeline_name", "stretch", "incident"), ["pipeline_name", "stretch"])
               .groupBy("pipeline_name", "incident")
               .agg(F.countDistinct("run_id").alias("failed_runs"), F.countDistinct("activity_run_id").alias("failed_activities")))
    return times.join(counted, ["pipeline_name", "incident"]).select(
        "pipeline_name", "started_at", "ended_at", "failed_runs", "failed_activities", "first_error")


def incident_stream(runs: DataFrame, activities: DataFrame, gap_seconds: int = GAP_SECONDS,
                    delay: str = "2 days") -> DataFrame:
    """The same incidents from two log streams, each once it is closed.

    An incident is closed when both logs have rows later than its end by more than the gap and ``delay``. Until then a late row can extend it or join it with
    another; rows later than ``delay`` may be left out. State holds the ids of open incidents only.
    """
    # A condition that also names the event time stays above the watermark, which has to see all rows.
    status = F.coalesce("status", F.col("ts").cast("string"))
    failed = failures(*[log.withWatermark("ts", delay) for log in (runs, activities)], status)
    return (failed.groupBy("pipeline_name", F.session_window("ts", f"{gap_seconds} seconds").alias("session"))
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                 F.size(F.collect_set("run_id")).cast("long").alias("failed_runs"),
                 F.size(F.collect_set("activity_run_id")).cast("long").alias("failed_activities"),
                 _first_error()["message"].alias("first_error"))
            .drop("session"))
