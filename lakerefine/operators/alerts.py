"""Windowed threshold alerts over per-resource metrics.

A rule is (metric, aggregate, window, comparison, threshold). Windows are
tumbling (or sliding, with ``slide``) and aligned to the epoch in UTC. A
window with no non-null value never fires.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlertRule:
    name: str
    metric: str
    aggregate: str          # "sum" or "avg"
    window: str             # Spark duration text, e.g. "5 minutes"
    comparison: str         # ">" or "<"
    threshold: float
    slide: str | None = None


# The four standing rules of the operations platform.
PIPELINE_FAILURE = AlertRule("pipeline_failure", "PipelineRunsEnded", "sum", "5 minutes", ">", 0.0)
DATA_QUALITY = AlertRule("data_quality", "ActivityRunsEnded", "avg", "15 minutes", "<", 0.95)
STORAGE_CAPACITY = AlertRule("storage_capacity", "UsedCapacity", "avg", "5 minutes", ">", 80.0)
JOB_FAILURE = AlertRule("job_failure", "jobRunsTotal", "sum", "5 minutes", ">", 0.0)

STANDING_RULES = [PIPELINE_FAILURE, DATA_QUALITY, STORAGE_CAPACITY, JOB_FAILURE]

ALERT_COLUMNS = ["rule", "resource", "window_start", "window_end", "observed", "threshold"]


def rule_aggregate(rows: DataFrame, rule: AlertRule) -> DataFrame:
    """(resource, window, observed, values) for one rule, before the threshold test."""
    win = (F.window("ts", rule.window, rule.slide) if rule.slide
           else F.window("ts", rule.window))
    agg = F.sum("value") if rule.aggregate == "sum" else F.avg("value")
    return (rows.where(F.col("metric_name") == rule.metric)
            .groupBy("resource", win.alias("window"))
            .agg(agg.cast("double").alias("observed"), F.count("value").alias("_values")))


def breaches(agg: DataFrame, rule: AlertRule) -> DataFrame:
    """Keep the windows that fire and shape them as alert rows."""
    fired = F.col("observed") > rule.threshold if rule.comparison == ">" else (
        F.col("observed") < rule.threshold)
    return (agg.where((F.col("_values") > 0) & fired)
            .select(F.lit(rule.name).alias("rule"), "resource",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "observed", F.lit(float(rule.threshold)).alias("threshold")))


def threshold_alerts(metrics: DataFrame, rule: AlertRule) -> DataFrame:
    """Breaching (resource, window) pairs of one rule over all given rows."""
    return breaches(rule_aggregate(metrics, rule), rule)
