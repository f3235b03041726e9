"""Operations analytics jobs over the log tables in a data folder.

Each job reads only the columns it needs; its time predicate reaches the
Parquet scan. ``as_of`` defaults to the end of the logged quarter so that a
past report can be repeated exactly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakerefine.operators import alerts as al
from lakerefine.operators import incidents, templates, usage
from lakerefine.operators import telemetry as tm
from lakerefine.session import table_path

DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def run_status_summary(spark, root, as_of=DEFAULT_AS_OF):
    return tm.run_status_summary(_t(spark, root, "pipeline_runs"), as_of)


def run_trend(spark, root, as_of=DEFAULT_AS_OF):
    return tm.run_trend(_t(spark, root, "pipeline_runs"), as_of)


def failed_runs(spark, root, as_of=DEFAULT_AS_OF):
    return tm.failed_runs(_t(spark, root, "pipeline_runs"), as_of)


def trace_runs(spark, root):
    return tm.trace_runs(_t(spark, root, "pipeline_runs"), _t(spark, root, "activity_runs"))


def run_resource_use(spark, root):
    return usage.run_resource_use(_t(spark, root, "pipeline_runs"), _t(spark, root, "host_counters"))


def cost_by_pipeline(spark, root):
    return usage.cost_by_pipeline(_t(spark, root, "cost_records"), _t(spark, root, "pipeline_runs"))


def failure_incidents(spark, root, gap_seconds=incidents.GAP_SECONDS):
    return incidents.failure_incidents(_t(spark, root, "pipeline_runs"), _t(spark, root, "activity_runs"), gap_seconds)


def error_templates(spark, root):
    return templates.error_templates(_t(spark, root, "pipeline_runs"), _t(spark, root, "activity_runs"))


def activity_summary(spark, root, as_of=DEFAULT_AS_OF):
    return tm.activity_summary(_t(spark, root, "activity_runs"), as_of)


def activity_durations(spark, root, as_of=DEFAULT_AS_OF):
    return tm.activity_durations(_t(spark, root, "activity_runs"), as_of)


def approx_duration_percentiles(spark, root):
    return tm.approx_duration_percentiles(_t(spark, root, "activity_runs"))


def failed_activities(spark, root, as_of=DEFAULT_AS_OF):
    return tm.failed_activities(_t(spark, root, "activity_runs"), as_of)


def quality_history(spark, root, as_of=DEFAULT_AS_OF):
    return tm.quality_history(_t(spark, root, "notebook_runs"), as_of)


def volume_trend(spark, root, as_of=DEFAULT_AS_OF):
    return tm.volume_trend(_t(spark, root, "notebook_runs"), as_of)


def duration_trend(spark, root, as_of=DEFAULT_AS_OF):
    return tm.duration_trend(_t(spark, root, "pipeline_runs"), as_of)


def top_errors(spark, root, as_of=DEFAULT_AS_OF, k: int = 10):
    return tm.top_errors(_t(spark, root, "pipeline_runs"), as_of, k=k)


def error_patterns(spark, root, as_of=DEFAULT_AS_OF):
    return tm.error_patterns(_t(spark, root, "pipeline_runs"), as_of)


def storage_capacity(spark, root, as_of=DEFAULT_AS_OF):
    return tm.storage_capacity(_t(spark, root, "resource_metrics"), as_of)


def container_reads(spark, root, as_of=DEFAULT_AS_OF):
    return tm.container_reads(_t(spark, root, "storage_logs"), as_of)


def host_utilization(spark, root, as_of=DEFAULT_AS_OF):
    return tm.host_utilization(_t(spark, root, "host_counters"), as_of)


def cost_by_resource(spark, root, as_of=DEFAULT_AS_OF):
    return tm.cost_by_resource(_t(spark, root, "cost_records"), as_of)


def auth_failures(spark, root, as_of=DEFAULT_AS_OF):
    return tm.auth_failures(_t(spark, root, "signin_logs"), as_of)


def secret_access(spark, root, as_of=DEFAULT_AS_OF):
    return tm.secret_access(_t(spark, root, "storage_logs"), as_of)


def health_score(spark, root, as_of=DEFAULT_AS_OF):
    return tm.health_score(_t(spark, root, "pipeline_runs"), _t(spark, root, "notebook_runs"), as_of)


def processing_summary(spark, root, as_of=DEFAULT_AS_OF):
    return tm.processing_summary(_t(spark, root, "pipeline_runs"),
                                 _t(spark, root, "notebook_runs"), as_of)


def status_counts(spark, root, as_of=DEFAULT_AS_OF):
    return tm.status_counts(_t(spark, root, "pipeline_runs"), as_of)


def failure_feed(spark, root, as_of=DEFAULT_AS_OF):
    return tm.failure_feed(_t(spark, root, "activity_runs"), as_of)


def cost_lines(spark, root, as_of=DEFAULT_AS_OF):
    return tm.cost_lines(_t(spark, root, "cost_records"), as_of)


def hourly_run_metric(spark, root):
    return tm.hourly_run_metric(_t(spark, root, "resource_metrics"))


def metric_series(spark, root, as_of=DEFAULT_AS_OF):
    return tm.metric_series(_t(spark, root, "resource_metrics"), as_of)


def budget_status(spark, root, budget="500.00"):
    return tm.budget_status(_t(spark, root, "cost_records"), budget)


def cost_per_run(spark, root):
    return tm.cost_per_run(_t(spark, root, "cost_records"), _t(spark, root, "pipeline_runs"))


def kpi_status(spark, root, as_of=DEFAULT_AS_OF):
    return tm.kpi_status(_t(spark, root, "pipeline_runs"), _t(spark, root, "notebook_runs"), as_of)


def alert_run_failure(spark, root):
    return al.threshold_alerts(_t(spark, root, "resource_metrics"), al.PIPELINE_FAILURE)


def alert_quality(spark, root):
    return al.threshold_alerts(_t(spark, root, "resource_metrics"), al.DATA_QUALITY)


def alert_storage(spark, root):
    return al.threshold_alerts(_t(spark, root, "resource_metrics"), al.STORAGE_CAPACITY)


def alert_job_failure(spark, root):
    return al.threshold_alerts(_t(spark, root, "resource_metrics"), al.JOB_FAILURE)


def log_ingestion_lag(spark, root):
    return tm.ingestion_lag({name: _t(spark, root, name) for name in tm.LOG_TABLES})
