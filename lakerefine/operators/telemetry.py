"""Reliability, error, volume, cost and access analytics over operations logs.

Every operator takes its log DataFrame, an ``as_of`` time and a lookback and
starts with ``as_of - lookback < ts <= as_of`` on the stored timestamp, so the
time filter reaches the Parquet scan. Text equality is exact and
case-sensitive; "contains" ignores case. Repeated log rows count each time.
Buckets are UTC and epoch-aligned whatever the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.jsontext import error_message, json_field, present
from lakerefine.functions.timeseries import DAY, HOUR, floor_time, in_lookback, month_start, utc_date
from lakerefine.operators.ordering import percentile_disc

LAST_DAY = timedelta(hours=24)
LAST_WEEK = timedelta(days=7)
LAST_30_DAYS = timedelta(days=30)

STORAGE = "MICROSOFT.STORAGE"
SECRETS = "MICROSOFT.KEYVAULT"
PIPELINES = "MICROSOFT.DATAFACTORY"

# Host counters reported by the utilisation query, matched exactly.
HOST_COUNTERS = ["% Processor Time", "Available MBytes", "Disk Read Bytes/sec",
                 "Disk Write Bytes/sec"]

# The four metrics of the operations dashboard.
DASHBOARD_METRICS = ["PipelineRunsEnded", "ActivityRunsEnded", "UsedCapacity", "jobRunsTotal"]

ERROR_TYPE_PATTERN = r"([A-Za-z]+Error)"
REPORTED_NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def contains_ci(c: Column | str, text: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col).contains(text.lower())


def rate_2dp(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to 2 places, exactly (integer arithmetic)."""
    p, t = part.cast("long"), total.cast("long")
    hundredths = F.when(t > 0, F.call_function("div", p * 20000 + t, t * 2))
    return (hundredths.cast("double") / 100.0)


def _window(df: DataFrame, as_of, lookback, ts: str = "ts", lower_inclusive=False) -> DataFrame:
    return df.where(in_lookback(ts, as_of, lookback, lower_inclusive))


def _status(status: str) -> Column:
    return F.col("status") == status


# ---------------------------------------------------------------- pipeline runs


def run_status_summary(runs: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Per pipeline: runs, successes, failures, running and success rate; most runs first."""
    agg = _window(runs, as_of, lookback).groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(_status("Succeeded")).alias("succeeded_runs"),
        F.count_if(_status("Failed")).alias("failed_runs"),
        F.count_if(_status("Running")).alias("running_runs"))
    return (agg.withColumn("success_rate", rate_2dp(F.col("succeeded_runs"), F.col("total_runs")))
            .orderBy(F.desc("total_runs"), "pipeline_name"))


def status_counts(runs: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Log rows per pipeline and status."""
    return (_window(runs, as_of, lookback).groupBy("pipeline_name", "status")
            .agg(F.count(F.lit(1)).alias("run_count")))


def run_trend(runs: DataFrame, as_of, lookback=LAST_WEEK) -> DataFrame:
    """Log rows per hour and status; empty hours are absent."""
    return (_window(runs, as_of, lookback)
            .groupBy(floor_time("ts", HOUR).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("run_count")))


def failed_runs(runs: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Failed pipeline rows with the error message, newest first."""
    return (_window(runs, as_of, lookback).where(_status("Failed"))
            .select("ts", "pipeline_name", "run_id", "status",
                    error_message("error").alias("error_message"), "duration_ms")
            .orderBy(F.desc("ts")))


def duration_trend(runs: DataFrame, as_of, lookback=LAST_WEEK) -> DataFrame:
    """Per UTC day and pipeline: mean, exact p95 and max duration of successful runs."""
    ok = (_window(runs, as_of, lookback).where(_status("Succeeded"))
          .select(floor_time("ts", DAY).alias("day"), "pipeline_name", "duration_ms"))
    stats = ok.groupBy("day", "pipeline_name").agg(
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"))
    p95 = percentile_disc(ok, "duration_ms", {"p95_duration_ms": 0.95},
                          group_by=["day", "pipeline_name"])
    return stats.join(p95, ["day", "pipeline_name"], "left").select(
        "day", "pipeline_name", "avg_duration_ms", "p95_duration_ms", "max_duration_ms")


def top_errors(runs: DataFrame, as_of, lookback=LAST_WEEK, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty error messages of failed runs (ties by text)."""
    msgs = (_window(runs, as_of, lookback).where(_status("Failed"))
            .select(error_message("error").alias("error_message"))
            .where(F.col("error_message") != ""))
    return (msgs.groupBy("error_message").agg(F.count(F.lit(1)).alias("error_count"))
            .orderBy(F.desc("error_count"), "error_message").limit(k))


def error_patterns(runs: DataFrame, as_of, lookback=LAST_WEEK) -> DataFrame:
    """Failed runs per UTC day and error type (first ``...Error`` word of the message)."""
    typed = (_window(runs, as_of, lookback).where(_status("Failed"))
             .select(floor_time("ts", DAY).alias("day"),
                     F.regexp_extract(error_message("error"), ERROR_TYPE_PATTERN, 1)
                     .alias("error_type"))
             .where(F.col("error_type") != ""))
    return typed.groupBy("day", "error_type").agg(F.count(F.lit(1)).alias("error_count"))


def trace_runs(runs: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per run from all of its log rows: how and when it ended, and which activity failed first.

    Repeated and late rows change nothing. Activity rows are reduced per activity and
    then per run before they meet the runs.
    """
    final = F.col("status").isin("Succeeded", "Failed", "Cancelled")
    last = F.min(F.when(final, F.struct((-F.unix_micros("ts")).alias("order"), "status")))
    ended = runs.groupBy("run_id").agg(
        F.min("pipeline_name").alias("pipeline_name"), F.coalesce(last["status"], F.lit("Unfinished")).alias("outcome"),
        F.min("ts").alias("started_at"), F.max(F.when(final, F.col("ts"))).alias("ended_at"))
    failure = F.when(_status("Failed"), F.struct("ts", "activity_name", error_message("error").alias("message")))
    steps = (activities.groupBy("run_id", "activity_run_id").agg(F.min(failure).alias("failure"))
             .groupBy("run_id").agg(
                 F.count("activity_run_id").alias("activities"),
                 F.count_if(F.col("failure").isNotNull() & F.col("activity_run_id").isNotNull()).alias("failed"),
                 F.min("failure").alias("failure")))
    return ended.join(steps, "run_id", "left").select(
        "run_id", "pipeline_name", "outcome", "started_at", "ended_at",
        F.coalesce("activities", F.lit(0)).cast("long").alias("activity_count"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed_activity_count"),
        F.col("failure.activity_name").alias("failed_activity"), F.col("failure.message").alias("error_message"))


# ---------------------------------------------------------------- activity runs


def activity_summary(acts: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Per activity and pipeline: runs, successes, failures, success rate; most failures first."""
    agg = _window(acts, as_of, lookback).groupBy("activity_name", "pipeline_name").agg(
        F.count(F.lit(1)).alias("total_activities"),
        F.count_if(_status("Succeeded")).alias("succeeded_activities"),
        F.count_if(_status("Failed")).alias("failed_activities"))
    return (agg.withColumn("success_rate", rate_2dp(F.col("succeeded_activities"),
                                                     F.col("total_activities")))
            .orderBy(F.desc("failed_activities"), "activity_name", "pipeline_name"))


def activity_durations(acts: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Per activity: mean, min, max and exact p95 duration of successful runs; slowest first."""
    ok = _window(acts, as_of, lookback).where(_status("Succeeded")).select(
        "activity_name", "duration_ms")
    stats = ok.groupBy("activity_name").agg(
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"))
    p95 = percentile_disc(ok, "duration_ms", {"p95_duration_ms": 0.95}, group_by=["activity_name"])
    return (stats.join(p95, "activity_name", "left")
            .select("activity_name", "avg_duration_ms", "min_duration_ms", "max_duration_ms",
                    "p95_duration_ms")
            .orderBy(F.desc_nulls_last("avg_duration_ms"), "activity_name"))


def approx_duration_percentiles(acts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 of successful activity durations over the whole log.

    Uses the bounded-memory quantile sketch (``percentile_approx``): with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group size,
    whatever the group size, so very large groups cost a fixed amount of state.
    """
    ok = acts.where(_status("Succeeded") & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (ok.groupBy("activity_name")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("activity_name", "runs",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def failed_activities(acts: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Failed activities with the error message, newest first."""
    return (_window(acts, as_of, lookback).where(_status("Failed"))
            .select("ts", "pipeline_name", "activity_name", "run_id",
                    error_message("error").alias("error_message"), "duration_ms")
            .orderBy(F.desc("ts")))


def failure_feed(acts: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Failed activities with the raw error text, newest first."""
    return (_window(acts, as_of, lookback).where(_status("Failed"))
            .select("ts", "activity_name", "error", "pipeline_name")
            .orderBy(F.desc("ts")))


# ---------------------------------------------------------------- notebook runs


def _reported(notebooks: DataFrame, name_part: str, field: str) -> DataFrame:
    raw = json_field("output", field)
    return (notebooks.where(contains_ci("notebook_name", name_part) & present(raw))
            .withColumn(field, F.when(raw.rlike(REPORTED_NUMBER), raw.try_cast("double"))))


def quality_history(notebooks: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Quality scores reported by quality notebooks, newest first."""
    rows = _reported(_window(notebooks, as_of, lookback), "data-quality", "quality_score")
    return rows.select("ts", "notebook_name", "quality_score", "status").orderBy(F.desc("ts"))


def volume_trend(notebooks: DataFrame, as_of, lookback=LAST_WEEK) -> DataFrame:
    """Per UTC day: sum and mean of records written by transformation notebooks."""
    rows = _reported(_window(notebooks, as_of, lookback), "data-transformation", "final_records")
    return (rows.groupBy(floor_time("ts", DAY).alias("day"))
            .agg(F.sum("final_records").alias("total_records"),
                 F.avg("final_records").alias("avg_records")))


def health_score(runs: DataFrame, notebooks: DataFrame, as_of, lookback=LAST_DAY) -> DataFrame:
    """Success rate per pipeline plus one ``Data Quality`` row of the mean reported score."""
    pipelines = (_window(runs, as_of, lookback).groupBy("pipeline_name")
                 .agg(F.count(F.lit(1)).alias("_t"), F.count_if(_status("Succeeded")).alias("_s"))
                 .select("pipeline_name", rate_2dp(F.col("_s"), F.col("_t")).alias("overall_health")))
    quality = quality_history(notebooks, as_of, lookback).agg(
        F.avg("quality_score").alias("overall_health")).select(
        F.lit("Data Quality").alias("pipeline_name"), "overall_health")
    return (pipelines.unionByName(quality)
            .orderBy(F.desc_nulls_last("overall_health"), "pipeline_name"))


def processing_summary(runs: DataFrame, notebooks: DataFrame, as_of,
                       lookback=LAST_DAY) -> DataFrame:
    """Per hour of the run: pairs of successful runs and notebook outputs, with records.

    Equivalent to joining every successful run row with every matching
    notebook row, but the notebook side is first reduced to one row per
    ``run_id`` (pair count, record sum and count), so a run id repeated on
    both sides never multiplies rows.
    """
    left = (_window(runs, as_of, lookback).where(_status("Succeeded") & F.col("run_id").isNotNull())
            .select("run_id", floor_time("ts", HOUR).alias("hour")))
    right = (_reported(_window(notebooks, as_of, lookback), "data-transformation", "final_records")
             .where(F.col("run_id").isNotNull())
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("_pairs"),
                                    F.sum("final_records").alias("_sum"),
                                    F.count("final_records").alias("_valued")))
    joined = left.join(right, "run_id")
    return (joined.groupBy("hour")
            .agg(F.sum("_pairs").alias("total_runs"), F.sum("_sum").alias("total_records"),
                 F.sum("_valued").alias("_valued"))
            .select("hour", "total_runs", "total_records",
                    F.try_divide(F.col("total_records"), F.col("_valued")).alias("avg_records")))


def kpi_status(runs: DataFrame, notebooks: DataFrame, as_of, lookback=LAST_WEEK) -> DataFrame:
    """Four operating targets: success > 99%, quality > 95, duration < 60 min, errors < 1%."""
    r = _window(runs, as_of, lookback).agg(
        F.count(F.lit(1)).alias("_t"),
        F.count_if(_status("Succeeded")).alias("_s"),
        F.count_if(_status("Failed")).alias("_f"),
        F.avg(F.when(_status("Succeeded"), F.col("duration_ms"))).alias("_d"))
    q = quality_history(notebooks, as_of, lookback).agg(F.avg("quality_score").alias("_q"))
    both = r.crossJoin(q)  # two single-row aggregates
    pct = lambda part: F.try_divide(part.cast("double") * 100.0, F.col("_t").cast("double"))
    kpis = [("run_success_rate", pct(F.col("_s")), 99.0, ">"),
            ("quality_score", F.col("_q"), 95.0, ">"),
            ("mean_duration_minutes", F.col("_d") / 60000.0, 60.0, "<"),
            ("error_rate", pct(F.col("_f")), 1.0, "<")]
    rows = []
    for name, observed, target, cmp in kpis:
        met = observed > target if cmp == ">" else observed < target
        rows.append(F.struct(F.lit(name).alias("kpi"), observed.cast("double").alias("observed"),
                             F.lit(target).alias("target"), F.lit(cmp).alias("comparison"),
                             F.coalesce(met, F.lit(False)).alias("met")))
    return both.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- platform metrics and logs


def storage_capacity(metrics: DataFrame, as_of, lookback=LAST_DAY, provider=STORAGE) -> DataFrame:
    """Mean used capacity per storage resource, largest first."""
    rows = _window(metrics, as_of, lookback).where(
        (F.col("provider") == provider) & (F.col("metric_name") == "UsedCapacity"))
    return (rows.groupBy("resource").agg(F.avg("value").alias("avg_used_capacity"))
            .orderBy(F.desc_nulls_last("avg_used_capacity"), "resource"))


def hourly_run_metric(metrics: DataFrame, provider=PIPELINES,
                      metric: str = "PipelineRuns") -> DataFrame:
    """Hourly mean of the run metric over the whole log."""
    rows = metrics.where((F.col("provider") == provider) & (F.col("metric_name") == metric))
    return rows.groupBy(floor_time("ts", HOUR).alias("hour")).agg(F.avg("value").alias("avg_value"))


_AGGREGATES = {"sum": F.sum, "avg": F.avg, "mean": F.avg, "min": F.min, "max": F.max,
               "count": F.count}


def metric_series(metrics: DataFrame, as_of, lookback=LAST_DAY, grain_seconds: int = HOUR,
                  aggregate: str = "sum", names=tuple(DASHBOARD_METRICS)) -> DataFrame:
    """Dashboard series: one value per grain bucket and metric."""
    rows = _window(metrics, as_of, lookback).where(F.col("metric_name").isin(list(names)))
    return (rows.groupBy(floor_time("ts", grain_seconds).alias("bucket"), "metric_name")
            .agg(_AGGREGATES[aggregate]("value").cast("double").alias("value")))


def container_reads(logs: DataFrame, as_of, lookback=LAST_DAY, provider=STORAGE) -> DataFrame:
    """Read operations and bytes read per container, most bytes first."""
    size = F.col("response_body_size")
    rows = _window(logs, as_of, lookback).where(
        (F.col("provider") == provider) & (F.col("category") == "StorageRead"))
    return (rows.groupBy("container_name")
            .agg(F.count(F.lit(1)).alias("read_operations"),
                 F.sum(F.when(size.rlike(NUMBER_PATTERN), size.try_cast("double")))
                 .alias("data_read"))
            .orderBy(F.desc_nulls_last("data_read"), F.asc_nulls_first("container_name")))


def secret_access(logs: DataFrame, as_of, lookback=LAST_DAY, provider=SECRETS) -> DataFrame:
    """Secret-store audit events per operation and caller, most first."""
    rows = _window(logs, as_of, lookback).where(
        (F.col("provider") == provider) & (F.col("category") == "AuditEvent"))
    return (rows.groupBy("operation_name", "caller_ip")
            .agg(F.count(F.lit(1)).alias("access_count"))
            .orderBy(F.desc("access_count"), "operation_name", "caller_ip"))


def host_utilization(perf: DataFrame, as_of, lookback=LAST_DAY,
                     counters=tuple(HOST_COUNTERS)) -> DataFrame:
    """Hourly mean of selected counters per computer."""
    rows = _window(perf, as_of, lookback).where(F.col("counter_name").isin(list(counters)))
    return (rows.groupBy(floor_time("ts", HOUR).alias("hour"), "counter_name", "computer")
            .agg(F.avg("counter_value").alias("avg_value")))


def auth_failures(signins: DataFrame, as_of, lookback=LAST_DAY, group_part: str = "etl") -> DataFrame:
    """Failed sign-ins against matching resource groups, newest first."""
    rows = _window(signins, as_of, lookback).where(
        ~F.col("result_type").eqNullSafe("0") & contains_ci("resource_group", group_part))
    return (rows.select("ts", "user_principal", "app_name", "ip_address", "result_type",
                        "result_description")
            .orderBy(F.desc("ts")))


# ---------------------------------------------------------------- costs


def cost_by_resource(costs: DataFrame, as_of, lookback=LAST_30_DAYS,
                     group_part: str = "etl") -> DataFrame:
    """Exact total and mean cost per resource in matching groups, largest first."""
    rows = _window(costs, as_of, lookback).where(contains_ci("resource_group", group_part))
    return (rows.groupBy("resource_name")
            .agg(F.sum("cost").alias("total_cost"),
                 F.avg(F.col("cost").cast("double")).alias("avg_cost"))
            .orderBy(F.desc("total_cost"), "resource_name"))


def cost_lines(costs: DataFrame, as_of, lookback=LAST_30_DAYS) -> DataFrame:
    """Cost lines of the period (lower bound inclusive), largest first."""
    return (_window(costs, as_of, lookback, lower_inclusive=True)
            .select("resource_group", "resource_type", "cost", utc_date("ts").alias("usage_date"))
            .orderBy(F.desc("cost")))


def budget_status(costs: DataFrame, budget: float | str = "500.00") -> DataFrame:
    """Monthly spend against a budget with a level: ok, warning 50%, critical 80%, over 100%."""
    b = F.lit(str(budget)).cast("decimal(12,2)")
    monthly = costs.groupBy(month_start("ts").alias("month")).agg(F.sum("cost").alias("spend"))
    used = F.try_divide(F.col("spend").cast("double") * 100.0, b.cast("double"))
    level = (F.when(used >= 100, "over").when(used >= 80, "critical")
             .when(used >= 50, "warning").otherwise("ok"))
    return monthly.select("month", "spend", b.alias("budget"),
                          (F.col("spend") - b).cast("decimal(23,2)").alias("variance"),
                          used.alias("used_percentage"), level.alias("level"))


def cost_per_run(costs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per UTC day with costs: cost, distinct runs that day, and cost per run."""
    daily = costs.groupBy(utc_date("ts").alias("usage_date")).agg(F.sum("cost").alias("daily_cost"))
    day_runs = (runs.select(utc_date("ts").alias("usage_date"), "run_id")
                .groupBy("usage_date").agg(F.count_distinct("run_id").alias("run_count")))
    joined = daily.join(day_runs, "usage_date", "left").withColumn(
        "run_count", F.coalesce(F.col("run_count"), F.lit(0)).cast("long"))
    return joined.select("usage_date", "daily_cost", "run_count",
                         F.when(F.col("run_count") > 0,
                                F.col("daily_cost").cast("double") / F.col("run_count"))
                         .alias("cost_per_run"))


LOG_TABLES = ["pipeline_runs", "activity_runs", "notebook_runs", "resource_metrics",
              "storage_logs", "signin_logs"]


def ingestion_lag(logs: dict[str, DataFrame], allowed_seconds: int = 600) -> DataFrame:
    """Per log table: rows, whole-row repeats, rows arriving later than the
    allowed delay, and exact p50 / p99 / max of ``ingested_at - ts`` in seconds.

    Sizes the watermark of the streaming jobs: ``late_rows`` are the rows a
    watermark of ``allowed_seconds`` may leave out.
    """
    lags, stats = None, None
    for name, df in logs.items():
        lag = ((F.unix_micros("ingested_at") - F.unix_micros("ts")) / 1_000_000.0).alias("lag_s")
        rows = df.select(F.lit(name).alias("table_name"), lag)
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))).alias("repeated_rows"),
            F.count_if(F.col("ingested_at") > F.col("ts") + F.expr(f"INTERVAL {allowed_seconds} SECONDS"))
            .alias("late_rows"),
            F.max(lag).alias("max_lag_s")).select(F.lit(name).alias("table_name"), "*")
        lags = rows if lags is None else lags.unionByName(rows)
        stats = counts if stats is None else stats.unionByName(counts)
    pct = percentile_disc(lags, "lag_s", {"p50_lag_s": 0.5, "p99_lag_s": 0.99},
                          group_by=["table_name"])
    return stats.join(pct, "table_name", "left").select(
        "table_name", "rows", "repeated_rows", "late_rows", "p50_lag_s", "p99_lag_s", "max_lag_s")
