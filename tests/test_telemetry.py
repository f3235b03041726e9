"""Log analytics and alerts on small logs built here."""

# Every name, address, e-mail, phone, id and log line below is made up for the test.

import datetime as dt

import pytest

from lakerefine.operators import alerts as al
from lakerefine.operators import telemetry as tm

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def runs(spark, rows):
    return spark.createDataFrame(
        rows, "ts timestamp, pipeline_name string, run_id string, status string, error string, "
              "duration_ms long")


def test_lookback_lower_bound_is_strict(spark):
    df = runs(spark, [
        (AS_OF - dt.timedelta(hours=24), "p", "r1", "Succeeded", None, 1),
        (AS_OF - dt.timedelta(hours=23), "p", "r2", "Failed", None, 1),
        (AS_OF, "p", "r3", "Succeeded", None, 1),
        (AS_OF + dt.timedelta(seconds=1), "p", "r4", "Succeeded", None, 1)])
    row = tm.run_status_summary(df, AS_OF).first()
    assert row["total_runs"] == 2 and row["succeeded_runs"] == 1
    assert row["success_rate"] == 50.0


def test_success_rate_rounds_half_up(spark):
    # 1 of 8 = 12.5%; 1 of 3 = 33.333..%; 2 of 3 = 66.666..%; 1 of 16 = 6.25%
    t = AS_OF - dt.timedelta(hours=1)
    rows = [(t, "a", f"a{i}", "Succeeded" if i < 1 else "Failed", None, 1) for i in range(8)]
    rows += [(t, "b", f"b{i}", "Succeeded" if i < 2 else "Failed", None, 1) for i in range(3)]
    rows += [(t, "c", f"c{i}", "Succeeded" if i < 1 else "Failed", None, 1) for i in range(16)]
    got = {r["pipeline_name"]: r["success_rate"] for r in tm.run_status_summary(runs(spark, rows), AS_OF).collect()}
    assert got == {"a": 12.5, "b": 66.67, "c": 6.25}


def test_error_message_extraction(spark):
    t = AS_OF - dt.timedelta(hours=1)
    # Error documents made up for the test, one of them deliberately invalid.
    df = runs(spark, [
        (t, "p", "1", "Failed", '{"message":"TimeoutError at step 2"}', 5),
        (t, "p", "2", "Failed", "not json: ValueError", 5),
        (t, "p", "3", "Failed", '{"errorCode":"1"}', 5),
        (t, "p", "4", "Failed", '{"message":""}', 5),
        (t, "p", "5", "Failed", None, 5)])
    msgs = sorted(r["error_message"] for r in tm.failed_runs(df, AS_OF).collect())
    assert msgs == ["", "", "", "", "TimeoutError at step 2"]
    top = tm.top_errors(df, AS_OF).collect()
    assert [(r["error_message"], r["error_count"]) for r in top] == [("TimeoutError at step 2", 1)]
    types = tm.error_patterns(df, AS_OF).collect()
    assert [(r["error_type"], r["error_count"]) for r in types] == [("TimeoutError", 1)]


def test_processing_summary_counts_every_pair(spark):
    t = dt.datetime(2024, 3, 31, 10, 30, tzinfo=UTC)
    left = runs(spark, [(t, "p", "r1", "Succeeded", None, 1), (t, "p", "r1", "Succeeded", None, 1),
                        (t, "p", None, "Succeeded", None, 1)])
    nb = spark.createDataFrame(
        [(t, "daily-data-transformation", "r1", "Succeeded", '{"final_records":10}'),
         (t, "Daily-Data-Transformation", "r1", "Succeeded", '{"final_records":"30"}'),
         (t, "daily-data-transformation", None, "Succeeded", '{"final_records":5}'),
         (t, "daily-data-transformation", "r1", "Succeeded", '{"final_records":""}')],
        "ts timestamp, notebook_name string, run_id string, status string, output string")
    row = tm.processing_summary(left, nb, AS_OF).first()
    assert row["total_runs"] == 4 and row["total_records"] == 80.0 and row["avg_records"] == 20.0


def metrics(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, resource string, metric_name string, value double")


def test_alert_threshold_is_strict_and_empty_windows_never_fire(spark):
    t = dt.datetime(2024, 3, 1, 12, 1, tzinfo=UTC)
    df = metrics(spark, [
        (t, "s1", "UsedCapacity", 80.0),
        (t, "s2", "UsedCapacity", 80.5), (t, "s2", "UsedCapacity", None),
        (t, "s3", "UsedCapacity", None),
        (t, "p1", "PipelineRunsEnded", 0.0), (t + dt.timedelta(minutes=5), "p1", "PipelineRunsEnded", 2.0)])
    storage = al.threshold_alerts(df, al.STORAGE_CAPACITY).collect()
    assert [(r["resource"], r["observed"]) for r in storage] == [("s2", 80.5)]
    fired = al.threshold_alerts(df, al.PIPELINE_FAILURE).collect()
    assert len(fired) == 1
    assert fired[0]["window_start"] == dt.datetime(2024, 3, 1, 12, 5)
    assert fired[0]["window_end"] == dt.datetime(2024, 3, 1, 12, 10)


def test_health_score_keeps_quality_row_without_scores(spark):
    t = AS_OF - dt.timedelta(hours=1)
    nb = spark.createDataFrame([(t, "daily-data-quality", "r", "Succeeded", "{}")],
                               "ts timestamp, notebook_name string, run_id string, status string, output string")
    out = {r["pipeline_name"]: r["overall_health"]
           for r in tm.health_score(runs(spark, [(t, "p", "1", "Succeeded", None, 1)]), nb, AS_OF).collect()}
    assert out == {"p": 100.0, "Data Quality": None}


def test_kpi_met_is_false_when_undefined(spark):
    empty = runs(spark, [])
    nb = spark.createDataFrame([], "ts timestamp, notebook_name string, run_id string, status string, output string")
    rows = tm.kpi_status(empty, nb, AS_OF).collect()
    assert len(rows) == 4 and not any(r["met"] for r in rows)
    assert all(r["observed"] is None for r in rows)


def test_budget_levels(spark):
    from decimal import Decimal
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 3, tzinfo=UTC), Decimal("200.00")),
         (dt.datetime(2024, 2, 3, tzinfo=UTC), Decimal("400.00")),
         (dt.datetime(2024, 3, 3, tzinfo=UTC), Decimal("500.00")),
         (dt.datetime(2024, 4, 3, tzinfo=UTC), Decimal("260.00")),
         (dt.datetime(2024, 4, 9, tzinfo=UTC), Decimal("-10.00"))], "ts timestamp, cost decimal(12,2)")
    got = {r["month"].isoformat(): r["level"] for r in tm.budget_status(df).collect()}
    assert got == {"2024-01-01": "ok", "2024-02-01": "critical", "2024-03-01": "over",
                   "2024-04-01": "warning"}


def test_approx_percentiles_within_one_percent_of_rank(spark, small_dir):
    acts = spark.read.parquet(f"{small_dir}/activity_runs.parquet")
    got = {r["activity_name"]: r for r in tm.approx_duration_percentiles(acts).collect()}
    ok = acts.where("status = 'Succeeded' AND duration_ms IS NOT NULL")
    for name, row in got.items():
        vals = sorted(r[0] for r in ok.where(ok.activity_name == name).select("duration_ms").collect())
        n = len(vals)
        assert row["runs"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks), (name, col)


@pytest.mark.parametrize("grain, agg", [(3600, "sum"), (900, "avg")])
def test_metric_series_grain(spark, grain, agg):
    t = dt.datetime(2024, 3, 31, 10, 7, tzinfo=UTC)
    df = metrics(spark, [(t, "r", "UsedCapacity", 2.0), (t + dt.timedelta(minutes=20), "r", "UsedCapacity", 4.0)])
    out = tm.metric_series(df, AS_OF, grain_seconds=grain, aggregate=agg).collect()
    assert len(out) == (1 if grain == 3600 else 2)
