"""Physical plan properties: no Python in the hot path, no single-task windows, pushed filters."""

from lakerefine.plans import curation, telemetry


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_python_and_no_single_partition_window(spark, small_dir):
    df = curation.curate_orders(spark, small_dir)
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The only single-partition exchange allowed is the one over the table of
    # per-partition row counts (one row per partition), never over data rows.
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "_lr_part" in lines[i + 1], lines[i + 1]


def test_time_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(telemetry.run_status_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<ts:timestamp,pipeline_name:string,status:string>" in scan


def test_landing_day_filter_reaches_the_scan(spark, small_dir):
    from lakerefine.plans.intake import load_raw_day
    text = plan_text(load_raw_day(spark, small_dir))
    assert "EqualTo(landing_date," in text
