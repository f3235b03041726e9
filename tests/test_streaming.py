"""Streaming jobs against their batch versions, including restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakerefine.operators import alerts as al
from lakerefine.schemas import RAW_FILE_COLUMNS, RAW_SCHEMA
from lakerefine.streaming import jobs

UTC = dt.timezone.utc


def land(df, folder, n):
    """Write ``df`` as ``n`` files one after another (file arrival order)."""
    rows = df.withColumn("_slot", F.pmod(F.monotonically_increasing_id(), F.lit(n)))
    for i in range(n):
        rows.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(
            os.path.join(folder, f"slice={i:03d}"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_status_counts_survive_restart(spark, small_dir, workdir):
    runs = spark.read.parquet(f"{small_dir}/pipeline_runs.parquet")
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("in", "out", "ckpt"))
    land(runs, src, 6)
    schema = runs.schema
    # The first run is stopped as soon as it has started; the second resumes
    # from whatever the checkpoint recorded.
    first = jobs.read_stream(spark, src + "/*", schema, files_per_trigger=1)
    q = jobs.start_status_counts(first, sink, ckpt, available_now=False)
    q.stop()
    run(jobs.start_status_counts(jobs.read_stream(spark, src + "/*", schema, files_per_trigger=1),
                                 sink, ckpt))
    got = spark.read.parquet(sink)
    expected = runs.groupBy("pipeline_name", "status").agg(F.count(F.lit(1)).alias("run_count"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_failure_feed_exactly_once(spark, small_dir, workdir):
    acts = spark.read.parquet(f"{small_dir}/activity_runs.parquet")
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("in", "out", "ckpt"))
    land(acts, src, 4)
    for _ in range(2):
        run(jobs.start_failure_feed(jobs.read_stream(spark, src + "/*", acts.schema, 1), sink, ckpt))
    got = spark.read.parquet(sink).select("ts", "activity_name", "error", "pipeline_name", "run_id")
    expected = jobs.failure_feed_stream(acts)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stage_stream_equals_batch(spark, small_dir, workdir):
    from lakerefine.operators.rules import stage_rows
    raw = spark.read.parquet(f"{small_dir}/raw_orders.parquet").select(*RAW_FILE_COLUMNS)
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("in", "out", "ckpt"))
    land(raw, src, 3)
    run(jobs.start_stage_orders(jobs.read_stream(spark, src + "/*", RAW_SCHEMA, 1), sink, ckpt))
    got = spark.read.parquet(sink).select(*RAW_FILE_COLUMNS, "validation_status", "quality_score")
    expected = stage_rows(raw).select(*RAW_FILE_COLUMNS, "validation_status", "quality_score")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_alert_stream_equals_batch_on_closed_windows(spark, workdir):
    base = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
    rows = [(base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m), "r", "UsedCapacity", v)
            for m, v in [(1, 90.0), (3, 70.0), (7, 95.0), (16, 10.0), (40, 99.0), (41, 99.0)]]
    rows += [(base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m), "r", "PipelineRunsEnded", 1.0)
             for m in (2, 12, 33)]
    schema = "ts timestamp, ingested_at timestamp, resource string, metric_name string, value double"
    df = spark.createDataFrame(rows, schema)
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("in", "out", "ckpt"))
    ordered = df.orderBy("ingested_at").collect()
    for i in range(0, len(ordered), 3):
        spark.createDataFrame(ordered[i:i + 3], schema).coalesce(1).write.parquet(
            os.path.join(src, f"slice={i:03d}"))
    q = run(jobs.start_alert_stream(jobs.read_stream(spark, src + "/*", df.schema, 1), sink, ckpt))
    watermark = q.lastProgress["eventTime"]["watermark"]
    emitted = spark.read.parquet(sink)
    batch = None
    for rule in al.STANDING_RULES:
        part = al.threshold_alerts(df, rule)
        batch = part if batch is None else batch.unionByName(part)
    closed = batch.where(F.col("window_end") <= F.to_timestamp(F.lit(watermark)))
    assert emitted.exceptAll(closed).count() == 0 and closed.exceptAll(emitted).count() == 0
    flushed = jobs.open_window_alerts(df, F.to_timestamp(F.lit(watermark)))
    everything = emitted.unionByName(flushed)
    assert everything.exceptAll(batch).count() == 0 and batch.exceptAll(everything).count() == 0


def test_alert_stream_restart_neither_repeats_nor_loses(spark, small_dir, workdir):
    metrics = spark.read.parquet(f"{small_dir}/resource_metrics.parquet")
    ordered = metrics.withColumn("_half", (F.col("ingested_at") > F.lit("2024-02-15").cast("timestamp")).cast("int"))
    once_src, split_src = os.path.join(workdir, "once"), os.path.join(workdir, "split")
    for half in (0, 1):
        part = ordered.where(F.col("_half") == half).drop("_half").coalesce(1)
        part.write.parquet(os.path.join(once_src, f"slice={half}"))
    # One uninterrupted run over both files.
    run(jobs.start_alert_stream(jobs.read_stream(spark, once_src + "/*", metrics.schema, 1),
                                os.path.join(workdir, "once_out"), os.path.join(workdir, "once_ckpt")))
    # The same files arriving in two goes, with a restart in between.
    ckpt, out = os.path.join(workdir, "split_ckpt"), os.path.join(workdir, "split_out")
    for half in (0, 1):
        part = ordered.where(F.col("_half") == half).drop("_half").coalesce(1)
        part.write.parquet(os.path.join(split_src, f"slice={half}"))
        run(jobs.start_alert_stream(jobs.read_stream(spark, split_src + "/*", metrics.schema, 1), out, ckpt))
    a, b = spark.read.parquet(os.path.join(workdir, "once_out")), spark.read.parquet(out)
    assert a.count() == a.distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_curation_equals_daily_runs(spark, small_dir, workdir):
    from lakerefine.plans.curation import curate_orders_by_day
    from lakerefine.schemas import CURATED_COLUMNS
    from lakerefine.sources.curated import scan_curated
    raw = spark.read.parquet(f"{small_dir}/raw_orders.parquet").select(*RAW_FILE_COLUMNS)
    src = os.path.join(workdir, "in")
    # Files cut across landing days, so most days arrive in several batches.
    land(raw, src, 4)
    landed, curated, ckpt = (os.path.join(workdir, x) for x in ("landed", "curated", "ckpt"))
    run(jobs.start_curate_orders(jobs.read_stream(spark, src + "/*", RAW_SCHEMA, 1), landed, curated, ckpt))
    got = scan_curated(spark, curated).select("processing_date", *CURATED_COLUMNS)
    expected = curate_orders_by_day(spark, small_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
