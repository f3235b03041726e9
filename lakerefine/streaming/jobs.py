"""Streaming versions of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakerefine.operators import alerts as al
from lakerefine.operators.rules import stage_rows
from lakerefine.schemas import RAW_FILE_COLUMNS
from lakerefine.session import remove_scratch, scratch_path


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Files landing under ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- running counts


def status_counts_stream(runs: DataFrame) -> DataFrame:
    """Running count of log rows per pipeline and status (no time window)."""
    return runs.groupBy("pipeline_name", "status").agg(F.count(F.lit(1)).alias("run_count"))


def start_status_counts(runs: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the counts table at ``sink`` current.

    The aggregate runs in complete mode; each micro-batch replaces the sink
    with the full (small) counts table, so a replayed batch rewrites the same
    content. State and offsets live in ``checkpoint``.
    """
    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(sink)

    writer = (status_counts_stream(runs).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(replace))
    return _run(writer, available_now)


# ---------------------------------------------------------------- failure feed


def failure_feed_stream(acts: DataFrame) -> DataFrame:
    return (acts.where(F.col("status") == "Failed")
            .select("ts", "activity_name", "error", "pipeline_name", "run_id"))


def start_failure_feed(acts: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append failed activities to a Parquet folder, exactly once per input row."""
    writer = (failure_feed_stream(acts).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


# ---------------------------------------------------------------- staging


def start_stage_orders(raw: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Tag landed raw rows and append them, partitioned by landing date."""
    staged = stage_rows(raw.select(*RAW_FILE_COLUMNS)).select(
        *RAW_FILE_COLUMNS, "validation_status", "quality_score")
    writer = (staged.writeStream.outputMode("append").format("parquet")
              .partitionBy("landing_date")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


# ---------------------------------------------------------------- curation


def start_curate_orders(raw: DataFrame, landed: str, curated_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the curated table current as raw files land, instead of once a day.

    Each micro-batch is first kept as it arrived under ``landed/epoch=N``
    (replaced if the batch is replayed), in a folder per landing day, so later
    batches read only the days they touch. Every landing day the batch touches
    is then curated again from all of its landed rows, exactly as the daily
    run would (numbering and score per day, run time 02:00 UTC the next day),
    and its curated folder is replaced. When a day's last file has landed its
    folder equals the daily run's output, whatever the order and grouping of
    the files; a replayed batch rewrites the same folders.
    """
    from lakerefine.plans.curation import curate_by_day
    from lakerefine.sources.curated import replace_dates
    from lakerefine.sources.orders import read_landing_days

    def curate_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("landing_date").parquet(f"{landed.rstrip('/')}/epoch={epoch}")
        days = [r[0] for r in batch.select("landing_date").distinct().collect()
                if r[0] is not None]
        if not days:
            return
        curated, _ = curate_by_day(read_landing_days(spark, landed, days))
        staged = scratch_path(spark, "stream-curated")
        curated.hint("rebalance", "processing_date").write.partitionBy("processing_date").parquet(staged)
        replace_dates(spark.read.parquet(staged), curated_root, days)
        remove_scratch(spark, staged)

    writer = (raw.select(*RAW_FILE_COLUMNS).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(curate_batch))
    return _run(writer, available_now)


# ---------------------------------------------------------------- alerts


def alert_stream(metrics: DataFrame, rules=tuple(al.STANDING_RULES),
                 delay: str = "10 minutes") -> DataFrame:
    """The threshold rules over a metrics stream, one alert row per closed window.

    The watermark trails the newest event time by ``delay``; a window is
    emitted once, after the watermark passes its end, and its state is then
    dropped. Rows later than the watermark may be left out.
    """
    timed = metrics.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", delay)
    out = None
    for rule in rules:
        fired = al.threshold_alerts(timed, rule)
        out = fired if out is None else out.unionByName(fired)
    return out


def start_alert_stream(metrics: DataFrame, sink: str, checkpoint: str,
                       rules=tuple(al.STANDING_RULES), delay: str = "10 minutes",
                       available_now: bool = True) -> StreamingQuery:
    writer = (alert_stream(metrics, rules, delay).writeStream.outputMode("append")
              .format("parquet").option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, available_now)


def open_window_alerts(metrics: DataFrame, watermark, rules=tuple(al.STANDING_RULES)) -> DataFrame:
    """Alerts of windows still open at ``watermark`` (end after it), from a batch read.

    Used to flush the windows a stopped stream has not emitted yet.
    """
    out = None
    for rule in rules:
        fired = al.threshold_alerts(metrics, rule).where(F.col("window_end") > F.lit(watermark))
        out = fired if out is None else out.unionByName(fired)
    return out


