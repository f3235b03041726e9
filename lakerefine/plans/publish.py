"""The daily publish run and its resumable backfill.

A run for landing day D: copy the day's raw rows to staging, curate them,
stop if the score is below the threshold, replace the curated folder of D,
read it back and compare counts, validate the written rows against the
suite, save the run summary, quality report and profiles, and, if the suite
gate passes, upsert the rows into the serving store. Rerunning a day gives
the same serving table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.timeseries import as_date, as_utc
from lakerefine.operators import expect as ex
from lakerefine.operators.profile import categorical_profile, numeric_profile
from lakerefine.plans.curation import SCORE_THRESHOLD, curate_by_day, run_time_of
from lakerefine.plans.quality import SUITE_THRESHOLD
from lakerefine.schemas import CURATED_COLUMNS, RAW_COLUMNS, SERVING_COLUMNS
from lakerefine.session import path_exists, remove_scratch, scratch_path, table_path
from lakerefine.sources.curated import replace_dates, scan_curated
from lakerefine.sources.orders import read_landing_days
from lakerefine.sources.reports import write_reports_by_stamp
from lakerefine.sources.serving import read_serving, upsert_partitions
from lakerefine.sources.staging import copy_days_to_staging, read_staged_days

DEFAULT_DAY = "2024-03-31"


@dataclass(frozen=True)
class Layout:
    """Folders of one deployment: staging, curated, reports, serving, journal, scratch."""
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def staging(self): return self.path("staging")

    @property
    def curated(self): return self.path("curated")

    @property
    def reports(self): return self.path("reports")

    @property
    def serving(self): return self.path("serving")

    @property
    def journal(self): return self.path("journal")


@dataclass
class RunOutcome:
    day: str
    score: float
    records: int
    score_passed: bool
    written: bool = False
    counts_match: bool | None = None
    suite_passed: bool | None = None
    loaded: bool = False


def init_serving_store(serving: DataFrame, layout: Layout) -> None:
    """Load an existing serving table into the store, partitioned by processing date."""
    (serving.select(*SERVING_COLUMNS).hint("rebalance", "processing_date")
     .write.mode("overwrite").partitionBy("processing_date").parquet(layout.serving))


def _stamp_of_run(as_of=None, day_col: str = "processing_date") -> Column:
    """Folder stamp of a run: ``as_of``, or else the day's default run time (02:00 UTC the next day)."""
    if as_of is not None:
        return F.lit(as_utc(as_of).strftime("%Y%m%dT%H%M%SZ"))
    return F.concat(F.date_format(F.date_add(F.col(day_col), 1), "yyyyMMdd"), F.lit("T020000Z"))


def _summaries(staged: DataFrame, scores: DataFrame, as_of=None) -> DataFrame:
    """Run summary rows, one per landing day, from one aggregate over the staged rows."""
    cols = RAW_COLUMNS
    # The rows of a day share their landing date, so copies are the same with and without it.
    agg = staged.groupBy(F.col("landing_date").alias("processing_date")).agg(
        F.count(F.lit(1)).alias("initial_records"),
        F.count_distinct(F.struct(*cols)).alias("_distinct"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    n = F.col("initial_records").cast("double")
    mean_null = sum((F.col(f"_n{i}").cast("double") * 100.0 / n for i in range(len(cols))),
                    F.lit(0.0)) / len(cols)
    initial = F.greatest(F.lit(0.0), F.lit(100.0) - mean_null
                         - (F.col("initial_records") - F.col("_distinct")).cast("double") * 100.0 / n)
    final = F.coalesce(F.col("score"), F.lit(100.0))
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return agg.join(scores, "processing_date", "left").select(
        "processing_date", "initial_records", records.alias("final_records"),
        (F.col("initial_records") - records).alias("records_removed"),
        initial.alias("initial_quality_score"), final.alias("final_quality_score"),
        (final - initial).alias("quality_improvement"),
        (F.col("initial_records") - F.col("_distinct")).alias("duplicates_removed"),
        F.lit(True).alias("pii_masked"),
        run_time_of("processing_date", as_of).alias("processing_timestamp"))


def publish_days(spark: SparkSession, raw_path: str, layout: Layout, days,
                 score_threshold: float = SCORE_THRESHOLD,
                 suite_threshold: float = SUITE_THRESHOLD,
                 parallel_writes: int = 8, as_of=None,
                 on_finished: Callable[[list[RunOutcome]], None] | None = None) -> list[RunOutcome]:
    """Run the daily publish for several landing days in one pass.

    Each day is its own run with its own numbering, score, gates and
    reports, exactly as if published alone at ``as_of``, or else at its default
    run time (02:00 UTC the next day); days never affect each other because a day's rows
    only ever land in its own processing-date partition. The heavy steps
    (staging copy, curation, validation, profiles, upsert) run once for all
    days; only the replacement of each day's curated folder is per day.

    ``on_finished`` hears of days as soon as a gate has blocked them or their rows
    are in the serving store.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return []
    copy_days_to_staging(read_landing_days(spark, raw_path, days), layout.staging)
    return _publish_staged(spark, layout, days, score_threshold, suite_threshold, parallel_writes, as_of, on_finished)


def _publish_staged(spark: SparkSession, layout: Layout, days: list, score_threshold: float,
                    suite_threshold: float, parallel_writes: int = 8, as_of=None,
                    on_finished: Callable[[list[RunOutcome]], None] | None = None) -> list[RunOutcome]:
    """``publish_days`` for ascending dates whose rows are in staging already."""
    def finished(some: list) -> None:
        if some and on_finished:
            on_finished([outcomes[d] for d in some])

    staged = read_staged_days(spark, layout.staging, days)
    curated, _ = curate_by_day(staged, as_of)
    batch = scratch_path(spark, "curated-batch")
    curated.hint("rebalance", "processing_date").write.partitionBy("processing_date").parquet(batch)
    # Every written row carries its day's score, so the curation does not run again for them.
    scored = spark.read.parquet(batch).groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("records"), F.first("data_quality_score").alias("score")).collect()
    scores = spark.createDataFrame(scored, "processing_date date, records long, score double")
    by_day = {r["processing_date"]: r for r in scored}
    outcomes = {}
    for d in days:
        row = by_day.get(d)
        score = float(row["score"]) if row else 100.0
        records = int(row["records"]) if row else 0
        outcomes[d] = RunOutcome(d.isoformat(), score, records, score >= score_threshold * 100)
    passing = [d for d in days if outcomes[d].score_passed]
    finished([d for d in days if not outcomes[d].score_passed])
    if not passing:
        remove_scratch(spark, batch)
        return [outcomes[d] for d in days]

    replace_dates(spark.read.parquet(batch), layout.curated, passing, parallel_writes)
    remove_scratch(spark, batch)
    for d in passing:
        outcomes[d].written = True
    # Every check, profile and the load below read these rows.
    written = scan_curated(spark, layout.curated).where(F.col("processing_date").isin(passing)).cache()
    try:
        for r in written.groupBy("processing_date").agg(F.count(F.lit(1)).alias("saved")).collect():
            outcomes[r["processing_date"]].counts_match = r["saved"] == outcomes[r["processing_date"]].records
        for d in passing:
            if outcomes[d].counts_match is None:
                outcomes[d].counts_match = outcomes[d].records == 0

        staged_passing = staged.where(F.col("landing_date").isin(passing))
        results = ex.run_suite(written, group_by=["processing_date"]).cache()
        report = ex.quality_report(results, len(CURATED_COLUMNS), run_time_of("processing_date", as_of),
                                   suite_threshold, group_by=["processing_date"])
        reports = [
            (_summaries(staged_passing, scores, as_of), "run_summary", F.col("processing_date").cast("string")),
            (report, "quality_report", _stamp_of_run(as_of)),
            (numeric_profile(written, group_by=["processing_date"]), "numeric_profile", _stamp_of_run(as_of)),
            (categorical_profile(written, group_by=["processing_date"]), "categorical_profile",
             _stamp_of_run(as_of)),
        ]
        # The four report kinds are independent jobs; they are saved side by side,
        # all before any load happens.
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            list(pool.map(lambda r: write_reports_by_stamp(r[0], layout.reports, r[1], r[2]), reports))
        verdicts = {r["processing_date"]: r["passed"]
                    for r in report.select("processing_date", "passed").collect()}
        results.unpersist()
        loaded = []
        for d in passing:
            o = outcomes[d]
            o.suite_passed = bool(verdicts.get(d, o.records == 0))
            if o.suite_passed and o.counts_match:
                o.loaded = True
                if o.records:
                    loaded.append(d)
        finished([d for d in passing if d not in loaded])
        if loaded:
            upsert_partitions(spark, layout.serving,
                              written.where(F.col("processing_date").isin(loaded))
                              .select(*SERVING_COLUMNS),
                              scratch_path(spark, "serving-merge"))
            finished(loaded)
    finally:
        written.unpersist()
    return [outcomes[d] for d in days]


def publish_day(spark: SparkSession, raw_path: str, layout: Layout, day,
                score_threshold: float = SCORE_THRESHOLD,
                suite_threshold: float = SUITE_THRESHOLD, as_of=None) -> RunOutcome:
    """Run the daily publish for landing day ``day``; see the module docstring."""
    return publish_days(spark, raw_path, layout, [day], score_threshold, suite_threshold, as_of=as_of)[0]


def _finished_days(spark: SparkSession, layout: Layout) -> set[str]:
    if not path_exists(spark, layout.journal):
        return set()
    rows = spark.read.json(layout.journal).select("day").distinct().collect()
    return {str(r["day"]) for r in rows}


def _record_days(spark: SparkSession, layout: Layout, outcomes: list[RunOutcome]) -> None:
    rows = spark.createDataFrame([(o.day, o.loaded, o.score) for o in outcomes],
                                 "day string, loaded boolean, score double")
    (rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").json(layout.journal))


def backfill(spark: SparkSession, raw_path: str, layout: Layout, days_per_pass: int = 31,
             stop_after: int | None = None, score_threshold: float = SCORE_THRESHOLD,
             suite_threshold: float = SUITE_THRESHOLD) -> list[RunOutcome]:
    """Publish every landing day in ascending order, resuming after a stop.

    Pending days are copied to staging together, so the feed is read once however many
    passes follow, and published ``days_per_pass`` at a time. Each is recorded in the
    journal as soon as it is loaded or blocked, and on restart recorded days are
    skipped. The other days of a pass cut short are run again; nothing is
    duplicated, as every step of a day replaces rather than appends.
    ``stop_after`` ends the run after that many days (to exercise restarts).
    """
    days = [r["landing_date"] for r in
            spark.read.parquet(raw_path).select("landing_date")
            .where(F.col("landing_date").isNotNull()).distinct().orderBy("landing_date").collect()]
    done = _finished_days(spark, layout)
    pending = [d for d in days if d.isoformat() not in done]
    if stop_after is not None:
        pending = pending[:stop_after]
    if pending:
        copy_days_to_staging(read_landing_days(spark, raw_path, pending), layout.staging)
    outcomes = []
    for i in range(0, len(pending), days_per_pass):
        chunk = pending[i:i + days_per_pass]
        outcomes.extend(_publish_staged(spark, layout, chunk, score_threshold, suite_threshold,
                                        on_finished=lambda done: _record_days(spark, layout, done)))
    return outcomes


# ---------------------------------------------------------------- jobs


def _fresh_layout(spark: SparkSession, root: str, purpose: str) -> Layout:
    """A new deployment under the checkpoint folder whose serving store starts
    as the ``serving_orders`` table of ``root``."""
    layout = Layout(scratch_path(spark, purpose))
    init_serving_store(spark.read.parquet(table_path(root, "serving_orders")), layout)
    return layout


def publish_orders(spark: SparkSession, root: str, day=DEFAULT_DAY,
                   score_threshold: float = SCORE_THRESHOLD,
                   suite_threshold: float = SUITE_THRESHOLD, as_of=None) -> DataFrame:
    """Serving table after the daily publish of landing day ``day``, run at ``as_of``."""
    layout = _fresh_layout(spark, root, "publish")
    publish_day(spark, table_path(root, "raw_orders"), layout, day, score_threshold, suite_threshold, as_of)
    return read_serving(spark, layout.serving)


def backfill_orders(spark: SparkSession, root: str,
                    score_threshold: float = SCORE_THRESHOLD,
                    suite_threshold: float = SUITE_THRESHOLD) -> DataFrame:
    """Serving table after publishing every landing day in order."""
    layout = _fresh_layout(spark, root, "backfill")
    backfill(spark, table_path(root, "raw_orders"), layout,
             score_threshold=score_threshold, suite_threshold=suite_threshold)
    return read_serving(spark, layout.serving)
