"""Intake jobs over the raw order feed: day loads, staging, schema, rules, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.parse import parse_date
from lakerefine.operators.rules import filter_rules, quarantine, stage_rows
from lakerefine.operators.sample import bounded_sample
from lakerefine.plans.publish import DEFAULT_DAY
from lakerefine.plans.quality import curated_table, validate
from lakerefine.schemas import RAW_COLUMNS
from lakerefine.session import scratch_path, table_path
from lakerefine.sources.orders import conform_schema, read_landing_day, read_raw
from lakerefine.sources.staging import copy_to_staging, read_staged


def _raw_path(root: str) -> str:
    return table_path(root, "raw_orders")


def load_raw_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Raw rows that landed on ``day``, in the declared ten columns."""
    return read_landing_day(spark, _raw_path(root), day)


def copy_day_to_staging(spark: SparkSession, root: str, day=DEFAULT_DAY,
                        staging_root: str | None = None) -> DataFrame:
    """Copy ``day`` to staging and return the staged copy as read back."""
    staging_root = staging_root or scratch_path(spark, "staging")
    copy_to_staging(read_landing_day(spark, _raw_path(root), day), staging_root, day)
    return read_staged(spark, staging_root, day)


def stage_raw_orders(spark: SparkSession, root: str, day=DEFAULT_DAY,
                     staging_root: str | None = None) -> DataFrame:
    """Stage ``day``: raw rows tagged with a rule verdict and a completeness score,
    written to the staging folder of the day and returned as read back."""
    staging_root = staging_root or scratch_path(spark, "staged")
    tagged = stage_rows(read_landing_day(spark, _raw_path(root), day)).select(
        *RAW_COLUMNS, "validation_status", "quality_score")
    path = f"{staging_root.rstrip('/')}/landing_date={day}"
    tagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*RAW_COLUMNS, "validation_status", "quality_score")


def staging_profile(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Staged rows and mean completeness per validation status."""
    staged = stage_rows(read_landing_day(spark, _raw_path(root), day))
    return (staged.groupBy("validation_status")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.avg("quality_score").alias("mean_quality_score")))


def conform_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    return conform_schema(read_raw(spark, _raw_path(root)))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    return filter_rules(read_raw(spark, _raw_path(root)))


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(read_raw(spark, _raw_path(root)))


def sample_orders(spark: SparkSession, root: str, cap: int = 10_000, fraction: float = 0.1,
                  seed: int = 42) -> DataFrame:
    return bounded_sample(read_raw(spark, _raw_path(root)), cap, fraction, seed)


def validate_orders(spark: SparkSession, root: str, reports_root: str | None = None,
                    raise_on_failure: bool = True) -> DataFrame:
    """Check the whole curated table; save report and profiles; gate the load.

    With ``raise_on_failure`` the job fails (after saving the report) when
    fewer than 95% of checks pass; otherwise the check rows are returned
    either way.
    """
    reports_root = reports_root or scratch_path(spark, "reports")
    return validate(curated_table(spark, root), reports_root, raise_on_failure=raise_on_failure)


def validation_checks(spark: SparkSession, root: str, reports_root: str | None = None) -> DataFrame:
    """The validation job's check rows, with report and profiles saved.

    The gate verdict is recorded in the saved report instead of failing the
    job, for callers that need the rows of a failing suite.
    """
    return validate_orders(spark, root, reports_root, raise_on_failure=False)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each business rule per landing day (a row failing two rules counts
    under both), to watch rule failures over time."""
    failed = quarantine(read_raw(spark, _raw_path(root)))
    return (failed.select("landing_date", F.explode("failed_rules").alias("rule"))
            .groupBy("landing_date", "rule").agg(F.count(F.lit(1)).alias("failed_rows")))


def latest_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id: the version from its latest landing day.

    Orders are sometimes re-sent on a later day with a corrected amount; the
    latest landing wins, then the latest upstream processing time, then the
    largest remaining column values, so the pick is deterministic. Computed
    as a grouped ``max_by`` (combined map-side), so an id with very many
    versions never gathers them in one place.
    """
    raw = read_raw(spark, _raw_path(root))
    rank = F.struct("landing_date", "processing_timestamp", "order_amount", "order_date",
                    "customer_name", "email", "phone", "address", "product_category")
    latest = raw.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in raw.columns if c != "id"]), rank).alias("v"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select("id", "v.*", "versions")


def late_arrivals(spark: SparkSession, root: str, months: int = 1) -> DataFrame:
    """Per landing day: rows, rows with a valid order date, rows whose order
    date is more than ``months`` months before the landing day, and the
    largest lateness in days, to watch upstream lateness."""
    raw = read_raw(spark, _raw_path(root))
    parsed = parse_date("order_date")
    lateness = F.datediff("landing_date", parsed)
    late = parsed < F.add_months("landing_date", -months)
    return (raw.groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(parsed).alias("dated_rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max(lateness).alias("max_lateness_days")))
