"""Validation and profiling jobs for the curated order table.

The curated table is checked in full (never a sample) against the sixteen
expectations of ``CURATED_SUITE``; the report and the column profiles are
saved before the load gate is applied.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.operators import dependencies, periods
from lakerefine.operators import expect as ex
from lakerefine.operators.profile import categorical_profile, numeric_profile
from lakerefine.schemas import CURATED_COLUMNS
from lakerefine.session import scratch_path, table_path
from lakerefine.sources.orders import read_raw

DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)
SUITE_THRESHOLD = 0.95


class GateFailed(RuntimeError):
    """Raised when a quality gate blocks a load."""


def curated_view(serving: DataFrame) -> DataFrame:
    """The serving table as the curated table: the 12 curated columns in declared order."""
    return serving.select(*CURATED_COLUMNS)


def serving_orders(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "serving_orders"))


def curated_table(spark: SparkSession, root: str) -> DataFrame:
    return curated_view(serving_orders(spark, root))


def _checks(df: DataFrame, kind: str) -> DataFrame:
    suite = [e for e in ex.CURATED_SUITE if e.kind == kind]
    return ex.run_suite(df, suite)


# ---------------------------------------------------------------- single checks


def expect_columns_check(spark, root) -> DataFrame:
    """Declared curated names versus the stored table's names, in order."""
    stored = serving_orders(spark, root)
    expected, observed = list(CURATED_COLUMNS), list(stored.columns)
    return stored.agg(F.count(F.lit(1)).alias("_n")).select(
        F.array(*[F.lit(c) for c in expected]).alias("expected"),
        F.array(*[F.lit(c) for c in observed]).alias("observed"),
        F.lit(expected == observed).alias("success"))


def _count_checks(spark, root, kind) -> DataFrame:
    return _checks(curated_table(spark, root), kind).select(
        "column", "element_count", "unexpected_count", "success")


def expect_not_null_checks(spark, root):
    return _count_checks(spark, root, "expect_not_null")


def expect_between_checks(spark, root):
    return _count_checks(spark, root, "expect_between")


def expect_regex_checks(spark, root):
    return _count_checks(spark, root, "expect_regex")


def expect_unique_checks(spark, root):
    return _count_checks(spark, root, "expect_unique")


def expect_in_set_checks(spark, root):
    return _count_checks(spark, root, "expect_in_set")


def expect_type_checks(spark, root) -> DataFrame:
    df = curated_table(spark, root)
    rows = []
    for e in ex.CURATED_SUITE:
        if e.kind != "expect_type":
            continue
        seen = df.schema[e.column].dataType.simpleString() if e.column in df.columns else None
        rows.append(F.struct(F.lit(e.column).alias("column"),
                             F.lit(e.args["type"]).alias("expected_type"),
                             F.lit(seen).cast("string").alias("observed_type"),
                             F.lit(seen == e.args["type"]).alias("success")))
    return df.agg(F.count(F.lit(1)).alias("_n")).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- suite


def run_suite(spark, root) -> DataFrame:
    return ex.run_suite(curated_table(spark, root)).select(
        "check_no", "expectation_type", "column", "success", "element_count", "unexpected_count")


def suite_summary(spark, root) -> DataFrame:
    return ex.suite_summary(ex.run_suite(curated_table(spark, root)))


def suite_gate(spark, root, threshold: float = SUITE_THRESHOLD) -> DataFrame:
    results = ex.run_suite(curated_table(spark, root))
    agg = results.agg(
        F.count(F.lit(1)).alias("_t"), F.count_if("success").alias("_s"),
        F.max("element_count").alias("records"))
    rate = F.coalesce(F.try_divide(F.col("_s") * 100.0, F.col("_t")), F.lit(0.0)).cast("double")
    return agg.select(rate.alias("success_rate"), F.lit(float(threshold)).alias("threshold"),
                      F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                      (rate >= F.lit(threshold * 100.0)).alias("passed"))


def quality_report(spark, root, as_of=DEFAULT_AS_OF, threshold: float = SUITE_THRESHOLD):
    df = curated_table(spark, root)
    return ex.quality_report(ex.run_suite(df), len(df.columns), as_of, threshold)


def numeric_profile_job(spark, root) -> DataFrame:
    return numeric_profile(curated_table(spark, root))


def categorical_profile_job(spark, root) -> DataFrame:
    return categorical_profile(curated_table(spark, root))


def validate(curated: DataFrame, reports_root: str | None, as_of=DEFAULT_AS_OF,
             threshold: float = SUITE_THRESHOLD, raise_on_failure: bool = True) -> DataFrame:
    """Check ``curated`` against the suite, save report and profiles, then gate.

    The suite rows (one per check) are cached once and reused by the report
    and the gate. Reports are saved before the gate can raise.
    """
    from lakerefine.sources.reports import stamp_of, write_report
    results = ex.run_suite(curated).cache()
    report = ex.quality_report(results, len(curated.columns), as_of, threshold)
    if reports_root:
        stamp = stamp_of(as_of)
        write_report(report, reports_root, "quality_report", stamp)
        write_report(numeric_profile(curated), reports_root, "numeric_profile", stamp)
        write_report(categorical_profile(curated), reports_root, "categorical_profile", stamp)
    verdict = report.select("passed", "success_rate").first()
    if raise_on_failure and not verdict["passed"]:
        raise GateFailed(f"suite pass rate {verdict['success_rate']:.2f}% is below "
                         f"{threshold * 100:.2f}%")
    return results


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the raw feed determine others, to find keys and rules that the data keeps."""
    return dependencies.column_dependencies(read_raw(spark, table_path(root, "raw_orders")))


def period_profiles(spark: SparkSession, root: str, periods_wanted=None, store: str | None = None) -> DataFrame:
    """Summarise every processing date of the serving table into ``store``, and answer from there."""
    store = store or scratch_path(spark, "summaries")
    periods.store_summaries(periods.daily_summaries(spark.read.parquet(table_path(root, "serving_orders"))), store)
    return periods.profile_periods(spark.read.parquet(store), periods_wanted)
