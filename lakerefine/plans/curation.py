"""Curation of the raw order feed into clean, masked, numbered, scored rows.

The daily job reads raw orders, removes exact copies, cleanses and masks the
contact fields, drops rows failing the four business rules, numbers the kept
rows into customer ids, scores the result, and stamps every row with the
score and the run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.parse import cast_amount, parse_date
from lakerefine.functions.timeseries import as_date, as_utc
from lakerefine.operators.cleanse import (
    cleanse_contacts, cleanse_keys, project_curated, stamp_audit,
)
from lakerefine.operators.dedup import dedup_rows
from lakerefine.operators.ordering import number_rows
from lakerefine.operators.profile import (
    approx_unique_profile, duplicate_profile, null_profile, quality_score,
)
from lakerefine.operators.rules import filter_rules
from lakerefine.schemas import CURATED_COLUMNS, RAW_COLUMNS, RAW_FILE_COLUMNS
from lakerefine.session import table_path
from lakerefine.sources.orders import read_landing_day, read_raw

DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)
DEFAULT_DAY = "2024-03-31"
SCORE_THRESHOLD = 0.85

# Columns scored after numbering: the raw file columns (name standardised in
# place), the six cleansed, the two masked, the flag and the customer id.
SCORED_COLUMNS = RAW_COLUMNS + [
    "email_cleaned", "phone_cleaned", "address_normalized", "order_date_parsed",
    "order_amount_decimal", "product_category_standardized", "email_hash",
    "phone_masked", "pii_masked", "customer_id",
]

_RAW_NAME = "_lr_raw_name"


def customer_id_order(name: str = "customer_name", raw_name: str = _RAW_NAME) -> list:
    """Total order used for customer ids: standardised name, e-mail pseudonym,
    then every raw column so that equal names never tie. Ascending, nulls first."""
    cols = [name, "email_hash", "id", "processing_timestamp", "landing_date", "order_amount",
            "order_date", "email", "phone", "address", "product_category", raw_name]
    return [F.col(c).asc_nulls_first() for c in cols]


def customer_id(n) -> Column:
    """``CUST_`` + the number padded to at least six digits, never cut."""
    return F.format_string("CUST_%06d", n)


@dataclass
class CurationResult:
    curated: DataFrame
    score: float
    records: int


def _with_landing(df: DataFrame) -> DataFrame:
    if "landing_date" not in df.columns:
        df = df.withColumn("landing_date", F.lit(None).cast("date"))
    return df


def assign_ids(cleansed: DataFrame, batch_by=()) -> DataFrame:
    """Number cleansed rows gap-free into ``customer_id`` (distributed, no single task).

    With ``batch_by`` numbering restarts at 1 in every batch.
    """
    numbered = number_rows(cleansed, customer_id_order(), out="_lr_n", group_by=list(batch_by), few_groups=True)
    return numbered.withColumn("customer_id", customer_id(F.col("_lr_n"))).drop("_lr_n")


def _kept_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that pass the rules, with the columns ordering needs.

    Phone, address and category cleansing waits until after numbering, so the
    sampling pass of the range sort does not evaluate it.
    """
    raw = _with_landing(raw.select(*[c for c in RAW_FILE_COLUMNS if c in raw.columns]))
    deduped = dedup_rows(raw)
    cleansed = cleanse_keys(deduped.withColumn(_RAW_NAME, F.col("customer_name")))
    return filter_rules(cleansed, cleansed=True, name="customer_name",
                        amount="order_amount_decimal", order_date="order_date_parsed")


def curate(raw: DataFrame, as_of=DEFAULT_AS_OF, mask_formatted: bool = False) -> CurationResult:
    """Run the curation chain on raw order rows as one batch.

    Steps: drop exact copies (all columns) -> standardise, cleanse, mask ->
    keep rows passing the four rules -> number gap-free -> score the
    intermediate once -> stamp score, flag and ``as_of``. Returns the 12
    curated columns plus the score and row count of the batch.
    """
    numbered = cleanse_contacts(assign_ids(_kept_rows(raw)), mask_formatted)
    # customer_id is unique, so the intermediate has no duplicate rows.
    row = quality_score(numbered, SCORED_COLUMNS, unique_key="customer_id").first()
    score = float(row["score"])
    curated = project_curated(stamp_audit(numbered, F.lit(score), F.lit(as_utc(as_of))))
    return CurationResult(curated, score, int(row["total_records"]))


def run_time_of(day_col, as_of=None) -> Column:
    """``as_of``, or else 02:00 UTC on the day after ``day_col``, a landing day's default run time."""
    if as_of is not None:
        return F.lit(as_utc(as_of))
    day = F.col(day_col) if isinstance(day_col, str) else day_col
    return F.timestamp_seconds((F.unix_date(day) + 1).cast("long") * 86400 + 7200)


def curate_by_day(raw: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Curate every landing day of ``raw`` as its own daily run, in one pass.

    Returns ``(curated, scores)``: the curated rows with ``processing_date``
    (the landing day) and the run time, ``as_of`` or else their day's own, and one row per day with
    ``processing_date, records, score``. Numbering restarts each day and each
    day is scored on its own; the work is one set of distributed stages for
    all days instead of one job chain per day.
    """
    numbered = cleanse_contacts(assign_ids(_kept_rows(raw), batch_by=["landing_date"]))
    aggs = [F.count(F.lit(1)).alias("records")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(SCORED_COLUMNS)]
    per_day = numbered.groupBy("landing_date").agg(*aggs)
    n = F.col("records").cast("double")
    mean_null = sum((F.col(f"_n{i}").cast("double") * 100.0 / n
                     for i in range(len(SCORED_COLUMNS))), F.lit(0.0)) / len(SCORED_COLUMNS)
    scores = per_day.select(F.col("landing_date").alias("processing_date"), "records",
                            F.greatest(F.lit(0.0), F.lit(100.0) - mean_null).alias("score"))
    # One row per day, so the curated rows need no shuffle for it.
    stamped = numbered.join(F.broadcast(scores.withColumnRenamed("processing_date", "landing_date")),
                            "landing_date")
    audited = stamp_audit(stamped, F.col("score"), run_time_of("landing_date", as_of))
    curated = project_curated(audited.withColumn("processing_date", F.col("landing_date")),
                              keep=["processing_date"])
    return curated, scores


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "raw_orders"))


# ----------------------------------------------------------------- jobs


def curate_orders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated rows for the whole raw order feed."""
    return curate(raw_orders(spark, root), as_of).curated


def score_gate_row(spark: SparkSession, score: float, records: int,
                   threshold: float = SCORE_THRESHOLD) -> DataFrame:
    return spark.range(1).select(
        F.lit(score).cast("double").alias("score"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(records).cast("long").alias("records"),
        (F.lit(score) >= F.lit(threshold * 100)).alias("passed"))


def score_gate(spark: SparkSession, root: str, threshold: float = SCORE_THRESHOLD,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the curated batch scores high enough to be written (empty passes)."""
    result = curate(raw_orders(spark, root), as_of)
    return score_gate_row(spark, result.score, result.records, threshold)


def dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw row once."""
    return dedup_rows(raw_orders(spark, root))


def assign_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free customer ids over distinct raw rows, by standardised name and pseudonym."""
    raw = dedup_rows(raw_orders(spark, root))
    prepared = raw.withColumns({
        _RAW_NAME: F.col("customer_name"),
        "customer_name": fx.standardize("customer_name"),
        "email_hash": fx.mask_email(fx.clean_email("email")),
    })
    numbered = assign_ids(prepared)
    return numbered.select("id", F.col("customer_name").alias("customer_name_standardized"),
                           "email_hash", "customer_id")


def standardize_text(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_orders(spark, root)
    return raw.select("id", fx.standardize("customer_name").alias("customer_name"),
                      fx.standardize("product_category").alias("product_category"))


def clean_emails(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders(spark, root).select("id", "email", fx.clean_email("email").alias("email_cleaned"))


def clean_phones(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders(spark, root).select("id", "phone", fx.clean_phone("phone").alias("phone_cleaned"))


def normalize_addresses(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders(spark, root).select(
        "id", "address", fx.normalize_address("address").alias("address_normalized"))


def parse_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders(spark, root).select(
        "id", "order_date", parse_date("order_date").alias("order_date_parsed"))


def cast_amounts(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders(spark, root).select(
        "id", "order_amount", cast_amount("order_amount").alias("order_amount_decimal"))


def mask_emails(spark: SparkSession, root: str) -> DataFrame:
    cleaned = fx.clean_email("email")
    return raw_orders(spark, root).select(
        "id", cleaned.alias("email_cleaned"), fx.mask_email(cleaned).alias("email_hash"))


def mask_phones(spark: SparkSession, root: str) -> DataFrame:
    return raw_orders(spark, root).select("id", "phone", fx.mask_phone("phone").alias("phone_masked"))


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(raw_orders(spark, root))


def raw_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profile(raw_orders(spark, root))


def raw_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Score of the raw feed over the nine raw file columns."""
    return quality_score(raw_orders(spark, root), RAW_COLUMNS)


def raw_approx_unique_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_profile(raw_orders(spark, root))


def run_summary_row(raw: DataFrame, result: CurationResult, day, as_of) -> DataFrame:
    """One-row summary of a curation run: rows in and out, duplicates, scores.

    The initial score and the duplicate count come from one aggregate over
    the raw rows.
    """
    cols = RAW_COLUMNS
    agg = raw.agg(
        F.count(F.lit(1)).alias("initial_records"),
        F.count_distinct(F.struct(*cols)).alias("_d9"),
        F.count_distinct(F.struct(*[c for c in RAW_FILE_COLUMNS if c in raw.columns])).alias("_d"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    n = F.col("initial_records").cast("double")
    share = lambda part: F.coalesce(F.try_divide(part.cast("double") * 100.0, n), F.lit(0.0))
    mean_null = sum((share(F.col(f"_n{i}")) for i in range(len(cols))), F.lit(0.0)) / len(cols)
    initial = F.greatest(F.lit(0.0),
                         F.lit(100.0) - mean_null - share(F.col("initial_records") - F.col("_d9")))
    final = F.lit(result.score).cast("double")
    return agg.select(
        F.lit(as_date(day)).alias("processing_date"),
        "initial_records",
        F.lit(result.records).cast("long").alias("final_records"),
        (F.col("initial_records") - F.lit(result.records)).cast("long").alias("records_removed"),
        initial.alias("initial_quality_score"),
        final.alias("final_quality_score"),
        (final - initial).alias("quality_improvement"),
        (F.col("initial_records") - F.col("_d")).alias("duplicates_removed"),
        F.lit(True).alias("pii_masked"),
        F.lit(as_utc(as_of)).cast("timestamp").alias("processing_timestamp"))


def default_run_time(day) -> datetime:
    """02:00 UTC on the day after the landing day."""
    d = as_date(day)
    return datetime(d.year, d.month, d.day, 2, tzinfo=timezone.utc) + timedelta(days=1)


def run_summary(spark: SparkSession, root: str, day=DEFAULT_DAY, as_of=None) -> DataFrame:
    """Summary of the daily run for landing day ``day``."""
    as_of = as_of or default_run_time(day)
    raw = read_landing_day(spark, table_path(root, "raw_orders"), day)
    result = curate(raw, as_of)
    return run_summary_row(raw, result, day, as_of)


def curate_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of every landing day, each day curated as its own daily run.

    Numbering restarts at CUST_000001 each day, each day carries its own score
    and its default run time (02:00 UTC the next day), and ``processing_date``
    is the landing day; all days are computed in one pass.
    """
    curated, _ = curate_by_day(raw_orders(spark, root))
    return curated.select("processing_date", *CURATED_COLUMNS)
