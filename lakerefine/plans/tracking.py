"""Order tracking: each order's current state across its deliveries and the serving table.

Orders are sent again when they change or were rejected. These jobs reduce the
deliveries of an order with grouped minimums and maximums, which combine
map-side, so an order delivered very often never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.parse import cast_amount
from lakerefine.operators import drift, history
from lakerefine.operators.dedup import dedup_rows
from lakerefine.operators.repair import repair_formats
from lakerefine.operators.rules import passes_rules, quarantine, rule_columns
from lakerefine.session import checkpoint_root, scratch_path, table_path
from lakerefine.sources.orders import read_raw


def accepted_version(raw: DataFrame) -> Column:
    """Aggregate: ``landing_date, processing_timestamp, amount`` of the latest delivery that
    passes the business rules, null if none does. Among equals the largest amount counts."""
    return F.max(F.when(passes_rules(raw), F.struct(
        "landing_date", "processing_timestamp",
        cast_amount("order_amount", raw.schema["order_amount"].dataType).alias("amount"))))


def reconcile(raw: DataFrame, serving: DataFrame) -> DataFrame:
    """Orders whose latest accepted delivery and latest loaded row disagree, one row per id.

    Both sides are reduced to one row per id before they meet.
    """
    source = raw.groupBy("id").agg(accepted_version(raw).alias("source")).where("source is not null")
    loaded = serving.groupBy("id").agg(F.max(F.struct(
        "processing_date", F.col("order_amount_usd").alias("amount"))).alias("loaded"))
    amount, loaded_amount = F.col("source.amount"), F.col("loaded.amount")
    issue = (F.when(F.col("loaded").isNull(), "missing").when(F.col("source").isNull(), "unexpected")
             .when(~amount.eqNullSafe(loaded_amount), "amount_differs"))
    return (source.join(loaded, "id", "full").withColumn("issue", issue).where("issue is not null")
            .select("id", "issue", "source.landing_date", amount.alias("source_amount"),
                    "loaded.processing_date", loaded_amount.alias("loaded_amount"),
                    (F.coalesce(amount, F.lit(0).cast("decimal(10,2)"))
                     - F.coalesce(loaded_amount, F.lit(0).cast("decimal(10,2)")))
                    .cast("decimal(11,2)").alias("difference")))


def reconcile_serving(spark: SparkSession, root: str) -> DataFrame:
    """Orders missing from the serving table, unexpected there, or there with another amount."""
    return reconcile(read_raw(spark, table_path(root, "raw_orders")),
                     spark.read.parquet(table_path(root, "serving_orders")))


def sales_mart(serving: DataFrame) -> DataFrame:
    """Orders, revenue and customers per day and per month and product category.

    Each order counts once, in the version of its latest processing date.
    """
    current = serving.groupBy("id").agg(F.max(F.struct(
        "processing_date", "order_date", "order_amount_usd", "product_category_standardized", "email_hash"))
        .alias("o")).select("o.*")
    periods = F.inline(F.array(
        F.struct(F.lit("day").alias("grain"), F.col("order_date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("order_date", "month").alias("period_start"))))
    return (current.select("*", periods).groupBy("grain", "period_start", "product_category_standardized")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_amount_usd").cast("decimal(22,2)").alias("revenue"),
                 F.countDistinct("email_hash").alias("customer_count")))


def build_sales_mart(spark: SparkSession, root: str, mart_path: str | None = None) -> DataFrame:
    """Write the sales mart to ``mart_path``, a new folder, and return it as read back."""
    mart_path = mart_path or scratch_path(spark, "sales-mart")
    sales_mart(spark.read.parquet(table_path(root, "serving_orders"))).write.parquet(mart_path)
    return spark.read.parquet(mart_path)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """One row per order id with a rejected delivery: since when, why, and whether a later
    delivery on the same or a following day was accepted.

    Deliveries are first reduced to one row per id and day, so what is gathered per id
    grows with the number of landing days only.
    """
    rules = rule_columns(raw)
    passed = passes_rules(raw)
    days = raw.groupBy("id", "landing_date").agg(
        F.max(~passed).alias("rejected"), F.max(passed).alias("accepted"),
        F.struct(*[F.max(~ok).alias(name) for name, ok in rules.items()]).alias("failed"))
    rejected_on = F.when(F.col("rejected"), F.col("landing_date"))
    orders = days.groupBy("id").agg(
        F.min(rejected_on).alias("first_rejected"), F.max(rejected_on).alias("last_rejected"),
        F.count(rejected_on).alias("rejected_days"), F.max_by("failed", rejected_on).alias("failed"),
        F.collect_list(F.when(F.col("accepted"), F.col("landing_date"))).alias("accepted_on"))
    resolved_on = F.array_min(F.filter("accepted_on", lambda day: day >= F.col("last_rejected")))
    return (orders.where("last_rejected is not null").withColumn("resolved_on", resolved_on)
            .select("id", F.when(F.col("resolved_on").isNull(), "open").otherwise("resolved").alias("status"),
                    "first_rejected", "last_rejected", "rejected_days",
                    F.array_compact(F.array(*[F.when(F.col("failed")[name], F.lit(name)) for name in rules]))
                    .alias("failed_rules"), "resolved_on"))


def dead_letter_queue(spark: SparkSession, root: str, review_path: str | None = None) -> DataFrame:
    """The queue of rejected orders. The open ones' rejected rows go, as delivered, to
    ``review_path``, a new folder, for review and retry."""
    checkpoint_root(spark)
    raw = read_raw(spark, table_path(root, "raw_orders"))
    queue = rejected_orders(raw).checkpoint(eager=True)
    (quarantine(raw).drop("failed_rules").join(queue.where("status = 'open'").select("id"), "id", "left_semi")
     .select(*raw.columns).write.parquet(review_path or scratch_path(spark, "review")))
    return queue


def retry_rejected_orders(spark: SparkSession, root: str, delivery_path: str | None = None,
                          review_path: str | None = None) -> DataFrame:
    """Repair the open orders' last rejected rows where only a known format is at fault.

    The repaired rows go to ``delivery_path`` as a delivery that curation reads like any other, the rest, as delivered,
    to ``review_path``; both are new folders. Returns the repaired rows with the names of the changed columns.
    """
    raw = read_raw(spark, table_path(root, "raw_orders"))
    last = rejected_orders(raw).where("status = 'open'").select("id", F.col("last_rejected").alias("landing_date"))
    rejected = dedup_rows(quarantine(raw).drop("failed_rules").join(last, ["id", "landing_date"], "left_semi"))
    delivered = F.struct(*[F.col(c).alias(c) for c in raw.columns])
    path = scratch_path(spark, "repairs")
    repair_formats(rejected.select(*raw.columns, delivered.alias("delivered"))).write.parquet(path)
    repairs = spark.read.parquet(path)
    done = F.col("accepted") & (F.size("repaired_columns") > 0)
    repairs.where(done).select(*raw.columns).write.parquet(delivery_path or scratch_path(spark, "redelivery"))
    repairs.where(~done).select("delivered.*").write.parquet(review_path or scratch_path(spark, "review"))
    return repairs.where(done).select(*raw.columns, "repaired_columns")


def rule_failure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of landed rows that each business rule rejects, and its change from the week
    before in percentage points, to notice when a feed's format drifts."""
    raw = read_raw(spark, table_path(root, "raw_orders"))
    rules = rule_columns(raw)
    weeks = raw.groupBy(F.trunc("landing_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(~ok).alias(name) for name, ok in rules.items()])
    percentage = 100.0 * F.col("failed_rows") / F.col("total_rows")
    rates = (weeks.select("week_start", "total_rows", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed_rows")) for name in rules])))
        .withColumn("failed_percentage", percentage))
    before = rates.select(F.date_add("week_start", 7).alias("week_start"), "rule",
                          F.col("failed_percentage").alias("before"))
    return rates.join(before, ["week_start", "rule"], "left").select(
        "week_start", "rule", "total_rows", "failed_rows", "failed_percentage",
        (F.col("failed_percentage") - F.col("before")).alias("change"))


def orders_as_of(spark: SparkSession, root: str, day=None, history_path: str | None = None) -> DataFrame:
    """Write every order's history to ``history_path``, a new folder, and return it as read back, or
    only the versions known on ``day``."""
    history_path = history_path or scratch_path(spark, "order-history")
    history.write_history(history.order_history(read_raw(spark, table_path(root, "raw_orders"))), history_path)
    written = spark.read.parquet(history_path)
    return written if day is None else history.known_on(written, day)


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw feed whose values shift from one week to the next."""
    return drift.distribution_drift(read_raw(spark, table_path(root, "raw_orders")))
