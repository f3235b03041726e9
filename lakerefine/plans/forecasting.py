"""Daily cost history per resource group: next month's spend, and days that cost more than expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakerefine.functions.timeseries import utc_date
from lakerefine.session import table_path


def forecast_next_month(costs: DataFrame) -> DataFrame:
    """Per resource group (case-folded): next month's spend from daily totals.

    The history runs from the first to the last day of the whole table, for every
    group; days without cost lines count as zero, and repeated lines count as in
    the other cost reports. The trend forecast sums an ordinary least-squares
    line over the days of the next month, floored at zero. The run-rate forecast
    is the mean daily spend times the days of that month.
    """
    day = F.unix_date(utc_date("ts"))
    span = costs.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    spend = F.col("cost").cast("double")
    sums = costs.groupBy(F.lower("resource_group").alias("resource_group")).agg(
        F.sum(spend).alias("total"), F.sum(spend * day).alias("moment"))
    # With a value for every day, the line's other sums depend on the days alone.
    n = (F.col("last") - F.col("first") + 1).cast("double")
    middle = (F.col("first") + F.col("last")) / 2.0
    fit = sums.crossJoin(F.broadcast(span)).select(
        "resource_group", n.cast("long").alias("history_days"),
        F.date_from_unix_date("last").alias("last_day"), (F.col("total") / n).alias("mean_daily"),
        F.when(n > 1, (F.col("moment") - middle * F.col("total")) / (n * (n * n - 1) / 12.0))
        .otherwise(0.0).alias("slope"), middle.alias("middle"))
    start = F.add_months(F.trunc("last_day", "month"), 1)
    end = F.add_months(start, 1)
    days = F.datediff(end, start)
    t0 = F.unix_date(start).cast("double")
    # The line at the middle of next month, times its days.
    line = F.col("mean_daily") + F.col("slope") * (t0 + (days - 1) / 2.0 - F.col("middle"))
    trend = F.greatest(F.lit(0.0), line * days)
    return fit.select(
        "resource_group", "history_days",
        start.alias("forecast_month"),
        F.round(F.col("mean_daily") * days, 2).alias("run_rate_forecast"),
        F.round(trend, 2).alias("trend_forecast"))


def forecast_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    return forecast_next_month(spark.read.parquet(table_path(root, "cost_records")))


def unexpected_costs(costs: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days on which a resource group (case-folded) costs far more than on the ``days`` before.

    The limit is the mean of those days plus ``deviations`` sample standard
    deviations; a day is reported from a cent above it. Days without lines cost 0,
    and days with a shorter history are not judged.
    """
    lines = costs.select(F.lower("resource_group").alias("resource_group"), utc_date("ts").alias("usage_date"), "cost")
    daily = lines.groupBy("resource_group", "usage_date").agg(F.sum("cost").cast("decimal(22,2)").alias("cost"))
    span = lines.agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last"))
    calendar = (lines.select("resource_group").distinct().crossJoin(F.broadcast(span))
                .select("resource_group", F.explode(F.sequence("first", "last")).alias("usage_date"),
                        F.lit(0).cast("decimal(22,2)").alias("cost")))
    filled = (daily.unionByName(calendar).groupBy("resource_group", "usage_date")
              .agg(F.sum("cost").cast("decimal(22,2)").alias("daily_cost")))
    history = Window.partitionBy("resource_group").orderBy("usage_date").rowsBetween(-days, -1)
    spent = F.col("daily_cost").cast("double")
    return (filled.select("*", F.count(F.lit(1)).over(history).alias("known"), F.avg(spent).over(history).alias("expected_cost"),
                          F.stddev_samp(spent).over(history).alias("spread"))
            .withColumn("limit_cost", F.col("expected_cost") + deviations * F.col("spread"))
            .where((F.col("known") == days) & (spent >= F.col("limit_cost") + 0.01))
            .select("resource_group", "usage_date", "daily_cost", "expected_cost", "limit_cost"))


def alert_unexpected_cost(spark: SparkSession, root: str) -> DataFrame:
    return unexpected_costs(spark.read.parquet(table_path(root, "cost_records")))
