"""Column profiles of any period from small daily summaries, without reading the orders again.

A summary holds, per column of a day, the exact counts and two mergeable sketches: one of the distinct
values and, for amounts and scores, one of the quantiles. Their errors do not grow with the number of days
that are merged: the distinct count is within 5% and the ranks of the quantiles within 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.timeseries import as_date
from lakerefine.schemas import CURATED_COLUMNS

MEASURES = ("order_amount_usd", "data_quality_score")
_DISTINCT_BITS = 14     # standard error below 1%
_QUANTILE_SIZE = 1000   # rank error about 0.3%


def _value(table: DataFrame, name: str) -> Column:
    """The column without NaN, and timestamps as numbers, whose text has no time zone."""
    kind = table.schema[name].dataType.typeName()
    if kind in ("double", "float"):
        return F.when(~F.isnan(name), F.col(name) + F.lit(0.0))
    return F.unix_micros(name) if kind == "timestamp" else F.col(name)


def daily_summaries(curated: DataFrame, columns=tuple(CURATED_COLUMNS), measures=MEASURES) -> DataFrame:
    """One row per ``processing_date`` and column, made in one pass over the orders."""
    parts, rows = [F.count(F.lit(1)).alias("row_count")], []
    for name in columns:
        value = _value(curated, name)
        parts += [F.count(value).alias(f"{name}_n"), F.hll_sketch_agg(value.cast("string"), _DISTINCT_BITS).alias(f"{name}_d")]
        quantiles = F.lit(None).cast("binary")
        if name in measures:
            parts.append(F.kll_sketch_agg_double(value.cast("double"), _QUANTILE_SIZE).alias(f"{name}_q"))
            quantiles = F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_q"))
        rows.append(F.struct(F.lit(name).alias("column_name"), (F.col("row_count") - F.col(f"{name}_n")).alias("null_count"),
                             F.col(f"{name}_d").alias("distinct_values"), quantiles.alias("quantiles")))
    return curated.groupBy("processing_date").agg(*parts).select("processing_date", "row_count", F.inline(F.array(*rows)))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write the summaries, one folder per date; dates that are there already are replaced."""
    (summaries.repartition("processing_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("processing_date").parquet(path))


def profile_periods(summaries: DataFrame, periods=None) -> DataFrame:
    """Counts, distinct values, median and 95th percentile per period and column.

    ``periods``: pairs of first and last processing date, which may overlap; calendar months by default.
    """
    day = F.col("processing_date")
    if periods is None:
        period = F.array(F.struct(F.trunc(day, "month").alias("period_start"), F.last_day(day).alias("period_end")))
    else:
        every = F.array(*[F.struct(F.lit(as_date(first)).alias("period_start"), F.lit(as_date(last)).alias("period_end"))
                          for first, last in periods])
        period = F.filter(every, lambda p: day.between(p["period_start"], p["period_end"]))
    merged = summaries.select("*", F.inline(period)).groupBy("period_start", "period_end", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_count"),
        F.count("quantiles").alias("measured"), F.kll_merge_agg_double("quantiles").alias("q"))
    at = {name: F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("q", F.lit(rank))).alias(name)
          for name, rank in (("median", 0.5), ("p95", 0.95))}
    return merged.select("period_start", "period_end", "column_name", "row_count", "null_count", "distinct_count", *at.values())
