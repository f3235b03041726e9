"""Completeness, uniqueness and column profiles, each one aggregate plan.

Every profile scans its input once: null counts, distinct-row counts and
per-column statistics are computed together on the executors, with map-side
partial aggregation so that a hot value or a large group of exact copies
collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.operators.ordering import exact_median, join_null_safe


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, 0 when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, whole.cast("double")),
                      F.lit(0.0))


def _unpivot(df: DataFrame, cols: list[str], value_type: str, keep=()) -> DataFrame:
    """(keep..., column_name, value) rows, one per input row and column."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
             for c in cols]
    return df.select(*keep, F.inline(F.array(*pairs)))


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, null_count, null_percentage``.

    Empty strings and NaN are values, not nulls.
    """
    cols = cols or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                     _pct(F.col(f"_n{i}"), F.col("_rows")).alias("null_percentage"))
            for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*rows)))


def duplicate_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``total_records, duplicate_count, duplicate_percentage`` over whole rows.

    Rows are compared on every column with null equal to null (counting a
    struct of the columns keeps rows that hold nulls).
    """
    cols = cols or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_distinct(F.struct(*cols)).alias("_distinct"))
    dup = F.col("total_records") - F.col("_distinct")
    return agg.select("total_records", dup.alias("duplicate_count"),
                      _pct(dup, F.col("total_records")).alias("duplicate_percentage"))


def quality_score(df: DataFrame, cols: list[str] | None = None,
                  unique_key: str | None = None) -> DataFrame:
    """Completeness and uniqueness score on a 0-100 scale, as one row.

    ``score = max(0, 100 - mean null percentage - duplicate percentage)``; an
    empty table scores 100. When ``unique_key`` names a column known to be
    unique, no two rows can be equal, so the duplicate share is 0 and the
    distinct-row shuffle is skipped.
    """
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("total_records")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    if unique_key is None:
        aggs.append(F.count_distinct(F.struct(*cols)).alias("_distinct"))
    agg = df.agg(*aggs)
    rows = F.col("total_records")
    mean_null = sum((_pct(F.col(f"_n{i}"), rows) for i in range(len(cols))), F.lit(0.0)) / len(cols)
    if unique_key is None:
        dup_pct = _pct(rows - F.col("_distinct"), rows)
    else:
        dup_pct = F.lit(0.0)
    return agg.select(
        "total_records",
        mean_null.alias("mean_null_percentage"),
        dup_pct.alias("duplicate_percentage"),
        F.greatest(F.lit(0.0), F.lit(100.0) - mean_null - dup_pct).alias("score"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.DateType))]


def numeric_profile(df: DataFrame, cols: list[str] | None = None, group_by=()) -> DataFrame:
    """Per numeric column (and group): mean, exact median, sample std, min, max and nulls.

    NaN counts as null. The median is exact (midpoint of the two middle values
    for an even count) and computed from a distributed value histogram.
    """
    groups = list(group_by)
    cols = cols or [c for c in numeric_columns(df) if c not in groups]
    long = _unpivot(df, cols, "double", groups).withColumn(
        "value", F.nanvl(F.col("value"), F.lit(None).cast("double")))
    stats = long.groupBy(*groups, "column_name").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("_rows"))
    medians = exact_median(long, "value", group_by=[*groups, "column_name"])
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (join_null_safe(stats, medians, [*groups, "column_name"], "left")
            .select(*groups, "column_name", "mean", "median", "std", "min", "max", "null_count",
                    _pct(F.col("null_count"), F.col("_rows")).alias("null_percentage"))
            .orderBy(*groups, order))


def categorical_profile(df: DataFrame, cols: list[str] | None = None, group_by=()) -> DataFrame:
    """Per text or date column (and group): distinct values, the mode, and nulls.

    Nulls are not values; ties for the mode go to the smallest text. Dates are
    compared and shown as ``yyyy-MM-dd``.
    """
    groups = list(group_by)
    cols = cols or [c for c in text_columns(df) if c not in groups]
    long = _unpivot(df, cols, "string", groups)
    totals = long.groupBy(*groups, "column_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("value").isNull()).alias("null_count"))
    counts = (long.where(F.col("value").isNotNull())
              .groupBy(*groups, "column_name", "value").agg(F.count(F.lit(1)).alias("_cnt")))
    modes = counts.groupBy(*groups, "column_name").agg(
        F.count(F.lit(1)).alias("unique_count"),
        F.min(F.struct((-F.col("_cnt")).alias("neg"), F.col("value").alias("value"))).alias("_m"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (join_null_safe(totals, modes, [*groups, "column_name"], "left")
            .select(*groups, "column_name",
                    F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
                    F.col("_m.value").alias("most_common"),
                    F.coalesce(-F.col("_m.neg"), F.lit(0)).cast("long").alias("most_common_count"),
                    "null_count",
                    _pct(F.col("null_count"), F.col("_rows")).alias("null_percentage"))
            .orderBy(*groups, order))


def approx_unique_profile(df: DataFrame, cols: list[str] | None = None,
                          rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-null values and exact nulls.

    Memory is a fixed sketch per column per task, whatever the data size. The
    default ``rsd`` keeps the estimate well inside a 5% error. Columns are
    unpivoted and sketched per group, which keeps each aggregation buffer to
    one sketch instead of one very wide row of sketches.
    """
    cols = cols or df.columns
    long = _unpivot(df, cols, "string")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (long.groupBy("column_name")
            .agg(F.approx_count_distinct("value", rsd).alias("approx_unique"),
                 F.count_if(F.col("value").isNull()).alias("null_count"))
            .orderBy(order))
