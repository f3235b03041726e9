"""Global ordering operators that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These operators get the same answers from a range-partitioned sort: each
partition is numbered locally, and a tiny table of per-partition totals gives
every partition its offset. The sorted data is checkpointed to the shared
checkpoint folder first, because range bounds are sampled and two evaluations
of the same sort could otherwise disagree.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.session import checkpoint_root

_PART = "_lr_part"
_MID = "_lr_mid"


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_by, out: str = "row_number",
                group_by: list[str] | tuple = (), few_groups: bool = False) -> DataFrame:
    """Add a gap-free 1-based ``out`` column following ``order_by`` (within ``group_by``).

    Ties are numbered in an arbitrary but fixed order, so give a total order
    when the numbers must be reproducible. Hot groups are no problem: the range
    partitioner splits any key range across as many tasks as it needs. With
    ``few_groups`` (landing days, say) the offsets are broadcast, so the rows are
    not shuffled again.
    """
    checkpoint_root(df.sparkSession)
    groups = list(group_by)
    ordered = df.orderBy(*_as_columns(groups), *_as_columns(order_by))
    tagged = (ordered
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # monotonically_increasing_id is (partition index << 33) + row index within
    # the partition, and the sort keeps each group's rows contiguous inside a
    # partition, so a row's place in its group is its id minus the group's
    # first id there. The per-(partition, group) table holds at most
    # partitions + groups rows.
    counts = tagged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias("_lr_n"), F.min(_MID).alias("_lr_first"))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, *groups, "_lr_first",
        F.coalesce(F.sum("_lr_n").over(before), F.lit(0)).alias("_lr_offset"))
    if groups:
        # AQE broadcasts the offsets once their measured size is small. Group
        # keys match null-safely, so a null group is numbered like any other.
        joined = join_null_safe(tagged, F.broadcast(offsets) if few_groups else offsets, [_PART, *groups])
    else:
        # One row per partition: bounded by the partition count.
        joined = tagged.join(F.broadcast(offsets), _PART)
    number = F.col("_lr_offset") + (F.col(_MID) - F.col("_lr_first")) + 1
    return joined.withColumn(out, number).drop(_PART, _MID, "_lr_offset", "_lr_first")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the right copies of the keys are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_lr_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_lr_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_lr_r_{k}" for k in keys])


def running_total(df: DataFrame, order_by, weight: str, out: str = "running",
                  group_by: list[str] | tuple = ()) -> DataFrame:
    """Cumulative sum of ``weight`` along ``order_by`` within ``group_by``.

    Rows that tie on the full order are summed in an arbitrary order; pass a
    unique order (for example a value histogram) when that matters.
    """
    checkpoint_root(df.sparkSession)
    groups = list(group_by)
    keys = _as_columns(groups) + _as_columns(order_by)
    tagged = (df.repartitionByRange(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    inside = Window.partitionBy(_PART, *groups).orderBy(*_as_columns(order_by)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = tagged.groupBy(_PART, *groups).agg(F.sum(weight).alias("_lr_t"))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *groups,
                            F.coalesce(F.sum("_lr_t").over(before), F.lit(0)).alias("_lr_offset"))
    return (join_null_safe(tagged.withColumn("_lr_local", F.sum(weight).over(inside)),
                            offsets, [_PART, *groups])
            .withColumn(out, F.col("_lr_offset") + F.col("_lr_local"))
            .drop(_PART, "_lr_offset", "_lr_local"))


def value_histogram(df: DataFrame, value: str, group_by=()) -> DataFrame:
    """(group..., value, count) of the non-null values; map-side combined."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_lr_cnt")))


def _histogram_ranks(df: DataFrame, value: str, group_by) -> DataFrame:
    groups = list(group_by)
    ranked = running_total(value_histogram(df, value, groups), [value], "_lr_cnt", out="_lr_cum", group_by=groups)
    sizes = ranked.groupBy(*groups).agg(F.sum("_lr_cnt").alias("_lr_size"))
    if groups:
        return join_null_safe(ranked, sizes, groups)
    return ranked.crossJoin(F.broadcast(sizes))


def percentile_disc(df: DataFrame, value: str, fractions: dict[str, float],
                    group_by=()) -> DataFrame:
    """Exact discrete percentiles per group.

    For each ``name -> p`` returns the smallest value ``d`` such that at least
    ``p`` of the group's non-null values are ``<= d``. Works on the histogram of
    distinct values, so memory follows distinct values, never rows, and the
    cumulative counts are computed across many tasks.
    """
    groups = list(group_by)
    ranked = _histogram_ranks(df, value, groups)
    aggs = []
    for name, p in fractions.items():
        q = Fraction(p).limit_denominator(1_000_000)
        reached = F.col("_lr_cum") * q.denominator >= F.col("_lr_size") * q.numerator
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return ranked.groupBy(*groups).agg(*aggs)


def exact_median(df: DataFrame, value: str, group_by=(), out: str = "median") -> DataFrame:
    """Exact median per group, the mean of the two middle values for even counts."""
    groups = list(group_by)
    ranked = _histogram_ranks(df, value, groups)
    low_rank = F.floor((F.col("_lr_size") - 1) / 2) + 1
    high_rank = F.floor(F.col("_lr_size") / 2) + 1
    low = F.min(F.when(F.col("_lr_cum") >= low_rank, F.col(value)))
    high = F.min(F.when(F.col("_lr_cum") >= high_rank, F.col(value)))
    return ranked.groupBy(*groups).agg(
        ((low.cast("double") + high.cast("double")) / 2).alias(out))
