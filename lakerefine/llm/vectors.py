"""Vectors gathered into blocks, so that tasks compare matrices and not single rows.

A block is one row: the vectors of its rows one after the other in ``values``, and for
each of them its ``key`` and ``ids``. Blocks have a bounded size however many rows a
label, leaf or other group has, so a group that holds a third of all rows is many blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.operators.linking import splittable


def is_finite(vector: Column) -> Column:
    """Whether a vector holds something, and no null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def same_values(*columns: str) -> Column:
    """128 bits of hash that equal rows share."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def without_copies(rows: DataFrame, kind: list[str], keep: int) -> DataFrame:
    """One row per different ``kind`` (column names) with its ``keep`` smallest ids.

    ``rows`` has columns ``id`` and ``same`` (of ``kind``). Whoever looks for the ``keep``
    best rows and breaks ties by the smaller id can never want another copy, so
    a vector repeated a million times costs no more than one. Adds ``key``, a number of its own.
    """
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    return (rows.select("id", "same", *kind).withColumn("_place", place).where(F.col("_place") <= keep)
            .groupBy("same").agg(F.array_sort(F.collect_list("id")).alias("ids"),
                                 *[F.first(c).alias(c) for c in kind])
            .withColumn("key", F.monotonically_increasing_id()).checkpoint(eager=True))


def gathered(rows: DataFrame, by: list[str], *held: str) -> DataFrame:
    """One row per ``by``: a list of each ``held`` column, and all vectors in ``values``."""
    members = rows.groupBy(*by).agg(F.collect_list(F.struct(*held, "vector")).alias("m"))
    return members.select(*by, *[F.col("m")[c].alias(c) for c in held], F.flatten(F.col("m.vector")).alias("values"))


def in_blocks(rows: DataFrame, by: str, size: int, *held: str) -> DataFrame:
    """``gathered`` by one column, in blocks of about ``size`` rows, dealt by the hash of ``key``."""
    parts = rows.groupBy(by).agg(F.ceil(F.count(F.lit(1)) / size).alias("_parts"))
    dealt = rows.join(splittable(parts), by).withColumn("part", F.pmod(F.xxhash64("key"), F.col("_parts")))
    return gathered(dealt, [by, "part"], *held)


def matrix(values: pa.ListScalar, rows: int) -> np.ndarray:
    """The vectors of a block, one a line."""
    return values.values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(rows, -1)


def numbers(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)


def every_copy(ids: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block and, for each, the line of its vector."""
    lengths = ids.values.value_lengths().to_numpy(zero_copy_only=False)
    return ids.values.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lengths)), lengths)


def at_least_the_best(scores: np.ndarray, count: int, slack: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all finite scores not below their row's ``count``-th best, ties included."""
    least = np.full(len(scores), -np.inf)
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count]
    return np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))


def first_of_each(row: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` entries of every row in ``order``, which sorts by row first."""
    sorted_rows = row[order]
    start = np.searchsorted(sorted_rows, sorted_rows)
    return order[np.arange(len(order)) - start < count]
