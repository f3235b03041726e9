"""Bounded, seeded sampling for optional spot validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, cap: int = 10_000, fraction: float = 0.1,
                   seed: int = 42) -> DataFrame:
    """All rows when there are at most ``cap``; else a seeded Bernoulli
    ``fraction`` sample trimmed to ``cap`` rows.

    The size test counts at most ``cap + 1`` rows. Every row is decided by a seeded
    hash of its values and of its number among its exact copies, so the same seed
    and rows give the same sample however the input is split into files and tasks.
    The trim keeps the ``cap`` rows with the smallest hash, a bounded top-k per task.
    """
    if df.limit(cap + 1).count() <= cap:
        return df
    cols = [F.col(c) for c in df.columns]
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_lr_n"))
    numbered = copies.withColumn("_lr_k", F.explode(F.sequence(F.lit(1), "_lr_n")))
    hashed = numbered.withColumn("_lr_h", F.xxhash64(F.lit(seed), "_lr_k", *cols))
    return (hashed.where(F.pmod("_lr_h", F.lit(1_000_000)) < int(fraction * 1_000_000))
            .orderBy("_lr_h", *cols).limit(cap).select(*df.columns))
