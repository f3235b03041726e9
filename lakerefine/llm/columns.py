"""Neutral column names, so that no column of the input can clash with an operator's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def neutral_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns called ``in_0``, ``in_1``, ..., and the new name of each."""
    names = {name: f"in_{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names
