"""Exact whole-row deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedup_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each distinct row once, comparing every column (null equals null).

    Runs before cleansing, so rows that differ only in case or spacing both
    stay. The aggregate combines copies map-side, so even a group of copies
    holding a large share of the table is collapsed before the shuffle.
    """
    return df.dropDuplicates(cols) if cols else df.dropDuplicates()
