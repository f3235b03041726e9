"""Staging copies of landed raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.timeseries import as_date
from lakerefine.sources.orders import enforce_columns
from lakerefine.schemas import RAW_FILE_COLUMNS


def staging_folder(staging_root: str, day) -> str:
    return f"{staging_root.rstrip('/')}/landing_date={as_date(day).isoformat()}"


def copy_to_staging(raw_day: DataFrame, staging_root: str, day) -> str:
    """Write one landing day's raw rows, unchanged, to its staging folder.

    Copying the same day again replaces the folder rather than adding to it.
    """
    path = staging_folder(staging_root, day)
    raw_day.select(*RAW_FILE_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def copy_days_to_staging(raw_days: DataFrame, staging_root: str) -> None:
    """Write several landing days at once; each day's folder is replaced, others kept."""
    (raw_days.select(*RAW_FILE_COLUMNS).hint("rebalance", "landing_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("landing_date")
     .parquet(staging_root))


def read_staged_days(spark: SparkSession, staging_root: str, days) -> DataFrame:
    """Staged rows of ``days`` (partition-pruned), in the declared ten columns."""
    wanted = [as_date(d) for d in days]
    df = spark.read.option("basePath", staging_root).parquet(staging_root)
    return enforce_columns(df.where(F.col("landing_date").isin(wanted)), RAW_FILE_COLUMNS)


def read_staged(spark: SparkSession, staging_root: str, day) -> DataFrame:
    return enforce_columns(spark.read.parquet(staging_folder(staging_root, day)), RAW_FILE_COLUMNS)
