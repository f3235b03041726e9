"""Run reports saved as JSON, one folder per report kind, outside the data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakerefine.functions.timeseries import as_utc


def stamp_of(value) -> str:
    """Folder-safe stamp: a date as ``yyyy-MM-dd``, a time as ``yyyyMMddTHHmmssZ``."""
    if isinstance(value, str) and len(value) == 10:
        return value
    if hasattr(value, "isoformat") and not hasattr(value, "hour"):
        return value.isoformat()
    return as_utc(value).strftime("%Y%m%dT%H%M%SZ")


def report_path(reports_root: str, kind: str, stamp: str) -> str:
    return f"{reports_root.rstrip('/')}/{kind}/stamp={stamp}"


def write_report(df: DataFrame, reports_root: str, kind: str, stamp: str) -> str:
    """Save one report; rewriting the same kind and stamp replaces it.

    Reports are a handful of rows, so they are written as a single JSON file.
    """
    path = report_path(reports_root, kind, stamp)
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_reports_by_stamp(df: DataFrame, reports_root: str, kind: str, stamp) -> str:
    """Save one report per stamp value in one write; each stamp's folder is replaced."""
    path = f"{reports_root.rstrip('/')}/{kind}"
    (df.withColumn("stamp", stamp).hint("rebalance", "stamp").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("stamp").json(path))
    return path


def read_report(spark: SparkSession, reports_root: str, kind: str, schema=None,
                stamp: str | None = None) -> DataFrame:
    """Read back one kind (all stamps, or one); nested fields come back intact."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    base = f"{reports_root.rstrip('/')}/{kind}"
    if stamp is not None:
        return reader.json(report_path(reports_root, kind, stamp))
    return reader.json(base)
