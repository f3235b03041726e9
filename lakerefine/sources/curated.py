"""The curated table: one folder per processing date, partitioned by order date.

Layout: ``<root>/processing_date=YYYY-MM-DD/order_date=YYYY-MM-DD/part-*.parquet``.
Writing a date replaces that date's whole folder (stale order-date folders
included) and leaves every other date alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.timeseries import as_date
from lakerefine.schemas import CURATED_COLUMNS, CURATED_SCHEMA


def date_folder(root: str, day) -> str:
    return f"{root.rstrip('/')}/processing_date={as_date(day).isoformat()}"


def write_curated(df: DataFrame, root: str, day) -> str:
    """Replace the folder of processing date ``day`` with ``df``, partitioned by order date.

    Rows are first rebalanced on ``order_date`` so each order-date folder gets
    few, evenly sized files instead of one file per task.
    """
    path = date_folder(root, day)
    body = df.select(*CURATED_COLUMNS).hint("rebalance", "order_date")
    body.write.mode("overwrite").partitionBy("order_date").parquet(path)
    return path


def replace_dates(rows: DataFrame, root: str, days, parallel: int = 8) -> None:
    """Replace the folders of several processing dates from ``rows``.

    ``rows`` carries ``processing_date`` and should be a written table
    partitioned by it, so each date's job reads only its own rows. The
    per-date jobs are independent and are submitted side by side.
    """
    days = list(days)
    if not days:
        return

    def one(day) -> None:
        write_curated(rows.where(F.col("processing_date") == F.lit(day)), root, day)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(days)))) as pool:
        list(pool.map(one, days))


def scan_curated(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Curated rows of one processing date (or all), 12 columns in declared order
    followed by ``processing_date``.

    The whole root is read with partition discovery and filtered on
    ``processing_date``, so a single date prunes to its folder.
    """
    reader = spark.read.option("basePath", root)
    df = reader.schema(_read_schema()).parquet(root)
    if day is not None:
        df = df.where(F.col("processing_date") == F.lit(as_date(day)))
    return df.select(*CURATED_COLUMNS, "processing_date")


def _read_schema():
    from pyspark.sql import types as T
    fields = [f for f in CURATED_SCHEMA.fields if f.name != "order_date"]
    return T.StructType(fields + [T.StructField("processing_date", T.DateType()),
                                  T.StructField("order_date", T.DateType())])


def verify_write(expected: DataFrame, written: DataFrame) -> DataFrame:
    """One row: rows expected, rows read back, and whether they match."""
    exp = expected.agg(F.count(F.lit(1)).alias("expected"))
    got = written.agg(F.count(F.lit(1)).alias("saved"))
    # Two single-row counts side by side.
    return exp.crossJoin(got).select(
        "expected", "saved", (F.col("expected") == F.col("saved")).alias("matches"))
