"""Keyed upserts into the serving table, and bulk loads over JDBC.

Plain Parquet has no MERGE, so an upsert computes the merged rows and writes
them to a new location; the table being read is never overwritten in place.
The serving store is partitioned by ``processing_date``: a daily load touches
only the partitions its rows belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.schemas import SERVING_COLUMNS, SERVING_KEYS, SERVING_SCHEMA
from lakerefine.session import path_exists, remove_scratch


PARTITION = "processing_date"


class InvalidSourceKeys(ValueError):
    """The upsert source holds a null or repeated key."""


def check_source_keys(source: DataFrame, keys: list[str]) -> None:
    """Reject a source with null or repeated keys (one aggregate, map-side combined)."""
    null_any = F.lit(False)
    for k in keys:
        null_any = null_any | F.col(k).isNull()
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.agg(F.count_if(F.col("_n") > 1).alias("repeated"),
                      F.count_if(null_any).alias("nulls")).first()
    if bad["repeated"] or bad["nulls"]:
        raise InvalidSourceKeys(
            f"source keys: {bad['nulls']} null, {bad['repeated']} repeated")


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str] = SERVING_KEYS) -> DataFrame:
    """Target rows whose key is not in the source, plus every source row.

    Keys compare exactly (null never matches). The anti join shuffles only
    the key columns of the source.
    """
    cols = target.columns
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*cols))


def upsert(target: DataFrame, source: DataFrame, out_path: str,
           keys: list[str] = SERVING_KEYS) -> str:
    """Validate the source keys, then write the merged table to ``out_path``.

    Only target rows of the source's processing dates can have a match, so all
    others are copied without a join.
    """
    check_source_keys(source, keys)
    rows = target
    if PARTITION in keys:
        # One load holds a handful of dates.
        dates = [r[0] for r in source.select(PARTITION).distinct().collect()]
        touched = F.coalesce(F.col(PARTITION).isin(dates), F.lit(False))
        rows = target.where(touched)
    merged = merge_rows(rows, source, keys)
    if PARTITION in keys:
        merged = merged.unionByName(target.where(~touched))
    merged.write.mode("errorifexists").parquet(out_path)
    return out_path


def upsert_partitions(spark: SparkSession, table: str, source: DataFrame, staging: str,
                      keys: list[str] = SERVING_KEYS,
                      partition: str = PARTITION) -> None:
    """Upsert into a table stored partitioned by ``partition``.

    Only partitions named by the source are rewritten: their merged rows are
    staged to ``staging`` (a new folder), then swapped in with a dynamic
    partition overwrite. Untouched partitions are never read or written, so a
    daily load costs one day, not the whole table.
    """
    check_source_keys(source, keys)
    # The partition values of one load are a handful of dates; as literals they
    # prune the scan of the serving store to exactly those folders.
    values = [r[0] for r in source.select(partition).distinct().collect()]
    current = None
    if path_exists(spark, table):
        current = (spark.read.schema(SERVING_SCHEMA).option("basePath", table).parquet(table)
                   .where(F.col(partition).isin(values)))
    merged = source.select(*SERVING_COLUMNS)
    if current is not None:
        merged = merge_rows(current.select(*SERVING_COLUMNS), merged, keys)
    merged.write.mode("errorifexists").partitionBy(partition).parquet(staging)
    staged = spark.read.option("basePath", staging).parquet(staging).select(*SERVING_COLUMNS)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table))
    remove_scratch(spark, staging)


def read_serving(spark: SparkSession, table: str) -> DataFrame:
    """The partitioned serving store in its declared 13 columns."""
    return (spark.read.schema(SERVING_SCHEMA).option("basePath", table).parquet(table)
            .select(*SERVING_COLUMNS))


def load_jdbc(df: DataFrame, url: str, table: str, keys: list[str] = SERVING_KEYS,
              batch_size: int = 10_000, partitions: int = 8,
              properties: dict[str, str] | None = None) -> None:
    """Bulk-load serving rows into a database table with declared column types.

    Rows already present under the same key are not added again: the load
    anti-joins the batch against the keys in the table, then appends in
    batches of ``batch_size`` from ``partitions`` parallel writers. A batch with
    null or repeated keys is rejected before any connection is opened.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    types = ("id VARCHAR(64), processing_date DATE, customer_id VARCHAR(32), "
             "customer_name VARCHAR(2000), email_hash VARCHAR(64), phone_masked VARCHAR(64), "
             "address_normalized VARCHAR(4000), order_date DATE, order_amount_usd DECIMAL(10,2), "
             "product_category_standardized VARCHAR(256), processing_timestamp TIMESTAMP, "
             "data_quality_score DOUBLE, pii_masked BOOLEAN")
    check_source_keys(df, keys)
    batch = df.select(*SERVING_COLUMNS)
    if _jdbc_table_exists(spark, url, table, props):
        existing = spark.read.jdbc(url, table, properties=props).select(*keys)
        batch = batch.join(existing, keys, "left_anti")
    (batch.repartition(partitions).write.mode("append")
     .option("createTableColumnTypes", types).option("batchsize", str(batch_size))
     .option("numPartitions", str(partitions))
     .jdbc(url, table, properties=props))


def _jdbc_table_exists(spark: SparkSession, url: str, table: str, props: dict[str, str]) -> bool:
    """Whether ``table`` can be read (resolving its schema runs one metadata query).

    A query without a table comes first, so that an unreachable database or a
    refused login raises instead of looking like an absent table.
    """
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    spark.read.format("jdbc").options(**props, url=url, query="SELECT 1 AS one").load().first()
    try:
        spark.read.jdbc(url, table, properties=props).schema
        return True
    except (Py4JJavaError, PySparkException):
        return False
