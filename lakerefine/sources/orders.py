"""Raw order sources: Parquet by day, CSV, JSON lines and JDBC, all to the declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.functions.parse import cast_amount, parse_date
from lakerefine.functions.timeseries import as_date
from lakerefine.schemas import RAW_COLUMNS, RAW_FILE_COLUMNS, RAW_SCHEMA


# ISO-8601 with microseconds and a zone offset (Z for UTC).
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_BAD_LINE = "_bad_line"


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


def enforce_columns(df: DataFrame, columns: list[str], schema=RAW_SCHEMA) -> DataFrame:
    """Select ``columns`` in declared order and types; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"missing declared columns: {missing}")
    return df.select([F.col(c).cast(schema[c].dataType).alias(c) if c in schema.names
                      else F.col(c) for c in columns])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """All raw order rows of a Parquet table or folder, in the declared ten columns."""
    return enforce_columns(spark.read.parquet(path), RAW_FILE_COLUMNS)


def read_landing_day(spark: SparkSession, path: str, day) -> DataFrame:
    """Rows that landed on ``day`` from a table carrying ``landing_date``.

    The equality on the stored date column is pushed to the Parquet scan, so
    row groups of other days are skipped; a table partitioned by
    ``landing_date`` is pruned to the one folder.
    """
    df = spark.read.parquet(path)
    return enforce_columns(df.where(F.col("landing_date") == F.lit(as_date(day))),
                           RAW_FILE_COLUMNS)


def read_landing_days(spark: SparkSession, path: str, days) -> DataFrame:
    """Rows that landed on any of ``days`` (an IN filter pushed to the scan)."""
    wanted = [as_date(d) for d in days]
    df = spark.read.parquet(path)
    return enforce_columns(df.where(F.col("landing_date").isin(wanted)), RAW_FILE_COLUMNS)


def day_folder(base: str, day) -> str:
    d = as_date(day)
    return f"{base.rstrip('/')}/{d.year:04d}/{d.month:02d}/{d.day:02d}"


def read_day_folder(spark: SparkSession, base: str, day) -> DataFrame:
    """Raw files of one ``{year}/{month}/{day}`` landing folder, read recursively.

    Only that folder is listed. ``landing_date`` is set from the folder when
    the files do not carry it. Spark takes one file's columns for all, so each
    file of the day is asked for its own: one that lacks a declared column is an
    error and never a column of nulls.
    """
    df = (spark.read.option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.parquet").parquet(day_folder(base, day)))
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, columns in pool.map(lambda f: (f, spark.read.parquet(f).columns), df.inputFiles()):
            if missing := [c for c in RAW_COLUMNS if c not in columns]:
                raise MissingColumnError(f"{file} lacks declared columns: {missing}")
    if "landing_date" not in df.columns:
        df = df.withColumn("landing_date", F.lit(as_date(day)))
    return enforce_columns(df, RAW_FILE_COLUMNS)


def conform_schema(df: DataFrame) -> DataFrame:
    """The nine raw columns in order, with the date and amount parsed strictly."""
    df = enforce_columns(df, RAW_COLUMNS, RAW_SCHEMA)
    return df.withColumns({
        "order_date": parse_date("order_date", df.schema["order_date"].dataType),
        "order_amount": cast_amount("order_amount", df.schema["order_amount"].dataType),
    })


def read_csv(spark: SparkSession, path: str, schema=RAW_SCHEMA, multi_line: bool = True) -> DataFrame:
    """Raw orders from CSV files with a header row.

    Quoted fields may hold newlines (``multiLine``); a line that cannot be
    parsed, or has too few or too many fields, becomes a row of nulls; timestamps
    are ISO text. A file with ``multi_line`` is read by one task; turn it off for
    feeds without newlines in fields, and large files are split.
    """
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField(_BAD_LINE, T.StringType())]))
            .option("header", "true").option("multiLine", str(multi_line).lower())
            .option("columnNameOfCorruptRecord", _BAD_LINE)
            .option("escape", '"').option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampFormat", ISO_MICROS)
            .csv(path))
    return rows.select(*[F.when(F.col(_BAD_LINE).isNull(), F.col(c)).alias(c) for c in schema.names])


def write_csv(df: DataFrame, path: str) -> None:
    """Write raw orders as CSV with a header; nulls as empty unquoted fields."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("quoteAll", "false").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", ISO_MICROS).csv(path))


def read_json(spark: SparkSession, path: str, schema=RAW_SCHEMA) -> DataFrame:
    """Raw orders from JSON lines; missing fields are null, unknown fields ignored.

    Timestamps are ISO-8601 text with up to microsecond precision.
    """
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("timestampFormat", ISO_MICROS).json(path))


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines: null fields omitted, timestamps as ISO text to the microsecond."""
    df.write.mode("overwrite").option("timestampFormat", ISO_MICROS).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a numeric column.

    The bounds are the column's own minimum and maximum, read first with one
    small query, so every row falls in exactly one range; Spark's first range
    also takes rows whose range column is null.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .options(**props).load().first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
