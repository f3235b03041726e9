"""Every order's history as validity intervals, and the orders as they were known on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.parse import cast_amount, parse_date
from lakerefine.functions.timeseries import as_date
from lakerefine.operators.rules import filter_rules


def order_history(raw: DataFrame) -> DataFrame:
    """One row per order and landing day with an accepted delivery, valid until the day before the next one.

    The newest version has no ``valid_to``. Of several deliveries on a day the last one counts, then the
    greatest amount, date and category. Deliveries are reduced to one row per order and day
    before they are put in order.
    """
    versions = filter_rules(raw).groupBy("id", F.col("landing_date").alias("valid_from")).agg(F.max(F.struct(
        "processing_timestamp",
        cast_amount("order_amount", raw.schema["order_amount"].dataType).alias("order_amount_usd"),
        parse_date("order_date", raw.schema["order_date"].dataType).alias("order_date"),
        fx.standardize("product_category").alias("product_category_standardized"))).alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                           "v.order_date", "v.order_amount_usd", "v.product_category_standardized")


def write_history(history: DataFrame, path: str) -> None:
    """Write the history to a new folder, in order of ``valid_from``: a look-up skips the files of later days."""
    history.repartitionByRange("valid_from", "id").sortWithinPartitions("valid_from", "id").write.parquet(path)


def known_on(history: DataFrame, day) -> DataFrame:
    """The orders as they were known at the end of ``day``, one row each."""
    day = F.lit(as_date(day))
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
