"""Rejected orders whose only fault is a known format of the date or the amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.operators.rules import passes_rules

# Month/day/year, and a date with a time of day.
US_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
DATE_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Commas between thousands.
GROUPED_AMOUNT = r"\A[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"


def repair_formats(rows: DataFrame) -> DataFrame:
    """``rows`` with dates as ``yyyy-MM-dd`` and amounts without commas where they have one of the known formats.

    ``repaired_columns`` names the columns changed, ``accepted`` tells whether the row now meets the business
    rules. A text that names no real day stays as it is.
    """
    date = F.coalesce(F.when(F.col("order_date").rlike(US_DATE), F.regexp_replace("order_date", US_DATE, "$3-$1-$2")),
                      F.when(F.col("order_date").rlike(DATE_TIME), F.substring("order_date", 1, 10)))
    amount = F.when(F.col("order_amount").rlike(GROUPED_AMOUNT), F.replace("order_amount", F.lit(",")))
    known = {"order_date": F.when(date.try_cast("date").isNotNull(), date), "order_amount": amount}
    repaired = rows.select("*", *[value.alias(f"_new_{name}") for name, value in known.items()])
    changed = F.array_compact(F.array(*[F.when(F.col(f"_new_{name}").isNotNull(), F.lit(name)) for name in known]))
    repaired = repaired.withColumn("repaired_columns", changed).withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in known}).select(*rows.columns, "repaired_columns")
    return repaired.withColumn("accepted", passes_rules(repaired))
