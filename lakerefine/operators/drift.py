"""Columns of the raw feed whose values shift from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.parse import cast_amount, parse_date
from lakerefine.operators.ordering import running_total

_NUMBER = "decimal(14,2)"
_EXACT = "decimal(38,0)"


def distribution_drift(raw: DataFrame, least_distance: float = 0.1, critical: float = 1.95) -> DataFrame:
    """Two-sample distance of every compared column between each week and the one before.

    ``distance`` is the largest difference between the two weeks' cumulative shares of rows. A column has
    ``drifted`` if it is at least ``least_distance`` and above ``critical`` times the spread that chance
    gives to samples of these sizes. Weeks start on Monday; a week without rows in the week before is left out.

    Rows become counts per week and value first. In the comparison of two weeks with n and m
    rows, a value's count in the first weighs m and in the second -n, so that one running
    total, computed over many tasks, holds the difference of the shares as a whole number.
    """
    lag = F.datediff("landing_date", parse_date("order_date", raw.schema["order_date"].dataType))
    numbers = {"order_amount": cast_amount("order_amount", raw.schema["order_amount"].dataType), "order_date": lag,
               **{name: F.length(name) for name in ("customer_name", "email", "phone", "address")}}
    values = [F.struct(F.lit(name).alias("column_name"), value.cast(_NUMBER).alias("number"),
                       F.lit(None).cast("string").alias("text")) for name, value in numbers.items()]
    values.append(F.struct(F.lit("product_category").alias("column_name"), F.lit(None).cast(_NUMBER).alias("number"),
                           fx.standardize("product_category").alias("text")))
    week = F.trunc("landing_date", "week").alias("week")
    counts = (raw.select(week, F.inline(F.array(*values)))
              .groupBy("week", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n")))
    sizes = raw.groupBy(week).agg(F.count(F.lit(1)).alias("rows"))
    pairs = sizes.alias("a").join(sizes.alias("b"), F.expr("a.week = date_add(b.week, 7)")).select(
        F.col("a.week").alias("week_start"), F.col("a.rows").alias("n_rows"), F.col("b.rows").alias("m_rows"))
    sides = F.inline(F.array(F.struct(F.col("week_start").alias("week"), F.col("m_rows").alias("weight")),
                             F.struct(F.date_sub("week_start", 7).alias("week"), (-F.col("n_rows")).alias("weight"))))
    # One or two rows a week.
    weighed = (counts.join(F.broadcast(pairs.select("*", sides)), "week")
               .groupBy("week_start", "column_name", "number", "text")
               .agg(F.sum(F.col("n").cast(_EXACT) * F.col("weight")).cast(_EXACT).alias("step")))
    apart = (running_total(weighed, ["number", "text"], "step", "apart", ["week_start", "column_name"])
             .groupBy("week_start", "column_name").agg(F.max(F.abs("apart")).cast("double").alias("apart")))
    both = F.col("n_rows").cast("double") * F.col("m_rows")
    chance = critical * F.sqrt((F.col("n_rows") + F.col("m_rows")) / both)
    distance = F.col("apart") / both
    return apart.join(F.broadcast(pairs), "week_start").select(
        "week_start", "column_name", distance.alias("distance"),
        ((distance >= least_distance) & (distance > chance)).alias("drifted"))
