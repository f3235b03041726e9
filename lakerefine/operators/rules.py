"""The four business rules on cleansed orders: filter, quarantine and staging tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.parse import cast_amount, parse_date
from lakerefine.schemas import RAW_COLUMNS

RULE_NAMES = ["amount_positive", "date_valid", "name_present", "name_length"]


def rule_columns(df: DataFrame, name: str = "customer_name", amount: str = "order_amount",
                 order_date: str = "order_date", cleansed: bool = False) -> dict[str, Column]:
    """Each rule as a never-null boolean Column, evaluated on cleansed values.

    With ``cleansed=True`` the columns already hold the parsed amount, parsed
    date and standardised name.
    """
    if cleansed:
        amt, dt, nm = F.col(amount), F.col(order_date), F.col(name)
    else:
        amt = cast_amount(amount, df.schema[amount].dataType)
        dt = parse_date(order_date, df.schema[order_date].dataType)
        nm = fx.standardize(name)
    return {
        "amount_positive": F.coalesce(amt > 0, F.lit(False)),
        "date_valid": dt.isNotNull(),
        "name_present": nm.isNotNull(),
        "name_length": F.coalesce(F.length(nm) >= 2, F.lit(False)),
    }


def passes_rules(df: DataFrame, **kwargs) -> Column:
    rules = rule_columns(df, **kwargs)
    out = F.lit(True)
    for rule in rules.values():
        out = out & rule
    return out


def filter_rules(df: DataFrame, **kwargs) -> DataFrame:
    """Rows meeting all four rules. Bad e-mails or phones never drop a row."""
    return df.where(passes_rules(df, **kwargs))


def quarantine(df: DataFrame, **kwargs) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` in rule order."""
    rules = rule_columns(df, **kwargs)
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()]))
    return df.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def completeness(cols: list[str]) -> Column:
    """Percentage of ``cols`` that are not null (empty text counts as present)."""
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return (present * 100.0 / len(cols)).cast("double")


def stage_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Tag each raw row with ``validation_status`` and a row ``quality_score``."""
    cols = cols or RAW_COLUMNS
    return df.withColumns({
        "validation_status": F.when(passes_rules(df), F.lit("VALID")).otherwise(F.lit("INVALID")),
        "quality_score": completeness(cols),
    })
