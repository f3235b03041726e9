"""Declarative expectations evaluated over whole tables.

A suite is an ordered list of ``Expectation`` specs. ``run_suite`` evaluates
all of them with two aggregate plans: one shared aggregate for every
row-level check (nulls, ranges, patterns, allowed values) and one grouped
count for the uniqueness checks. No rows leave the executors.

Each check yields ``check_no, expectation_type, column, success,
element_count, unexpected_count, observed_value, expected_value, error``.
There is no tolerance: one unexpected value fails a check. Range, pattern,
set and uniqueness checks skip nulls. A missing column fails its own check
without stopping the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.functions.timeseries import as_utc
from lakerefine.operators.ordering import join_null_safe
from lakerefine.schemas import CURATED_COLUMNS

RESULT_SCHEMA = T.StructType([
    T.StructField("check_no", T.IntegerType()),
    T.StructField("expectation_type", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("observed_value", T.StringType()),
    T.StructField("expected_value", T.StringType()),
    T.StructField("error", T.StringType()),
])


@dataclass(frozen=True)
class Expectation:
    kind: str                    # expect_columns, expect_not_null, expect_type, ...
    column: str | None = None
    args: dict = field(default_factory=dict)


def expect_columns(names: list[str]) -> Expectation:
    return Expectation("expect_columns", None, {"names": tuple(names)})


def expect_not_null(col: str) -> Expectation:
    return Expectation("expect_not_null", col)


def expect_type(col: str, type_name: str) -> Expectation:
    return Expectation("expect_type", col, {"type": type_name})


def expect_between(col: str, low, high) -> Expectation:
    return Expectation("expect_between", col, {"low": low, "high": high})


def expect_regex(col: str, pattern: str) -> Expectation:
    return Expectation("expect_regex", col, {"pattern": pattern})


def expect_unique(col: str) -> Expectation:
    return Expectation("expect_unique", col)


def expect_in_set(col: str, values) -> Expectation:
    return Expectation("expect_in_set", col, {"values": tuple(values)})


# Formats of curated identifiers, full matches with ASCII digits.
CUSTOMER_ID_PATTERN = r"^CUST_[0-9]{6,}$"
EMAIL_HASH_PATTERN = r"^user_[a-f0-9]{8}@masked\.com$"
PHONE_MASK_PATTERN = r"^([0-9]{3}\*{3}[0-9]{4}|\*{3}-\*{3}-\*{4})$"

# The sixteen checks of the curated order table, in suite order.
CURATED_SUITE = [
    expect_columns(CURATED_COLUMNS),
    expect_not_null("id"),
    expect_not_null("customer_id"),
    expect_not_null("customer_name"),
    expect_not_null("order_date"),
    expect_not_null("order_amount_usd"),
    expect_type("order_amount_usd", "decimal(10,2)"),
    expect_type("data_quality_score", "double"),
    expect_between("order_amount_usd", "0.01", "1000000"),
    expect_between("data_quality_score", 0, 100),
    expect_regex("customer_id", CUSTOMER_ID_PATTERN),
    expect_regex("email_hash", EMAIL_HASH_PATTERN),
    expect_regex("phone_masked", PHONE_MASK_PATTERN),
    expect_unique("id"),
    expect_unique("customer_id"),
    expect_in_set("pii_masked", [True]),
]


def _full_match(pattern: str) -> str:
    """Make a trailing ``$`` mean end of text (Java's ``$`` also allows a final newline)."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern


def _bound(value, dtype: T.DataType) -> Column:
    lit = F.lit(str(value)) if isinstance(value, str) else F.lit(value)
    if isinstance(dtype, T.DecimalType):
        return lit.cast(T.DecimalType(38, max(dtype.scale, 2)))
    if isinstance(dtype, T.NumericType):
        return lit.cast("double")
    return lit.cast(dtype)


def _unexpected(exp: Expectation, df: DataFrame) -> Column | None:
    """Aggregate counting unexpected values, for row-level checks."""
    if exp.column is None:
        return None
    c = F.col(exp.column)
    if exp.kind == "expect_not_null":
        return F.count_if(c.isNull())
    if exp.kind == "expect_between":
        dtype = df.schema[exp.column].dataType
        inside = c.between(_bound(exp.args["low"], dtype), _bound(exp.args["high"], dtype))
        return F.count_if(c.isNotNull() & ~inside)
    if exp.kind == "expect_regex":
        return F.count_if(c.isNotNull() & ~c.cast("string").rlike(_full_match(exp.args["pattern"])))
    if exp.kind == "expect_in_set":
        return F.count_if(c.isNotNull() & ~c.isin(list(exp.args["values"])))
    return None


def _expected_text(exp: Expectation) -> str:
    a = exp.args
    return {
        "expect_columns": lambda: ",".join(a.get("names", ())),
        "expect_not_null": lambda: "no nulls",
        "expect_type": lambda: a.get("type", ""),
        "expect_between": lambda: f"[{a.get('low')}, {a.get('high')}]",
        "expect_regex": lambda: a.get("pattern", ""),
        "expect_unique": lambda: "all values distinct",
        "expect_in_set": lambda: "{" + ",".join(str(v).lower() if isinstance(v, bool) else str(v)
                                               for v in a.get("values", ())) + "}",
    }[exp.kind]()


def run_suite(df: DataFrame, suite: list[Expectation] = CURATED_SUITE,
              group_by=()) -> DataFrame:
    """Evaluate every expectation over the whole table; one row per check, in order.

    With ``group_by`` the table is checked once per group (for example once
    per processing date) in the same two aggregate plans; the group columns
    are not part of the checked table.
    """
    groups = list(group_by)
    table_columns = [c for c in df.columns if c not in groups]
    present = set(table_columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    unique_cols: list[tuple[int, str]] = []
    for no, exp in enumerate(suite, start=1):
        if exp.column is not None and exp.column not in present:
            continue
        if exp.kind == "expect_unique":
            unique_cols.append((no, exp.column))
            continue
        u = _unexpected(exp, df)
        if u is not None:
            aggs.append(u.alias(f"_u{no}"))
    main = df.groupBy(*groups).agg(*aggs)
    if unique_cols:
        pairs = [F.struct(F.lit(no).alias("no"), F.col(c).cast("string").alias("v"))
                 for no, c in unique_cols]
        counts = (df.select(*groups, F.inline(F.array(*pairs))).where(F.col("v").isNotNull())
                  .groupBy(*groups, "no", "v").agg(F.count(F.lit(1)).alias("n")))
        repeated = counts.groupBy(*groups).agg(*[
            F.sum(F.when((F.col("no") == no) & (F.col("n") > 1), F.col("n"))).alias(f"_u{no}")
            for no, _ in unique_cols])
        if groups:
            main = join_null_safe(main, repeated, groups, "left")
        else:
            main = main.crossJoin(repeated)  # both sides are single-row aggregates
        main = main.fillna(0, subset=[f"_u{no}" for no, _ in unique_cols])

    rows = []
    rows_col = F.col("_rows")
    for no, exp in enumerate(suite, start=1):
        error = None
        observed: Column
        if exp.column is not None and exp.column not in present:
            error = f"column {exp.column} not found"
            success, unexpected, observed = F.lit(False), F.lit(None).cast("long"), F.lit(None)
        elif exp.kind == "expect_columns":
            seen = ",".join(table_columns)
            success = F.lit(table_columns == list(exp.args["names"]))
            unexpected, observed = F.lit(0).cast("long"), F.lit(seen)
        elif exp.kind == "expect_type":
            seen = df.schema[exp.column].dataType.simpleString()
            success = F.lit(seen == exp.args["type"])
            unexpected, observed = F.lit(0).cast("long"), F.lit(seen)
        else:
            unexpected = F.col(f"_u{no}").cast("long")
            success = unexpected == 0
            observed = F.concat(unexpected.cast("string"), F.lit(" unexpected"))
        rows.append(F.struct(
            F.lit(no).cast("int").alias("check_no"),
            F.lit(exp.kind).alias("expectation_type"),
            F.lit(exp.column).cast("string").alias("column"),
            success.alias("success"),
            rows_col.cast("long").alias("element_count"),
            unexpected.alias("unexpected_count"),
            observed.cast("string").alias("observed_value"),
            F.lit(_expected_text(exp)).alias("expected_value"),
            F.lit(error).cast("string").alias("error")))
    return main.select(*groups, F.inline(F.array(*rows)))


def check_row(df: DataFrame, exp: Expectation) -> DataFrame:
    """A single expectation evaluated on its own."""
    return run_suite(df, [exp]).drop("check_no")


def suite_summary(results: DataFrame) -> DataFrame:
    """Checks run, passed and failed, and the share of checks passed (0 when none)."""
    agg = results.agg(F.count(F.lit(1)).alias("total_checks"),
                      F.count_if(F.col("success")).alias("successful_checks"))
    return agg.select(
        "total_checks", "successful_checks",
        (F.col("total_checks") - F.col("successful_checks")).alias("failed_checks"),
        F.coalesce(F.try_divide(F.col("successful_checks") * 100.0, F.col("total_checks")),
                   F.lit(0.0)).cast("double").alias("success_rate"))


def suite_gate(summary: DataFrame, records: Column, threshold: float = 0.95) -> DataFrame:
    """Whether the table may be loaded: success rate >= threshold x 100."""
    return summary.select(
        "success_rate", F.lit(float(threshold)).alias("threshold"),
        records.cast("long").alias("records"),
        (F.col("success_rate") >= F.lit(threshold * 100.0)).alias("passed"))


def quality_report(results: DataFrame, total_columns: int, as_of,
                   threshold: float = 0.95, group_by=()) -> DataFrame:
    """The validation report as one row (per group), with the per-check details nested.

    Built from the suite rows alone (a short, fixed list), so the table is not
    scanned again: every check carries the row count as ``element_count``.
    ``as_of`` is a time or, for grouped reports, a timestamp Column.
    """
    groups = list(group_by)
    agg = results.groupBy(*groups).agg(
        F.max("element_count").alias("total_records"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("success")).alias("successful_checks"),
        F.sort_array(F.collect_list(F.struct(
            "check_no", "expectation_type", "column", "success", "element_count",
            "unexpected_count"))).alias("checks"))
    rate = F.coalesce(F.try_divide(F.col("successful_checks") * 100.0, F.col("total_checks")),
                      F.lit(0.0)).cast("double")
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_utc(as_of)).cast("timestamp")
    return agg.select(
        *groups,
        stamp.alias("validation_timestamp"),
        F.coalesce("total_records", F.lit(0)).cast("long").alias("total_records"),
        F.lit(total_columns).cast("int").alias("total_columns"),
        "total_checks", "successful_checks",
        (F.col("total_checks") - F.col("successful_checks")).alias("failed_checks"),
        rate.alias("success_rate"),
        (rate >= F.lit(threshold * 100.0)).alias("passed"),
        rate.alias("quality_score"),
        "checks")
