"""Whole-table cleansing and masking transforms built from native expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.parse import cast_amount, parse_date


def standardize_text(df: DataFrame, cols=("customer_name", "product_category")) -> DataFrame:
    """Upper-case and trim spaces of ``cols`` in place."""
    return df.withColumns({c: fx.standardize(c) for c in cols})


def clean_emails(df: DataFrame, col: str = "email", out: str = "email_cleaned") -> DataFrame:
    return df.withColumn(out, fx.clean_email(col))


def clean_phones(df: DataFrame, col: str = "phone", out: str = "phone_cleaned") -> DataFrame:
    return df.withColumn(out, fx.clean_phone(col))


def normalize_addresses(df: DataFrame, col: str = "address", out: str = "address_normalized",
                        whole_words: bool = False) -> DataFrame:
    return df.withColumn(out, fx.normalize_address(col, whole_words=whole_words))


def parse_dates(df: DataFrame, col: str = "order_date", out: str = "order_date_parsed") -> DataFrame:
    return df.withColumn(out, parse_date(col, df.schema[col].dataType))


def cast_amounts(df: DataFrame, col: str = "order_amount",
                 out: str = "order_amount_decimal") -> DataFrame:
    return df.withColumn(out, cast_amount(col, df.schema[col].dataType))


def mask_emails(df: DataFrame, col: str = "email_cleaned", out: str = "email_hash") -> DataFrame:
    return df.withColumn(out, fx.mask_email(col))


def mask_phones(df: DataFrame, col: str = "phone", out: str = "phone_masked") -> DataFrame:
    """Mask the value of ``col`` as it is stored (first 3 + ``***`` + last 4)."""
    return df.withColumn(out, fx.mask_phone(col))


def cleanse_keys(df: DataFrame) -> DataFrame:
    """Cleanse what ordering and the business rules need.

    Standardises the name in place and adds ``email_cleaned``,
    ``email_hash``, ``order_date_parsed`` and ``order_amount_decimal``.
    """
    email = fx.clean_email("email")
    return df.withColumns({
        "customer_name": fx.standardize("customer_name"),
        "email_cleaned": email,
        "email_hash": fx.mask_email(email),
        "order_date_parsed": parse_date("order_date", df.schema["order_date"].dataType),
        "order_amount_decimal": cast_amount("order_amount", df.schema["order_amount"].dataType),
    })


def cleanse_contacts(df: DataFrame, mask_formatted: bool = False) -> DataFrame:
    """Cleanse and mask the remaining fields: phone, address, category, flag.

    The phone mask is taken from the ten cleaned digits (``212***0187``);
    ``mask_formatted=True`` masks the formatted number instead
    (``(21***0187``), which the curated-table format check rejects.
    """
    digits = fx.phone_digits("phone")
    masked_source = fx.format_phone(digits) if mask_formatted else digits
    return df.withColumns({
        "phone_cleaned": fx.format_phone(digits),
        "address_normalized": fx.normalize_address("address"),
        "product_category_standardized": fx.standardize("product_category"),
        "phone_masked": fx.mask_phone(masked_source),
        "pii_masked": F.lit(True),
    })


def cleanse_orders(df: DataFrame, mask_formatted: bool = False) -> DataFrame:
    """All cleansed and masked order columns (``cleanse_keys`` then ``cleanse_contacts``)."""
    return cleanse_contacts(cleanse_keys(df), mask_formatted)


def stamp_audit(df: DataFrame, score, as_of) -> DataFrame:
    """Flag rows as masked and stamp the batch score and run time on every row.

    ``score`` and ``as_of`` are Columns (literals for a single batch, or
    expressions of a batch column); the incoming ``processing_timestamp`` is
    replaced by the run time.
    """
    return df.withColumns({
        "pii_masked": F.lit(True),
        "data_quality_score": score.cast("double"),
        "processing_timestamp": as_of.cast("timestamp"),
    })


def project_curated(df: DataFrame, keep=()) -> DataFrame:
    """The twelve curated columns in declared order, then ``keep``; raw contact
    fields are dropped."""
    return df.select(
        "id", "customer_id", "customer_name", "email_hash", "phone_masked",
        "address_normalized",
        F.col("order_date_parsed").alias("order_date"),
        F.col("order_amount_decimal").alias("order_amount_usd"),
        "product_category_standardized", "processing_timestamp", "data_quality_score",
        "pii_masked", *keep)
