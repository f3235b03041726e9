"""Declared schemas of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a raw order file, in declared order.
RAW_COLUMNS = [
    "id", "customer_name", "email", "phone", "address", "order_date",
    "order_amount", "product_category", "processing_timestamp",
]

# Raw columns as they land, plus the landing day folder they came from.
RAW_FILE_COLUMNS = RAW_COLUMNS + ["landing_date"]

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_amount", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("processing_timestamp", T.TimestampType()),
    T.StructField("landing_date", T.DateType()),
])

AMOUNT_TYPE = T.DecimalType(10, 2)

# The twelve curated columns, in declared order.
CURATED_COLUMNS = [
    "id", "customer_id", "customer_name", "email_hash", "phone_masked",
    "address_normalized", "order_date", "order_amount_usd",
    "product_category_standardized", "processing_timestamp",
    "data_quality_score", "pii_masked",
]

CURATED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email_hash", T.StringType()),
    T.StructField("phone_masked", T.StringType()),
    T.StructField("address_normalized", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_amount_usd", AMOUNT_TYPE),
    T.StructField("product_category_standardized", T.StringType()),
    T.StructField("processing_timestamp", T.TimestampType()),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("pii_masked", T.BooleanType()),
])

# The serving table: curated columns keyed by (id, processing_date).
SERVING_COLUMNS = ["id", "processing_date"] + CURATED_COLUMNS[1:]
SERVING_KEYS = ["id", "processing_date"]

SERVING_SCHEMA = T.StructType(
    [CURATED_SCHEMA["id"], T.StructField("processing_date", T.DateType())]
    + [CURATED_SCHEMA[c] for c in CURATED_COLUMNS[1:]]
)

# Staging adds a row verdict and a row completeness score to the raw columns.
STAGING_EXTRA = ["validation_status", "quality_score"]
