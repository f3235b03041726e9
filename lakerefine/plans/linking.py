"""Customers: orders linked by a shared cleaned e-mail or phone, and one record for each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.jsontext import present
from lakerefine.functions.parse import parse_date
from lakerefine.operators import similar
from lakerefine.operators.linking import resolve_entities
from lakerefine.plans.tracking import accepted_version
from lakerefine.session import checkpoint_root, table_path
from lakerefine.sources.orders import read_raw


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct order id with its customer cluster (smallest id) and size."""
    raw = read_raw(spark, table_path(root, "raw_orders"))
    keyed = raw.select("id", fx.clean_email("email").alias("email_cleaned"),
                       fx.clean_phone("phone").alias("phone_cleaned"))
    return resolve_entities(keyed, "id", ["email_cleaned", "phone_cleaned"])


def customer_master(raw: DataFrame, clusters: DataFrame) -> DataFrame:
    """One masked record per customer from raw orders and ``id, cluster_id`` rows.

    Every contact value is the customer's newest that is present, whichever order
    it came with. Orders are reduced to one row per id before they meet the clusters.
    """
    def newest(value: Column, least_length: int = 1) -> Column:
        return F.min(F.when(present(value) & (F.length(value) >= least_length), F.struct(
            (-F.unix_date("landing_date")).alias("day"), (-F.unix_micros("processing_timestamp")).alias("time"),
            value.alias("value"))))

    ordered_on = parse_date("order_date", raw.schema["order_date"].dataType)
    contacts = {
        "customer_name": newest(fx.standardize("customer_name"), 2),
        "email_hash": newest(fx.mask_email(fx.clean_email("email"))),
        "phone_masked": newest(fx.mask_phone(fx.phone_digits("phone"))),
        "address_normalized": newest(fx.normalize_address("address")),
    }
    orders = raw.groupBy("id").agg(
        *[value.alias(name) for name, value in contacts.items()],
        F.min(ordered_on).alias("first_order_date"), F.max(ordered_on).alias("last_order_date"),
        accepted_version(raw).alias("accepted"))
    customers = orders.join(clusters.select("id", "cluster_id"), "id").groupBy("cluster_id").agg(
        *[F.min(name).alias(name) for name in contacts], F.count(F.lit(1)).alias("order_count"),
        F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
        F.sum("accepted.amount").cast("decimal(22,2)").alias("total"))
    return customers.select(
        "cluster_id", *[F.col(name)["value"].alias(name) for name in contacts], "order_count",
        "first_order_date", "last_order_date",
        F.coalesce("total", F.lit(0).cast("decimal(22,2)")).alias("total_amount"))


def build_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per customer: best known contact values, order history and total spend."""
    return customer_master(read_raw(spark, table_path(root, "raw_orders")), resolve_customers(spark, root))


def match_similar_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers that e-mail and phone leave apart, grouped where name and address agree up to typing errors."""
    checkpoint_root(spark)
    clusters = resolve_customers(spark, root).select("id", "cluster_id").checkpoint(eager=True)
    return similar.match_similar_customers(read_raw(spark, table_path(root, "raw_orders")), clusters)
