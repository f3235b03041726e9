"""Erase the orders of customers who ask for it from every stored copy.

The request is worked out once, before anything changes, and written to a journal: the
order ids and pseudonyms to erase. Then each copy is cleaned. Only partitions that
hold such rows are rewritten: the rows to erase are counted, the others are written
to the journal folder, and these replace the partitions. Every step leaves a complete
folder or none, so a run that was stopped anywhere, even while partitions were being replaced,
is finished by the next one without losing or recounting a row.

Rows are first held against a small table of hash bits that every task has. Most of them
surely do not belong to the request and are copied where they are read; only the
others are shuffled and compared with the request itself.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.operators.ordering import join_null_safe
from lakerefine.session import path_exists

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_WORDS = 1 << 17  # of 64 hash bits each: the most that a task holds of a request, whatever its size


@dataclass(frozen=True)
class StoredCopy:
    """A Parquet table of orders in partition folders; ``pseudonym`` names its column of masked e-mails, if any."""

    name: str
    path: str
    partitions: tuple[str, ...]
    pseudonym: str | None = None


def stored_copies(raw: str, staging: str, curated: str, serving: str) -> list[StoredCopy]:
    """The copies that a deployment keeps of an order."""
    return [StoredCopy("raw_orders", raw, ("landing_date",)),
            StoredCopy("staging", staging, ("landing_date",)),
            StoredCopy("curated", curated, ("processing_date", "order_date"), "email_hash"),
            StoredCopy("serving_orders", serving, ("processing_date",), "email_hash")]


def _save_once(path: str, rows: Callable[[], DataFrame], spark: SparkSession) -> DataFrame:
    """``rows()`` as written to ``path``, by this run or an earlier one that got that far."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _place(value: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a value."""
    place = F.pmod(F.xxhash64(value), F.lit(_WORDS * 64))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))


def _hash_bits(wanted: DataFrame) -> DataFrame:
    """The bits of all values in ``wanted``'s one column: at most ``_WORDS`` short rows, so in one partition."""
    word, bit = _place(F.col(wanted.columns[0]))
    return (wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
            .repartition(1))


def _suspected(rows: DataFrame, column: str, wanted: DataFrame, out: str) -> DataFrame:
    """``rows`` plus ``out``: false only if the value of ``column`` is surely not in ``wanted``'s one column."""
    word, bit = _place(F.col(column))
    return (rows.join(F.broadcast(_hash_bits(wanted)), word == F.col("_word"), "left")
            .withColumn(out, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits"))


def _to_erase(rows: DataFrame, copy: StoredCopy, ids: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """``rows`` plus ``_erase``: whether the id or the pseudonym belongs to the request."""
    found = rows.join(ids.withColumn("_by_id", F.lit(True)), "id", "left")
    erase = F.col("_by_id").isNotNull()
    if copy.pseudonym:
        asked = pseudonyms.select(F.col("pseudonym").alias(copy.pseudonym), F.lit(True).alias("_by_name"))
        found = found.join(asked, copy.pseudonym, "left")
        erase = erase | F.col("_by_name").isNotNull()
    return found.withColumn("_erase", erase).select(*rows.columns, "_erase")


def _clean(spark: SparkSession, copy: StoredCopy, request: str, ids: DataFrame, pseudonyms: DataFrame,
           parallel: int = 8) -> None:
    """Erase the request's rows from one copy; does nothing where that is done already."""
    work, keys = f"{request}/{copy.name}", list(copy.partitions)
    if path_exists(spark, f"{work}/done/_SUCCESS") or not path_exists(spark, copy.path):
        return

    def stored() -> DataFrame:
        rows = _suspected(spark.read.option("basePath", copy.path).parquet(copy.path), "id", ids, "_suspect")
        if copy.pseudonym:
            rows = _suspected(rows, copy.pseudonym, pseudonyms, "_by_name")
            rows = rows.withColumn("_suspect", F.col("_suspect") | F.col("_by_name")).drop("_by_name")
        return rows

    def compared(rows: DataFrame) -> DataFrame:
        return _to_erase(rows.where("_suspect").drop("_suspect"), copy, ids, pseudonyms)

    def others() -> DataFrame:
        # One value for each top folder, such as a day: as literals they prune the scan.
        top = [r[0] for r in touched.select(keys[0]).distinct().collect()]
        inside = F.coalesce(F.col(keys[0]).isin([v for v in top if v is not None]), F.lit(None in top))
        # There are no more of these than folders.
        rows = join_null_safe(stored().where(inside), F.broadcast(touched), keys, "left_semi")
        cleared = compared(rows).where(~F.col("_erase")).drop("_erase").hint("rebalance", *keys)
        return rows.where(~F.col("_suspect")).drop("_suspect").unionByName(cleared)

    erased = _save_once(f"{work}/erased", lambda: compared(stored()).where("_erase").groupBy("id", *keys).agg(
        F.count(F.lit(1)).alias("erased_rows")), spark)
    touched = erased.select(*keys).distinct().repartition(1).cache()  # a row for each folder
    # From here on the kept rows are safe, so partitions can be replaced again after a stop.
    kept = _save_once(f"{work}/kept", others, spark)
    # They still lie as they were stored, by partition, so they are written without a shuffle.
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(copy.path))
    # Partitions that lost all rows are not replaced by the write above.
    emptied = join_null_safe(touched, kept.select(*keys).distinct(), keys, "left_anti").collect()
    nothing = spark.createDataFrame([], kept.drop(*keys).schema)

    def empty(values) -> None:
        folders = [f"{key}={_NO_VALUE if value is None else value}" for key, value in zip(keys, values)]
        nothing.write.mode("overwrite").parquet("/".join([copy.path.rstrip("/"), *folders]))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(empty, emptied))
    touched.unpersist()
    spark.range(1).write.mode("overwrite").parquet(f"{work}/done")


def _finish(spark: SparkSession, request: str, copies: list[StoredCopy]) -> DataFrame:
    ids, pseudonyms = (spark.read.parquet(f"{request}/{name}") for name in ("ids", "pseudonyms"))
    # Each scan of a copy compares with these, so they are worked out once for all; Spark finds them by their plan.
    bits = [_hash_bits(wanted).cache() for wanted in (ids, pseudonyms)]
    try:
        for copy in copies:
            _clean(spark, copy, request, ids, pseudonyms)
    finally:
        for b in bits:
            b.unpersist()
    logs = [spark.read.parquet(f"{request}/{c.name}/erased").select(
        F.lit(c.name).alias("source"), F.col("id").cast("string").alias("id"), "erased_rows")
        for c in copies if path_exists(spark, f"{request}/{c.name}/erased")]
    return _save_once(f"{request}/log", lambda: _total(logs), spark)


def _total(logs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, logs).groupBy("source", "id").agg(F.sum("erased_rows").alias("erased_rows"))


def erase_orders(spark: SparkSession, emails: DataFrame, copies: list[StoredCopy], journal: str) -> DataFrame:
    """Erase all orders of the customers with these addresses; returns ``source, id, erased_rows``.

    ``emails`` has one column of addresses, compared after cleansing; invalid ones match nothing. An
    order is erased everywhere if any row of the first copy (the raw feed) with its id has a requested
    address. Copies that hold pseudonyms also lose the rows with a requested customer's. All other
    rows stay, repeated ones included. A request that an earlier run left unfinished is completed
    first and is part of the result. Copies whose folder does not exist are skipped.
    """
    number, logs = 1, []
    while path_exists(spark, f"{journal}/request-{number}"):
        request = f"{journal}/request-{number}"
        # Without a complete list of orders nothing was erased yet, and the addresses must be given again.
        if path_exists(spark, f"{request}/ids/_SUCCESS") and not path_exists(spark, f"{request}/log/_SUCCESS"):
            logs.append(_finish(spark, request, copies))
        number += 1
    request = f"{journal}/request-{number}"
    given = emails.select(fx.clean_email(F.col(emails.columns[0])).alias("email")).where("email is not null").persist()
    asked = given.distinct()
    raw = spark.read.option("basePath", copies[0].path).parquet(copies[0].path)
    ids = (raw.select("id", fx.clean_email("email").alias("email")).join(asked, "email", "left_semi")
           .select("id").where("id is not null").distinct())
    try:
        asked.select(fx.mask_email("email").alias("pseudonym")).distinct().write.parquet(f"{request}/pseudonyms")
        ids.write.parquet(f"{request}/ids")
    finally:
        given.unpersist()
    return _total([*logs, _finish(spark, request, copies)])
