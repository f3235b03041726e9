"""Erasing customers' orders from every copy, with stops in between. All orders are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from lakerefine.functions import cleanse as fx
from lakerefine.plans import erasure

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


@pytest.fixture()
def copies(spark, workdir):
    """Feed, curated and serving copies; order 7 is all that day 3 has, order 5 exists twice."""
    raw = [("1", "ann@x.com", DAYS[0]), ("1", None, DAYS[1]), ("2", " ANN@x.com ", DAYS[1]), ("3", "bo@x.com", DAYS[0]),
           ("4", None, DAYS[0]), ("5", "cy@x.com", DAYS[1]), ("5", "cy@x.com", DAYS[1]), ("7", "ann@X.com", DAYS[2])]
    feed = spark.createDataFrame(raw, "id string, email string, landing_date date")
    masked = feed.select("id", fx.mask_email(fx.clean_email("email")).alias("email_hash"),
                         feed.landing_date.alias("processing_date"), feed.landing_date.alias("order_date"))
    serving = masked.drop("order_date").unionByName(masked.where("id = '2'").selectExpr(
        "'old' as id", "email_hash", "processing_date"))
    made = erasure.stored_copies(*[f"{workdir}/{name}" for name in ("raw", "staging", "curated", "serving")])
    for copy, rows in zip(made, (feed, None, masked, serving)):  # nothing was staged
        if rows is not None:
            rows.write.partitionBy(*copy.partitions).parquet(copy.path)
    return made


def stored(spark, copy):
    return Counter(r["id"] for r in spark.read.option("basePath", copy.path).parquet(copy.path).collect())


def ask(spark, *emails):
    return spark.createDataFrame([(e,) for e in emails], "email string")


LOG = {("raw_orders", "1"): 2, ("raw_orders", "2"): 1, ("raw_orders", "7"): 1, ("curated", "1"): 2, ("curated", "2"): 1,
       ("curated", "7"): 1, ("serving_orders", "1"): 2, ("serving_orders", "2"): 1, ("serving_orders", "7"): 1,
       ("serving_orders", "old"): 1}
LEFT = {"3": 1, "4": 1, "5": 2}


def log_of(rows):
    return {(r["source"], r["id"]): r["erased_rows"] for r in rows.collect()}


def test_all_copies_lose_the_orders_once(spark, copies, workdir):
    untouched = copies[0].path + "/landing_date=2024-01-01"
    log = erasure.erase_orders(spark, ask(spark, "\tAnn@x.com", "not an address", None), copies, workdir + "/journal")
    assert log_of(log) == LOG
    assert [stored(spark, c) for c in (copies[0], *copies[2:])] == [LEFT] * 3
    before = spark.read.parquet(untouched).inputFiles()
    again = erasure.erase_orders(spark, ask(spark, "ann@x.com"), copies, workdir + "/journal")
    assert log_of(again) == {} and [stored(spark, c) for c in (copies[0], *copies[2:])] == [LEFT] * 3
    assert spark.read.parquet(untouched).inputFiles() == before  # partitions without such rows are not rewritten


@pytest.mark.parametrize("stop_at", range(1, 13))
def test_a_stopped_run_is_completed(spark, copies, workdir, monkeypatch, stop_at):
    """The job is stopped before one of its writes; in some cases a partition is lost half replaced."""
    class Stopped(Exception):
        pass

    from pyspark.sql.readwriter import DataFrameWriter
    write, calls = DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == stop_at:
            if path == copies[0].path:  # a partition was removed, its new files did not arrive
                nothing = spark.createDataFrame([], "id string, email string").write.mode("overwrite")
                write(nothing, path + "/landing_date=2024-01-02")
            raise Stopped
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(Stopped):
        erasure.erase_orders(spark, ask(spark, "ann@x.com"), copies, workdir + "/journal")
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    log = erasure.erase_orders(spark, ask(spark, "ann@x.com"), copies, workdir + "/journal")
    assert log_of(log) == LOG
    assert [stored(spark, c) for c in (copies[0], *copies[2:])] == [LEFT] * 3


def test_the_addresses_are_read_once(spark, copies, workdir):
    """Both the pseudonyms and the order ids come from one reading; repeated addresses and nulls change nothing."""
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    asked = ask(spark, "ann@x.com", "ann@x.com", None).mapInArrow(seen, "email string")
    assert log_of(erasure.erase_orders(spark, asked, copies, workdir + "/journal")) == LOG
    assert read.value == 3


def test_hash_bits_are_kept_for_all_copies(spark, copies, workdir, monkeypatch):
    """Each copy is compared with the request's hash bits as they were worked out first; none are kept afterwards."""
    plans, suspected = [], erasure._suspected

    def watched(*args):
        found = suspected(*args)
        plans.append(found._jdf.queryExecution().withCachedData().toString())
        return found

    monkeypatch.setattr(erasure, "_suspected", watched)
    assert log_of(erasure.erase_orders(spark, ask(spark, "ann@x.com"), copies, workdir + "/journal")) == LOG
    assert len(plans) > 3 and all("InMemoryRelation" in p and "bit_or" not in p.split("InMemoryRelation")[0] for p in plans)
    ids = spark.read.parquet(workdir + "/journal/request-1/ids")
    assert not erasure._hash_bits(ids).storageLevel.useMemory


def test_few_rows_need_a_comparison_with_the_request(spark):
    """Every order of the request is suspected, and hardly any other, so only these are shuffled."""
    rows = spark.range(20_000).selectExpr("cast(id as string) as id").unionByName(
        spark.createDataFrame([(None,)], "id string"))
    asked = spark.range(0, 20_000, 20).selectExpr("cast(id as string) as id")
    suspects = erasure._suspected(rows, "id", asked, "suspect")
    assert suspects.columns == ["id", "suspect"] and suspects.count() == 20_001
    found = {r["id"] for r in suspects.where("suspect").collect()}
    wanted = {str(i) for i in range(0, 20_000, 20)}
    assert wanted <= found and len(found - wanted) < 100
