"""Sources and sinks: round trips, folder replacement, upserts and reports."""

# Every name, address, e-mail, phone, id and log line below is made up for the test.

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakerefine.schemas import RAW_FILE_COLUMNS, RAW_SCHEMA, SERVING_COLUMNS
from lakerefine.sources import orders as src
from lakerefine.sources.curated import scan_curated, verify_write, write_curated
from lakerefine.sources.reports import read_report, write_report
from lakerefine.sources.serving import InvalidSourceKeys, merge_rows, upsert
from lakerefine.sources.staging import copy_to_staging, read_staged


def odd_raw(spark):
    # Hand-made raw rows with awkward text: quotes, commas, newlines, tabs, Unicode, empties.
    rows = [
        ("1", ' Ana "Q" Ruiz, Jr ', "ana@example.org", "212.555.0187", "1 Main St\nApt 2",
         "2024-01-05", "10.00", "\tBooks ", dt.datetime(2024, 1, 6, 1, 2, 3, 456789), dt.date(2024, 1, 6)),
        ("2", "", None, "", "  ", "", "n/a", None, dt.datetime(2024, 1, 7), dt.date(2024, 1, 7)),
        ("3", "Zoë 東京", "zoë@example.org", "٢١٢٥٥٥٠١٨٧", "x" * 1200, "01/15/2024", "1,200.00", "TOYS  ",
         dt.datetime(2024, 1, 8, 23, 59, 59, 999999), None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_round_trip(spark, workdir):
    df = odd_raw(spark)
    src.write_csv(df, os.path.join(workdir, "csv"))
    back = src.read_csv(spark, os.path.join(workdir, "csv")).select(*RAW_FILE_COLUMNS)
    nulled = df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                        if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns])
    assert back.exceptAll(nulled).count() == 0 and nulled.exceptAll(back).count() == 0


def test_csv_bad_line_is_a_row_of_nulls(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    with open(path, "w") as fh:
        fh.write(",".join(RAW_FILE_COLUMNS) + "\n")
        fh.write('1,a,b,c,d,2024-01-01,1.00,x,not-a-time,2024-01-01\n')
    row = src.read_csv(spark, path).first()
    assert row["processing_timestamp"] is None


def test_json_round_trip(spark, workdir):
    df = odd_raw(spark)
    src.write_json(df, os.path.join(workdir, "json"))
    back = src.read_json(spark, os.path.join(workdir, "json")).select(*RAW_FILE_COLUMNS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_missing_declared_column_is_an_error(spark):
    with pytest.raises(src.MissingColumnError):
        src.conform_schema(odd_raw(spark).drop("phone"))


def test_staging_copy_replaces(spark, workdir):
    df = odd_raw(spark)
    copy_to_staging(df, workdir, "2024-01-06")
    copy_to_staging(df.limit(1), workdir, "2024-01-06")
    assert read_staged(spark, workdir, "2024-01-06").count() == 1


def serving_rows(spark, rows):
    base = ["1", dt.date(2024, 3, 31), "CUST_000001", "ANA", "user_8aab84db@masked.com", "212***0187",
            "1 MAIN ST", dt.date(2024, 3, 30), Decimal("10.00"), "BOOKS", dt.datetime(2024, 4, 1, 2),
            90.0, True]
    schema = ("id string, processing_date date, customer_id string, customer_name string, "
              "email_hash string, phone_masked string, address_normalized string, order_date date, "
              "order_amount_usd decimal(10,2), product_category_standardized string, "
              "processing_timestamp timestamp, data_quality_score double, pii_masked boolean")
    return spark.createDataFrame([tuple(r.get(i, base[i]) for i in range(13)) for r in rows], schema)


def test_write_curated_replaces_whole_date(spark, workdir):
    day = dt.date(2024, 3, 31)
    first = serving_rows(spark, [{0: "1", 7: dt.date(2024, 1, 1)}, {0: "2", 7: dt.date(2024, 1, 2)}])
    other = serving_rows(spark, [{0: "9", 1: dt.date(2024, 3, 30)}])
    write_curated(first, workdir, day)
    write_curated(other, workdir, dt.date(2024, 3, 30))
    second = serving_rows(spark, [{0: "3", 7: dt.date(2024, 1, 3)}])
    write_curated(second, workdir, day)
    back = scan_curated(spark, workdir)
    assert sorted(r["id"] for r in back.collect()) == ["3", "9"]
    assert not os.path.exists(os.path.join(workdir, "processing_date=2024-03-31", "order_date=2024-01-01"))
    assert scan_curated(spark, workdir, day).columns[-1] == "processing_date"
    assert scan_curated(spark, workdir, day).columns[6] == "order_date"


def test_verify_write_counts_repeats(spark, workdir):
    df = serving_rows(spark, [{}, {}, {0: "2"}])
    df.write.parquet(os.path.join(workdir, "v"))
    row = verify_write(df, spark.read.parquet(os.path.join(workdir, "v"))).first()
    assert (row["expected"], row["saved"], row["matches"]) == (3, 3, True)


def test_upsert_replaces_inserts_and_keeps(spark, workdir):
    target = serving_rows(spark, [{0: "1"}, {0: "2"}])
    source = serving_rows(spark, [{0: "2", 8: Decimal("99.00")}, {0: "3"}])
    out = os.path.join(workdir, "merged")
    upsert(target, source, out)
    got = {r["id"]: r["order_amount_usd"] for r in spark.read.parquet(out).collect()}
    assert got == {"1": Decimal("10.00"), "2": Decimal("99.00"), "3": Decimal("10.00")}
    again = merge_rows(spark.read.parquet(out).select(*SERVING_COLUMNS), source)
    assert again.exceptAll(spark.read.parquet(out).select(*SERVING_COLUMNS)).count() == 0


@pytest.mark.parametrize("bad", [[{0: "2"}, {0: "2"}], [{0: None}]])
def test_upsert_rejects_bad_source_keys(spark, workdir, bad):
    target = serving_rows(spark, [{0: "1"}])
    out = os.path.join(workdir, "never")
    with pytest.raises(InvalidSourceKeys):
        upsert(target, serving_rows(spark, bad), out)
    assert not os.path.exists(out)


def test_report_round_trip_keeps_nesting(spark, workdir):
    df = spark.createDataFrame([(1, [("a", 2)])], "n int, checks array<struct<k:string,v:int>>")
    write_report(df, workdir, "quality_report", "20240401T000000Z")
    back = read_report(spark, workdir, "quality_report", df.schema, stamp="20240401T000000Z")
    assert back.collect() == df.collect()
