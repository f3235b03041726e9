"""Cleansing and masking expressions on hand-made values, including odd ones."""

# Every name, address, e-mail, phone, id and log line below is made up for the test.

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakerefine.functions import cleanse as fx
from lakerefine.functions.parse import cast_amount, parse_date


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw, expected", [
    ("  ana  ruiz ", "ANA  RUIZ"), ("\tana ", "\tANA"), ("", ""), (None, None)])
def test_standardize(spark, raw, expected):
    assert one(spark, fx.standardize, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("\t Ana.Ruiz@Example.ORG\n", "ana.ruiz@example.org"),
    ("ana@example", None), ("a..b@-.org", "a..b@-.org"),
    ("ana at example.org", None), (" ana@example.org ", "ana@example.org"),
    ("\x1cana@example.org\x1f", "ana@example.org"), (None, None)])
def test_clean_email(spark, raw, expected):
    assert one(spark, fx.clean_email, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("212.555.0187", "(212) 555-0187"), ("+1 212 555 0187", "(212) 555-0187"),
    ("22125550187", None), ("555-0187", None), ("", None), (None, None),
    ("٢١٢٥٥٥٠١٨٧",
     "(٢١٢) ٥٥٥-٠١٨٧")])
def test_clean_phone(spark, raw, expected):
    assert one(spark, fx.clean_phone, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    (" 9 birch street suite 4 ", "9 BIRCH ST STE 4"), ("2 Courtney Driveway", "2 CTNEY DRWAY"),
    ("Avenue B", "AVENUE B"), ("1 Unit Road", "1 UNIT RD"), (None, None)])
def test_normalize_address(spark, raw, expected):
    assert one(spark, fx.normalize_address, raw) == expected


def test_normalize_address_whole_words(spark):
    out = one(spark, lambda c: fx.normalize_address(c, whole_words=True), "2 Courtney Driveway")
    assert out == "2 COURTNEY DRIVEWAY"


@pytest.mark.parametrize("raw, expected", [
    ("2024-02-29", "2024-02-29"), ("2024-02-30", None), ("01/15/2024", None),
    ("2024-01-15T10:00:00", None), ("unknown", None), ("", None), ("2024-1-5", None), (None, None)])
def test_parse_date(spark, raw, expected):
    out = one(spark, parse_date, raw)
    assert (out.isoformat() if out else None) == expected


@pytest.mark.parametrize("raw, expected", [
    ("0.004", Decimal("0.00")), ("0.005", Decimal("0.01")), ("1,200.00", None),
    ("100000000", None), ("-5.00", Decimal("-5.00")), ("n/a", None), ("", None),
    ("12.345", Decimal("12.35")), ("1e3", None), (None, None)])
def test_cast_amount(spark, raw, expected):
    assert one(spark, cast_amount, raw) == expected


def test_mask_email(spark):
    assert one(spark, fx.mask_email, "ana.ruiz@example.org") == "user_8aab84db@masked.com"
    assert one(spark, fx.mask_email, None) is None


@pytest.mark.parametrize("raw, expected", [
    ("2125550187", "212***0187"), ("(212) 555-0187", "(21***0187"),
    ("12345", "***-***-****"), ("", "***-***-****"), (None, None)])
def test_mask_phone(spark, raw, expected):
    assert one(spark, fx.mask_phone, raw) == expected
