"""Table operators on small rows built here, including empty, null and repeated rows."""

# Every name, address, e-mail, phone, id and log line below is made up for the test.

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakerefine.operators import expect as ex
from lakerefine.operators.ordering import exact_median, number_rows, percentile_disc
from lakerefine.operators.profile import (
    categorical_profile, duplicate_profile, null_profile, numeric_profile, quality_score,
)
from lakerefine.operators.rules import filter_rules, quarantine
from lakerefine.schemas import RAW_SCHEMA


def test_quality_score_example(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "k int, v string")
    row = quality_score(df).first()
    assert row["score"] == pytest.approx(62.5)
    assert row["duplicate_percentage"] == pytest.approx(25.0)


def test_quality_score_empty_table_is_100(spark):
    df = spark.createDataFrame([], "k int, v string")
    assert quality_score(df).first()["score"] == 100.0
    assert duplicate_profile(df).first()["duplicate_percentage"] == 0.0
    assert all(r["null_percentage"] == 0.0 for r in null_profile(df).collect())


def test_duplicate_profile_counts_rows_with_nulls(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (None, None), (None, None)],
                               "k int, v string")
    row = duplicate_profile(df).first()
    assert (row["total_records"], row["duplicate_count"]) == (4, 2)


def test_categorical_profile_mode_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    row = categorical_profile(df).first()
    assert row["unique_count"] == 2 and row["most_common"] == "a"
    assert row["most_common_count"] == 2 and row["null_percentage"] == pytest.approx(20.0)


def test_categorical_profile_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    row = categorical_profile(df).first()
    assert row["most_common"] is None and row["most_common_count"] == 0
    assert row["unique_count"] == 0


def test_numeric_profile_matches_pandas(spark):
    values = [1.5, 2.0, None, 7.25, float("nan"), 2.0, -3.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = numeric_profile(df).first()
    import pandas as pd
    s = pd.Series([v for v in values if v is not None and v == v])
    assert row["median"] == pytest.approx(s.median())
    assert row["std"] == pytest.approx(s.std())
    assert row["mean"] == pytest.approx(s.mean())
    assert row["null_count"] == 2


def test_exact_median_and_percentiles_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 50)) for g in "abc" for _ in range(rng.randint(1, 60))]
    rows += [("hot", 5)] * 200 + [("hot", v) for v in range(40)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    med = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    p = {r["g"]: r["p95"] for r in percentile_disc(df, "v", {"p95": 0.95}, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert med[g] == (vals[(n - 1) // 2] + vals[n // 2]) / 2
        k = next(i for i in range(1, n + 1) if i * 100 >= 95 * n)
        assert p[g] == vals[k - 1]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_number_rows_equals_global_window(spark, parts):
    import random
    rng = random.Random(parts)
    rows = [(rng.choice(["x", "y", None, "hot"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, id long").repartition(parts)
    ours = number_rows(df, [F.col("name").asc_nulls_first(), "id"], out="n")
    window = Window.orderBy(F.col("name").asc_nulls_first(), "id")
    expected = df.withColumn("n", F.row_number().over(window))
    assert ours.exceptAll(expected).count() == 0
    assert ours.count() == 3000


def test_number_rows_restarts_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(50)], "g string, i long")
    out = number_rows(df, ["i"], out="n", group_by=["g"])
    got = {(r["g"], r["i"]): r["n"] for r in out.collect()}
    assert all(got[(g, i)] == i + 1 for g in ("a", "b") for i in range(50))


def raw_rows(spark, rows):
    base = ("1", "Ana Ruiz", "ana@example.org", "2125550187", "1 Main Street", "2024-01-05",
            "10.00", "Books", dt.datetime(2024, 1, 6), dt.date(2024, 1, 6))
    full = [tuple(r.get(i, base[i]) for i in range(10)) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_rules_kept_plus_quarantined_equals_input(spark):
    df = raw_rows(spark, [
        {}, {6: "1000000.01"}, {6: None}, {6: "-1"}, {5: "2024-02-30"}, {1: None},
        {1: " x "}, {2: "bad mail"}, {3: None}, {6: "0.004"}])
    kept, bad = filter_rules(df), quarantine(df)
    assert kept.count() + bad.count() == df.count()
    assert kept.where(F.col("order_amount") == "1000000.01").count() == 1
    reasons = {str(r["order_amount"]) + "|" + str(r["customer_name"]): r["failed_rules"]
               for r in bad.collect()}
    assert reasons["-1|Ana Ruiz"] == ["amount_positive"]
    assert reasons["10.00|None"] == ["name_present", "name_length"]
    assert reasons["10.00| x "] == ["name_length"]


def curated_like(spark, rows):
    schema = ("id string, customer_id string, customer_name string, email_hash string, "
              "phone_masked string, address_normalized string, order_date date, "
              "order_amount_usd decimal(10,2), product_category_standardized string, "
              "processing_timestamp timestamp, data_quality_score double, pii_masked boolean")
    base = ["1", "CUST_000001", "ANA", "user_8aab84db@masked.com", "212***0187", "1 MAIN ST",
            dt.date(2024, 1, 1), Decimal("10.00"), "BOOKS", dt.datetime(2024, 1, 2), 90.0, True]
    return spark.createDataFrame([tuple(r.get(i, base[i]) for i in range(12)) for r in rows], schema)


def test_suite_passes_clean_rows(spark):
    df = curated_like(spark, [{0: "1", 1: "CUST_000001"}, {0: "2", 1: "CUST_000002"}])
    results = ex.run_suite(df).collect()
    assert len(results) == 16 and all(r["success"] for r in results)


def test_each_check_kind_can_fail(spark):
    df = curated_like(spark, [
        {0: "1", 1: "CUST_1"}, {0: "1", 1: "CUST_000002", 7: Decimal("1000000.01")},
        {0: None, 1: None, 3: "user_XYZ@masked.com", 4: "(21***0187", 11: False},
        {0: None, 1: "CUST_000003", 10: 100.5}])
    by_no = {r["check_no"]: r for r in ex.run_suite(df).collect()}
    assert not by_no[2]["success"] and by_no[2]["unexpected_count"] == 2
    assert not by_no[9]["success"] and not by_no[10]["success"]
    assert not by_no[11]["success"] and not by_no[12]["success"] and not by_no[13]["success"]
    assert not by_no[14]["success"] and by_no[14]["unexpected_count"] == 2
    assert not by_no[16]["success"]
    assert by_no[1]["success"] and by_no[7]["success"]


def test_unique_check_example(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), (None,), (None,)], "id string")
    row = ex.run_suite(df, [ex.expect_unique("id")]).first()
    assert row["unexpected_count"] == 2 and not row["success"]


def test_missing_column_fails_only_its_check(spark):
    df = curated_like(spark, [{}]).drop("phone_masked")
    rows = {r["check_no"]: r for r in ex.run_suite(df).collect()}
    assert not rows[13]["success"] and rows[13]["error"]
    assert not rows[1]["success"]
    assert rows[2]["success"]


def test_gate_blocks_at_15_of_16(spark):
    df = curated_like(spark, [{0: "1", 1: "CUST_000001", 4: "bad"}, {0: "2", 1: "CUST_000002"}])
    summary = ex.suite_summary(ex.run_suite(df)).first()
    assert summary["success_rate"] == pytest.approx(93.75)
    gate = ex.suite_gate(ex.suite_summary(ex.run_suite(df)), F.lit(2)).first()
    assert gate["passed"] is False


def test_grouped_suite_matches_per_group(spark):
    a = curated_like(spark, [{0: "1", 1: "CUST_000001"}, {0: "1", 1: "CUST_000002"}])
    b = curated_like(spark, [{0: "7", 1: "CUST_000001"}])
    both = a.withColumn("d", F.lit("a")).unionByName(b.withColumn("d", F.lit("b")))
    grouped = ex.run_suite(both, group_by=["d"])
    for key, part in (("a", a), ("b", b)):
        one = ex.run_suite(part).drop("observed_value")
        assert grouped.where(F.col("d") == key).drop("d", "observed_value").exceptAll(one).count() == 0


def test_number_rows_numbers_a_null_group(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 1)], "g string, i long")
    got = {(r["g"], r["i"]): r["n"] for r in number_rows(df, ["i"], "n", ["g"]).collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 1): 1}


def test_grouped_profiles_and_suite_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, "a"), (None, 3.0, "a"), ("g", 2.0, None)],
                               "grp string, x double, c string")
    num = {r["grp"]: r["median"] for r in numeric_profile(df, ["x"], group_by=["grp"]).collect()}
    assert num == {None: 2.0, "g": 2.0}
    cat = {r["grp"]: (r["most_common"], r["null_count"])
           for r in categorical_profile(df, ["c"], group_by=["grp"]).collect()}
    assert cat == {None: ("a", 0), "g": (None, 1)}
    suite = ex.run_suite(df, [ex.expect_unique("c")], group_by=["grp"]).collect()
    got = {r["grp"]: r["unexpected_count"] for r in suite}
    assert got == {None: 2, "g": 0}
