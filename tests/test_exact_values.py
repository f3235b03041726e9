"""Values on the edge of what the parsers and aggregates accept. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakerefine.functions.jsontext import error_message
from lakerefine.functions.parse import cast_amount
from lakerefine.operators.linking import resolve_entities, splittable
from lakerefine.operators.sample import bounded_sample
from lakerefine.operators.telemetry import quality_history, rate_2dp
from lakerefine.plans.forecasting import forecast_next_month
from lakerefine.schemas import RAW_COLUMNS
from lakerefine.sources.orders import MissingColumnError, day_folder, read_csv, read_day_folder
from lakerefine.sources.serving import InvalidSourceKeys, load_jdbc


@pytest.mark.parametrize("text, message", [
    ('{"message":"x"}', "x"), ("{'message':'single'}", ""), ('{"message":"x"} trailing', ""),
    ('{"message":"x"} {"a":1}', ""), ('{"code":1}', ""), ('{"message":null}', ""), ("", ""), (None, "")])
def test_error_message_needs_a_valid_document(spark, text, message):
    row = spark.createDataFrame([(text,)], "e string").select(error_message("e")).first()
    assert row[0] == message


def test_reported_scores_must_be_numbers(spark):
    now = dt.datetime(2024, 3, 31, 12)
    rows = [(now, "data-quality", "Succeeded", f'{{"quality_score":"{v}"}}') for v in ("95.5", "95.5d", "NaN", "9e1")]
    got = quality_history(spark.createDataFrame(
        rows, "ts timestamp, notebook_name string, status string, output string"), dt.datetime(2024, 4, 1))
    assert sorted((r["quality_score"] for r in got.collect()), key=str) == [90.0, 95.5, None, None]


def test_rates_round_exactly(spark):
    rows = spark.createDataFrame([(150, 3_000_001), (1, 8), (0, 0), (3, 3)], "p long, t long")
    assert [r[0] for r in rows.select(rate_2dp(F.col("p"), F.col("t"))).collect()] == [0.0, 12.5, None, 100.0]


def test_amount_with_a_final_newline_is_not_a_number(spark):
    rows = spark.createDataFrame([("10.00\n",), ("10.00",)], "a string").select(cast_amount("a")).collect()
    assert rows[0][0] is None and str(rows[1][0]) == "10.00"


def test_short_csv_line_gives_nulls_only(spark, workdir):
    path = os.path.join(workdir, "orders.csv")
    with open(path, "w") as f:
        f.write(",".join([*RAW_COLUMNS, "landing_date"]) + "\n2,short\n")
    rows = read_csv(spark, path).collect()
    assert len(rows) == 1 and not any(rows[0])


def test_sample_does_not_depend_on_the_split(spark):
    rows = spark.range(3000).select((F.col("id") % 1500).alias("v"))
    samples = [sorted(r[0] for r in bounded_sample(rows.repartition(n), cap=1000, fraction=0.2).collect())
               for n in (2, 7)]
    assert samples[0] == samples[1] and 450 < len(samples[0]) < 750
    assert len(set(samples[0])) > 1.5 * (len(samples[0]) - len(set(samples[0])))  # copies are drawn one by one


def test_day_without_a_declared_column_is_an_error(spark, workdir, small_dir):
    good = spark.read.parquet(os.path.join(small_dir, "raw_orders.parquet")).limit(3)
    for first, second in (("a", "b"), ("b", "a")):
        base = os.path.join(workdir, first)
        good.write.parquet(f"{day_folder(base, '2024-03-31')}/{first}")
        assert read_day_folder(spark, base, "2024-03-31").count() == 3
        good.drop("phone").write.parquet(f"{day_folder(base, '2024-03-31')}/{second}")
        with pytest.raises(MissingColumnError):
            read_day_folder(spark, base, "2024-03-31")


def test_bulk_load_rejects_repeated_keys_before_connecting(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "serving_orders.parquet")).limit(1)
    with pytest.raises(InvalidSourceKeys):
        load_jdbc(rows.union(rows), "jdbc:none:", "t")


def test_forecast_counts_days_without_cost(spark):
    lines = [(dt.datetime(2024, 3, 1), "A", 10.0), (dt.datetime(2024, 3, 1), "a", 10.0),
             (dt.datetime(2024, 3, 10), "a", 10.0), (dt.datetime(2024, 3, 5), "b", 20.0)]
    rows = {r["resource_group"]: r for r in forecast_next_month(
        spark.createDataFrame(lines, "ts timestamp, resource_group string, cost double")).collect()}
    assert rows["a"]["run_rate_forecast"] == 90.0 and rows["b"]["run_rate_forecast"] == 60.0
    assert {r["forecast_month"] for r in rows.values()} == {dt.date(2024, 4, 1)}


def test_hot_key_is_split_and_links_hold(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(200_000, numPartitions=8).select(
            F.xxhash64("id").alias("node"), F.when(F.col("id") % 10 < 8, -1).otherwise(F.col("id")).alias("key")
        ).checkpoint()
        joined = rows.join(splittable(rows.groupBy("key").agg(F.min("node").alias("low"))), "key")
        per_node = joined.groupBy("node").agg(F.max("low"))
        assert per_node.count() == 200_000
        per_node.collect()
        assert "skew=true" in per_node._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    linked = resolve_entities(spark.createDataFrame(
        [("1", "a", None), ("2", "a", "p"), ("3", "b", "p"), ("4", "c", None), ("5", None, None)],
        "id string, mail string, phone string"), "id", ["mail", "phone"])
    assert {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in linked.collect()} == {
        "1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1)}
