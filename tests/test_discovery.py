"""Order history, drift, column dependencies and period profiles against plain computations."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakerefine.operators import periods
from lakerefine.operators.dependencies import _sharing, column_dependencies
from lakerefine.operators.drift import distribution_drift
from lakerefine.operators.history import known_on, order_history
from lakerefine.operators.repair import repair_formats
from lakerefine.operators.rules import quarantine
from lakerefine.plans import quality, tracking
from lakerefine.sources.orders import read_raw


def test_orders_known_on_a_day_equal_a_replay(spark, small_dir):
    raw = read_raw(spark, small_dir + "/raw_orders.parquet").cache()
    history = order_history(raw).cache()
    columns = ["id", "valid_from", "order_date", "order_amount_usd", "product_category_standardized"]
    for day in ("2023-12-31", "2024-01-20", "2024-02-29", "2024-03-31"):
        replay = order_history(raw.where(F.col("landing_date") <= day)).where("valid_to is null")
        then = known_on(history, day)
        assert sorted(map(tuple, then.select(columns).collect()), key=str) == sorted(
            map(tuple, replay.select(columns).collect()), key=str)
    written = tracking.orders_as_of(spark, small_dir, day="2024-02-29")
    assert written.count() == known_on(history, "2024-02-29").count() > 0


def test_only_a_planted_shift_is_drift(spark):
    """Orders are made up: three weeks alike, but for the phone's length in the last."""
    rng = random.Random(3)
    monday = dt.date(2024, 1, 1)
    rows = [(str(i), "n" * rng.randint(3, 9), "a@b.cc", "1" * (7 if week == 2 and rng.random() < 0.3 else 10), None,
             "2024-01-01", f"{rng.randint(1, 50)}.5", rng.choice("xyz"), None, monday + dt.timedelta(7 * week + i % 7))
            for i in range(6000) for week in [i % 3]]
    rows += [rows[0][:-1] + (monday + dt.timedelta(70),)]  # a week without one before it
    feed = spark.createDataFrame(rows, "id string, customer_name string, email string, phone string, address string, order_date string,"
                                       "order_amount string, product_category string, processing_timestamp timestamp, landing_date date")
    once = {(str(r[0]), r[1]): (r[2], r[3]) for r in distribution_drift(feed.withColumn("order_date", F.col("landing_date").cast("string"))).collect()}
    assert len(once) == 14
    assert {key for key, (_, drifted) in once.items() if drifted} == {("2024-01-15", "phone")}
    assert once["2024-01-15", "phone"][0] == pytest.approx(0.3, abs=0.05)


def dependencies_by_hand(rows, names, most=3):
    found = []
    for size in range(most + 1):
        for part in combinations(range(len(names)), size):
            for column in set(range(len(names))) - set(part):
                if any(set(smaller) <= set(part) and column == known for smaller, known in found):
                    continue
                groups = {}
                for row in rows:
                    groups.setdefault(tuple(row[i] for i in part), set()).add(row[column])
                if all(len(values) == 1 for values in groups.values()):
                    found.append((part, column))
    return sorted(([names[i] for i in part], names[column]) for part, column in found)


@pytest.mark.parametrize("some_rows", [1, 40, 10_000])
def test_column_dependencies(spark, some_rows):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        a, b, c = rng.randrange(6), rng.choice("xyz"), rng.choice([None, 1, 2])
        rows.append((a, b, c, a % 2, None if (a, b) == (1, "x") else f"{a}{b}", f"{a}{b}{c}", "same", rng.randrange(40), i // 2))
    names = [*"abcdef", "a fixed.one", "h", "i"]
    table = spark.createDataFrame(rows, "a int, b string, c int, d int, e string, f string, `a fixed.one` string, h int, i int")
    found = sorted((r[0], r[1]) for r in column_dependencies(table, some_rows=some_rows).collect())
    assert found == dependencies_by_hand(rows, names) and len(found) > 8
    assert column_dependencies(table.limit(0)).count() == len(names)  # nothing speaks against any column


def test_only_rows_that_share_a_rare_value_are_compared(spark):
    rows = spark.range(1000).selectExpr("id % 990 as c0", "id % 5 as c1", "if(id = 995, 7, id % 990) as c2")
    shared = _sharing(rows.union(rows), "c0")  # copies of a row disprove nothing
    assert sorted(map(tuple, shared.distinct().collect())) == [(5, 0, 5), (5, 0, 7)]
    found = {(*r[0], r[1]) for r in column_dependencies(rows, some_rows=50).collect()}
    assert ("c0", "c2") not in found and ("c0", "c1") in found


def exact_profile(rows, name):
    values = sorted(v for v in (r[name] for r in rows) if v is not None and v == v)
    return len(rows), len(rows) - len(values), len(set(values)), values


def test_period_profiles_stay_within_their_error(spark, data_dir, workdir):
    folder = data_dir + "/sf0.01"
    wanted = [("2023-11-01", "2024-03-31"), ("2024-02-10", "2024-02-10"), ("1999-01-01", "1999-01-02")]
    rows = spark.read.parquet(folder + "/serving_orders.parquet").collect()
    got = quality.period_profiles(spark, folder, wanted, workdir + "/store").collect()
    months = periods.profile_periods(spark.read.parquet(workdir + "/store")).collect()
    assert {str(r["period_start"])[8:] for r in months} == {"01"} and len(months) % 12 == 0
    assert len({r["period_start"] for r in got}) == 2
    for r in got + months:
        inside = [row for row in rows if r["period_start"] <= row["processing_date"] <= r["period_end"]]
        count, nulls, distinct, values = exact_profile(inside, r["column_name"])
        assert (r["row_count"], r["null_count"]) == (count, nulls)
        assert abs(r["distinct_count"] - distinct) <= 0.05 * distinct
        for share, found in ((0.5, r["median"]), (0.95, r["p95"])):
            if r["column_name"] not in periods.MEASURES:
                assert found is None
                continue
            below, upto = sum(float(v) < found for v in values), sum(float(v) <= found for v in values)
            slack = max(0.01 * len(values), 1)
            assert upto > below and below - slack <= share * len(values) <= upto + slack


def test_a_date_loaded_again_replaces_its_summary(spark, workdir):
    """Orders are made up: one day with nothing but missing values, one day that is loaded twice."""
    def day(date, amounts):
        rows = spark.createDataFrame([(dt.date(2024, 1, date), a, float("nan")) for a in amounts],
                                     "processing_date date, order_amount_usd double, data_quality_score double")
        return periods.daily_summaries(rows, periods.MEASURES)

    for date, amounts in ((1, [None]), (2, [5.0] * 10), (2, [1.0, 1.0, 2.0])):
        periods.store_summaries(day(date, amounts), workdir)
    amount, score = periods.profile_periods(spark.read.parquet(workdir)).orderBy(F.desc("column_name")).collect()
    assert tuple(amount)[3:] == (4, 1, 2, 1.0, 2.0) and tuple(score)[3:] == (4, 4, 0, None, None)


def test_known_formats_are_repaired(spark):
    """Dates and amounts are made up: what each becomes, or None where it stays."""
    dates = {"01/15/2024": "2024-01-15", "13/01/2024": None, "02/30/2024": None, "2024-01-15T23:59:59": "2024-01-15",
             "2024-01-15T24:00:00": None, "2024-02-30T10:00:00": None, "1/15/2024": None, "2024-01-15": None,
             "01/15/2024\n": None, None: None}
    amounts = {"1,200.00": "1200.00", "12,00": None, "1,200,300": "1200300", "1200,300": None, "-1,200": None, "1,200.": None, None: None}
    rows = [("a", "Ann", d, a) for d in dates for a in amounts]
    fixed = repair_formats(spark.createDataFrame(rows, "id string, customer_name string, order_date string, order_amount string"))
    got = fixed.collect()
    for (_, _, date, amount), r in zip(rows, got):
        assert (r["order_date"], r["order_amount"]) == (dates[date] or date, amounts[amount] or amount)
        assert r["repaired_columns"] == ["order_date"] * bool(dates[date]) + ["order_amount"] * bool(amounts[amount])
    assert sum(r["accepted"] for r in got) == 3 * 2


def test_rejected_orders_are_redelivered_or_left_for_review(spark, small_dir, workdir):
    repaired = tracking.retry_rejected_orders(spark, small_dir, workdir + "/delivery", workdir + "/review")
    delivered, review = (read_raw(spark, workdir + name) for name in ("/delivery", "/review"))
    assert repaired.count() == delivered.count() > 0 and quarantine(delivered).count() == 0
    queue = tracking.rejected_orders(read_raw(spark, small_dir + "/raw_orders.parquet")).where("status = 'open'")
    assert quarantine(review).count() == review.count()
    assert delivered.select("id").union(review.select("id")).distinct().count() == queue.count()
