"""End-to-end jobs on the small tables: curation, publish, backfill, linking, sampling."""

import datetime as dt
import hashlib
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakerefine.operators.linking import resolve_entities
from lakerefine.operators.sample import bounded_sample
from lakerefine.plans import curation, linking, publish
from lakerefine.plans.quality import curated_view
from lakerefine.operators import expect as ex
from lakerefine.schemas import RAW_SCHEMA
from lakerefine.session import scratch_path, table_path
from lakerefine.sources.orders import read_landing_day, read_landing_days
from lakerefine.sources.serving import read_serving
from lakerefine.sources.staging import copy_days_to_staging, read_staged_days


def test_curated_rows_pass_the_checks_the_rules_guarantee(spark, small_dir):
    # The rules keep amounts above 1,000,000 (check 9), other-script digits in
    # phones (check 13) and resent orders under one id (check 14); every other
    # check holds by construction.
    curated = curation.curate_orders(spark, small_dir)
    rows = {r["check_no"]: r for r in ex.run_suite(curated).collect()}
    assert all(rows[n]["success"] for n in rows if n not in (9, 13, 14))
    ids = [r["customer_id"] for r in curated.orderBy("customer_id").collect()]
    assert ids == [f"CUST_{i:06d}" for i in range(1, len(ids) + 1)]


def test_raw_rows_split_into_duplicates_quarantine_and_curated(spark, small_dir):
    from lakerefine.operators.rules import quarantine
    raw = curation.raw_orders(spark, small_dir)
    deduped = raw.dropDuplicates()
    curated = curation.curate_orders(spark, small_dir)
    assert raw.count() == (raw.count() - deduped.count()) + quarantine(deduped).count() + curated.count()


def test_customer_id_width_is_never_cut(spark):
    row = spark.range(1).select(curation.customer_id(F.lit(1000000)).alias("c")).first()
    assert row["c"] == "CUST_1000000"


def test_publish_is_idempotent(spark, small_dir):
    layout = publish._fresh_layout(spark, small_dir, "publish-test")
    raw = table_path(small_dir, "raw_orders")
    first = publish.publish_days(spark, raw, layout, ["2024-03-30", "2024-03-31"])
    before = read_serving(spark, layout.serving).cache()
    before.count()
    publish.publish_days(spark, raw, layout, ["2024-03-31", "2024-03-30"])
    after = read_serving(spark, layout.serving)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    serving = spark.read.parquet(table_path(small_dir, "serving_orders"))
    for o in first:
        day_rows = after.where(F.col("processing_date") == F.lit(o.day).cast("date")).count()
        if o.loaded:
            assert day_rows >= o.records
    assert after.count() >= serving.count()


def test_publish_takes_the_scores_from_the_written_rows(spark, small_dir, monkeypatch):
    """The curation is not run a second time for the scores."""
    def curate_once(raw, as_of=None):
        curated, scores = curation.curate_by_day(raw, as_of)
        return curated, scores.withColumn("score", F.raise_error(F.lit("curated again")).cast("double"))

    monkeypatch.setattr(publish, "curate_by_day", curate_once)
    layout = publish.Layout(scratch_path(spark, "once"))
    raw = table_path(small_dir, "raw_orders")
    outcome = publish.publish_day(spark, raw, layout, "2024-03-31")
    day = curation.curate(read_landing_day(spark, raw, "2024-03-31"))
    assert (outcome.records, outcome.score) == (day.records, pytest.approx(day.score)) and outcome.counts_match


def test_failed_score_gate_blocks_the_load(spark, small_dir):
    layout = publish._fresh_layout(spark, small_dir, "publish-gate")
    raw = table_path(small_dir, "raw_orders")
    outcome = publish.publish_day(spark, raw, layout, "2024-03-31", score_threshold=1.01)
    assert not outcome.score_passed and not outcome.written and not outcome.loaded
    assert not os.path.exists(os.path.join(layout.curated, "processing_date=2024-03-31"))
    serving = spark.read.parquet(table_path(small_dir, "serving_orders"))
    assert read_serving(spark, layout.serving).count() == serving.count()


def test_backfill_restart_equals_uninterrupted(spark, small_dir):
    raw = table_path(small_dir, "raw_orders")
    full = publish._fresh_layout(spark, small_dir, "bf-full")
    publish.backfill(spark, raw, full)
    cut = publish._fresh_layout(spark, small_dir, "bf-cut")
    done = publish.backfill(spark, raw, cut, stop_after=7)
    assert len(done) == 7
    publish.backfill(spark, raw, cut, days_per_pass=20, stop_after=30)
    rest = publish.backfill(spark, raw, cut)
    assert len(rest) == 91 - 37
    a, b = read_serving(spark, full.serving), read_serving(spark, cut.serving)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_stopped_in_mid_pass_redoes_unfinished_days_only(spark, small_dir, monkeypatch):
    raw = table_path(small_dir, "raw_orders")
    whole, cut = (publish._fresh_layout(spark, small_dir, name) for name in ("bf-whole", "bf-stopped"))
    outcomes = publish.backfill(spark, raw, whole, stop_after=12, score_threshold=0.93)
    blocked = {o.day for o in outcomes if not o.loaded}
    assert 0 < len(blocked) < 12

    def stop(*args):
        raise InterruptedError("stopped before the load")

    with monkeypatch.context() as patched:
        patched.setattr(publish, "upsert_partitions", stop)
        with pytest.raises(InterruptedError):
            publish.backfill(spark, raw, cut, stop_after=12, score_threshold=0.93)
    assert publish._finished_days(spark, cut) == blocked
    redone = publish.backfill(spark, raw, cut, stop_after=12 - len(blocked), score_threshold=0.93)
    assert [o for o in outcomes if o.loaded] == redone
    a, b = read_serving(spark, whole.serving), read_serving(spark, cut.serving)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_copies_the_feed_once_for_all_passes(spark, small_dir, monkeypatch):
    raw, layout = table_path(small_dir, "raw_orders"), publish.Layout(scratch_path(spark, "bf-copied"))
    copied = []
    monkeypatch.setattr(publish, "copy_days_to_staging", lambda rows, to: (copied.append(to), copy_days_to_staging(rows, to)))
    days = [o.day for o in publish.backfill(spark, raw, layout, days_per_pass=2, stop_after=4)]
    assert len(days) == 4 and copied == [layout.staging]
    staged, landed = read_staged_days(spark, layout.staging, days), read_landing_days(spark, raw, days)
    assert staged.exceptAll(landed).count() == 0 and landed.exceptAll(staged).count() == 0
    publish.backfill(spark, raw, layout, stop_after=0)
    assert len(copied) == 1


def test_run_summaries_compare_the_rows_of_a_day_once(spark):
    """Copies count within their day only, null cells are equal, and rows are not multiplied to count them."""
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    row = ("1", None, "a@x.com", None, "1 Elm Road", "2024-01-01", "5", "toys", dt.datetime(2024, 1, 1))
    staged = spark.createDataFrame([(*row, day), (*row, day), ("2", *row[1:], day), (*row, other)], RAW_SCHEMA)
    scores = spark.createDataFrame([(day, 2, 90.0)], "processing_date date, records long, score double")
    found = publish._summaries(staged, scores)
    got = {r["processing_date"]: r for r in found.collect()}
    assert [(got[d]["initial_records"], got[d]["final_records"], got[d]["duplicates_removed"]) for d in (day, other)] == [
        (3, 2, 1), (1, 0, 0)]
    assert got[day]["initial_quality_score"] == pytest.approx(100 - 200 / 9 - 100 / 3)
    assert got[other]["initial_quality_score"] == pytest.approx(100 - 200 / 9)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_cluster_sizes_are_counted_only_if_asked_for(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", None)], "id string, email string")
    linked = resolve_entities(rows, "id", ["email"])
    assert {tuple(r) for r in linked.collect()} == {("1", "1", 2), ("2", "1", 2), ("3", "3", 1)}
    plan = linked.select("id", "cluster_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "cluster_size" not in plan and "count(" not in plan


def brute_force_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owner = {}
    for rid, *keys in rows:
        find(rid)
        for i, k in enumerate(keys):
            if k is None:
                continue
            if (i, k) in owner:
                a, b = find(owner[(i, k)]), find(rid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[(i, k)] = rid
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), set()).add(rid)
    return {rid: (min(g), len(g)) for g in groups.values() for rid in g}


def test_linking_matches_union_find(spark):
    rows = [("1", "a", None), ("2", "a", "p"), ("3", None, "p"), ("4", None, None), ("10", "b", None),
            ("5", "b", "q"), ("6", "c", "q"), ("4", "z", None), ("7", "z", None), ("7", None, None)]
    rows += [(str(100 + i), "hot", None) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, e string, p string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in
           resolve_entities(df, "id", ["e", "p"]).collect()}
    assert got == brute_force_components(rows)


def test_resolve_customers_on_small_tables(spark, small_dir):
    from lakerefine.functions import cleanse as fx
    out = linking.resolve_customers(spark, small_dir)
    raw = curation.raw_orders(spark, small_dir).select(
        "id", fx.clean_email("email").alias("e"), fx.clean_phone("phone").alias("p")).collect()
    expected = brute_force_components([tuple(r) for r in raw])
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in out.collect()}
    assert got == expected


def test_customer_master_takes_the_newest_contacts_of_all_orders(spark):
    # Names, addresses and phones are made up for this test.
    def row(id_, name, email, phone, address, date, amount, day):
        return (id_, name, email, phone, address, date, amount, "Toys", dt.datetime(2024, 1, day, 9), dt.date(2024, 1, day))

    rows = [row("a", "ann lee", "Ann@x.com", "5551234567", "1 Main Street", "2024-01-01", "10.00", 2),
            row("a", "ann lee", "Ann@x.com", "5551234567", "1 Main Street", "2024-01-01", "12.50", 3),
            row("b", "A", " ann@X.com", None, "", "bad", "7", 5),
            row("c", "Bo Kim", None, None, None, "2024-01-04", "-1", 4),
            row("d", "Cy Orr", None, "+1 (648) 555-0138", None, "2024-01-04", "1", 4),
            row("d2", "Cy Orr", None, "555-0138", None, "2024-01-04", "1", 6)]  # newer, but no valid number
    raw = spark.createDataFrame(rows + rows[:1], RAW_SCHEMA)
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), ("d2", "d")],
                                     "id string, cluster_id string")
    got = {r["cluster_id"]: tuple(r)[1:] for r in linking.customer_master(raw, clusters).collect()}
    pseudonym = f"user_{hashlib.sha256(b'ann@x.com').hexdigest()[:8]}@masked.com"
    first, fourth = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
    assert got == {
        "a": ("ANN LEE", pseudonym, "555***4567", "1 MAIN ST", 2, first, first, Decimal("12.50")),
        "c": ("BO KIM", None, None, None, 1, fourth, fourth, Decimal("0.00")),
        "d": ("CY ORR", None, "648***0138", None, 2, fourth, fourth, Decimal("2.00"))}


def test_customer_master_counts_every_order_once(spark, small_dir):
    out = linking.build_customer_master(spark, small_dir).agg(F.sum("order_count"), F.count("*")).first()
    raw = curation.raw_orders(spark, small_dir)
    clusters = linking.resolve_customers(spark, small_dir).select("cluster_id").distinct().count()
    assert tuple(out) == (raw.select("id").distinct().count(), clusters)


def test_bounded_sample(spark, small_dir):
    raw = curation.raw_orders(spark, small_dir)
    n = raw.count()
    assert bounded_sample(raw, cap=n).count() == n
    small = bounded_sample(raw, cap=50, fraction=0.1, seed=3)
    assert small.count() <= 50
    assert small.exceptAll(raw).count() == 0
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, bounded_sample(raw, 50, 0.1, 3).collect()))
    mid = bounded_sample(raw, cap=n - 1, fraction=0.1, seed=3).count()
    expected, sd = 0.1 * n, (n * 0.1 * 0.9) ** 0.5
    assert abs(mid - expected) <= 5 * sd


def test_validate_saves_report_before_gate(spark, small_dir, workdir):
    from lakerefine.plans.intake import validate_orders
    from lakerefine.plans.quality import GateFailed
    with pytest.raises(GateFailed):
        validate_orders(spark, small_dir, reports_root=workdir)
    assert os.path.isdir(os.path.join(workdir, "quality_report"))
    assert os.path.isdir(os.path.join(workdir, "numeric_profile"))
    assert os.path.isdir(os.path.join(workdir, "categorical_profile"))
    curated_view(spark.read.parquet(table_path(small_dir, "serving_orders")))


def test_days_in_one_pass_equal_days_one_by_one(spark, small_dir):
    raw = table_path(small_dir, "raw_orders")
    days = ["2024-01-05", "2024-02-10", "2024-03-30"]
    together = publish._fresh_layout(spark, small_dir, "pass-together")
    publish.publish_days(spark, raw, together, days)
    apart = publish._fresh_layout(spark, small_dir, "pass-apart")
    for d in days:
        publish.publish_day(spark, raw, apart, d)
    a, b = read_serving(spark, together.serving), read_serving(spark, apart.serving)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    from lakerefine.sources.curated import scan_curated
    ca, cb = scan_curated(spark, together.curated), scan_curated(spark, apart.curated)
    assert ca.exceptAll(cb).count() == 0 and cb.exceptAll(ca).count() == 0


def test_approx_unique_within_five_percent(spark, small_dir):
    raw = curation.raw_orders(spark, small_dir)
    got = {r["column_name"]: r for r in curation.raw_approx_unique_profile(spark, small_dir).collect()}
    for c in raw.columns:
        exact = raw.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(got[c]["approx_unique"] - exact) <= 0.05 * exact
        assert got[c]["null_count"] == raw.where(F.col(c).isNull()).count()


def test_day_load_enforces_declared_columns(spark, workdir):
    from lakerefine.sources.orders import MissingColumnError, read_landing_day
    df = spark.createDataFrame([("1", "2024-01-01")], "id string, order_date string").withColumn(
        "landing_date", F.to_date(F.lit("2024-01-01")))
    df.write.parquet(os.path.join(workdir, "partial"))
    with pytest.raises(MissingColumnError):
        read_landing_day(spark, os.path.join(workdir, "partial"), "2024-01-01")
