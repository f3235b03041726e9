"""Run logs read as streams: stalled runs and failure incidents. All log rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakerefine.operators.incidents import failure_incidents, incident_stream
from lakerefine.operators.usage import FINAL, _load_in_slice, run_resource_use
from lakerefine.streaming.jobs import read_stream
from lakerefine.streaming.runs import start_stalled_runs

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RUNS = "run_id string, ts timestamp, pipeline_name string, status string, error string, duration_ms long"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def land(spark, rows, schema, folder, slices):
    """Write the rows in order, in slices, as a log arrives."""
    size = -(-len(rows) // slices)
    for i in range(slices):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.parquet(f"{folder}/slice={i:03d}")
    return read_stream(spark, folder + "/*", spark.createDataFrame([], schema).schema, files_per_trigger=1)


def made_runs():
    """Runs that end in time, late, or never, with rows up to nine minutes out of order."""
    rng = random.Random(5)
    rows = []
    for i in range(150):
        start = rng.uniform(0, 3000)
        rows += [(f"r{i}", start + rng.uniform(0, 5), "b", "Queued"), (f"r{i}", start, rng.choice("ab"), "InProgress")]
        if i % 5:
            rows.append((f"r{i}", start + rng.choice([1, 59.99, 60, 60.01, 300]), "a", rng.choice(FINAL)))
        if i % 7 == 0:
            rows.append((f"r{i}", start + rng.uniform(60, 600), "a", "InProgress"))
    rows += rows[::9]
    rows.sort(key=lambda r: r[1] + rng.uniform(0, 9))
    return [(run, at(m), name, status, None, None) for run, m, name, status in rows]


def stalled_by_hand(rows):
    end, found = max(r[1] for r in rows), set()
    for run in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == run]
        started, name = min((r[1], r[2]) for r in mine)
        due = started + dt.timedelta(hours=1)
        if end > due + dt.timedelta(minutes=10) and not any(r[3] in FINAL and r[1] <= due for r in mine):
            found.add((run, name, started, due))
    return found


def alerts(spark, sink):
    micros = [F.unix_micros(c).alias(c) for c in ("started_at", "due_at")]
    return [(r[0], r[1], *(START + dt.timedelta(microseconds=t - int(START.timestamp()) * 10**6) for t in r[2:]))
            for r in spark.read.parquet(sink).select("run_id", "pipeline_name", *micros).collect()]


def test_stalled_runs_are_reported_once_also_after_a_restart(spark, workdir):
    rows = made_runs()
    stream = land(spark, rows, RUNS, workdir + "/log", 6)
    # The first half of the log is read, the stream is stopped, and the rest arrives.
    half = land(spark, rows[:len(rows) // 2], RUNS, workdir + "/parts", 3)
    rest = rows[len(rows) // 2:]
    for name, source in (("whole", stream), ("parts", half)):
        start_stalled_runs(source, f"{workdir}/{name}-out", f"{workdir}/{name}-state").awaitTermination()
    first = alerts(spark, workdir + "/parts-out")
    spark.createDataFrame(rest, RUNS).coalesce(1).write.parquet(workdir + "/parts/slice=900")
    start_stalled_runs(half, workdir + "/parts-out", workdir + "/parts-state").awaitTermination()
    expected = stalled_by_hand(rows)
    assert len(expected) > 30
    for name in ("whole", "parts"):
        got = alerts(spark, f"{workdir}/{name}-out")
        assert len(got) == len(set(got)) and set(got) == expected
    assert 0 < len(first) < len(expected)


def test_state_of_ended_runs_is_dropped(spark, workdir):
    rows = [(f"r{i}", at(i), "a", status, None, None) for i in range(50) for status in ("Queued", "Succeeded")]
    stream = land(spark, rows + [("z", at(10_000), "a", "Queued", None, None)], RUNS, workdir + "/log", 3)
    query = start_stalled_runs(stream, workdir + "/out", workdir + "/state")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert alerts(spark, workdir + "/out") == []


STEPS = "activity_run_id string, " + RUNS


@pytest.fixture()
def failed():
    """Two pipelines; a late row closes the gap between two incidents, another follows by 30 minutes exactly."""
    error = '{"message": "%s"}'
    runs = [("1", at(0), "p", "Failed", error % "first", 1), ("2", at(30), "p", "Failed", "no json", 1),
            ("3", at(61), "p", "Failed", error % "alone", 1), ("4", at(90), "p", "Succeeded", error % "ok", 1),
            ("5", at(200), "p", "Failed", error % "later", 1), ("5", at(240), "p", "Failed", error % "later", 1),
            ("6", at(200), "q", "Failed", None, 1), ("5", at(220), "p", "Failed", error % "between", 1),
            ("6", at(9000), "q", "Succeeded", None, 1)]
    steps = [("a", "1", at(1), "p", "Failed", error % "step", 1), ("a", "1", at(1), "p", "Failed", error % "step", 1),
             ("b", "7", at(2), "p", "Failed", None, 1), ("c", "7", at(9000), "q", "Succeeded", None, 1)]
    return runs, steps


def test_incidents_of_tables_and_streams_agree(spark, workdir, failed):
    runs, steps = failed
    whole = failure_incidents(spark.createDataFrame(runs, RUNS), spark.createDataFrame(steps, STEPS))
    expected = [("p", at(0), at(30), 3, 2, "first"), ("p", at(61), at(61), 1, 0, "alone"),
                ("p", at(200), at(240), 1, 0, "later"), ("q", at(200), at(200), 1, 0, None)]
    times = [F.unix_seconds(c).alias(c) for c in ("started_at", "ended_at")]

    def listed(rows):
        return sorted(map(tuple, rows.select("pipeline_name", *times, "failed_runs", "failed_activities", "first_error").collect()))

    assert listed(whole) == [(p, int(a.timestamp()), int(b.timestamp()), *rest) for p, a, b, *rest in expected]
    stream = incident_stream(land(spark, runs, RUNS, workdir + "/runs", 3), land(spark, steps, STEPS, workdir + "/steps", 2))
    (stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", workdir + "/state")
     .option("path", workdir + "/out").trigger(availableNow=True).start().awaitTermination())
    assert listed(spark.read.parquet(workdir + "/out")) == listed(whole)


def test_stalled_runs_are_judged_many_at_once(spark, workdir):
    rows = made_runs()
    start_stalled_runs(land(spark, rows, RUNS, workdir + "/log", 4), workdir + "/out", workdir + "/state", groups=2).awaitTermination()
    got = alerts(spark, workdir + "/out")
    assert len(got) == len(set(got)) and set(got) == stalled_by_hand(rows)


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_samples_count_once_in_long_runs(spark, slice_seconds):
    rng = random.Random(1)
    runs = [("long", at(700), "a", "Succeeded", None, 690 * 60_000), ("long", at(12), "a", "Queued", None, None),
            ("short", at(60), "b", "Failed", None, 1000), ("open", at(5), "b", "Queued", None, None)]
    samples = [(at(m), f"host{rng.randrange(3)}", "Available MBytes", float(m)) for m in (9, 10, 60, 60, 700, 701)]
    samples += [(at(m), None if m % 2 else "host", "Available MBytes", None) for m in range(100)]
    samples += [(at(rng.uniform(0, 800)), "host9", "% Processor Time", rng.random()) for _ in range(300)]
    rows = run_resource_use(spark.createDataFrame(runs, RUNS), spark.createDataFrame(
        samples, "ts timestamp, computer string, counter_name string, counter_value double"), slice_seconds=slice_seconds)
    got = {(r["run_id"], r["counter_name"]): r for r in rows.collect()}
    assert len(got) == 8 and got["long", "Disk Read Bytes/sec"]["sample_count"] == 0
    for run, first, last in (("long", 10, 700), ("short", 60 - 1 / 60, 60)):
        for counter in ("Available MBytes", "% Processor Time"):
            mine = [s for s in samples if s[2] == counter and s[3] is not None and at(first) <= s[0] <= at(last)]
            r = got[run, counter]
            assert (r["host_count"], r["sample_count"]) == (len({s[1] for s in mine}), len(mine))
            if mine:
                assert r["avg_value"] == pytest.approx(sum(s[3] for s in mine) / len(mine))
                assert (r["min_value"], r["max_value"]) == (min(s[3] for s in mine), max(s[3] for s in mine))


def test_a_slice_passes_on_no_pairs_of_runs_and_samples():
    rng = np.random.default_rng(2)
    start, at_ = rng.integers(0, 1000, 200), np.sort(rng.integers(0, 1000, 500))
    times = pd.DataFrame({"run_id": [f"r{i}" for i in range(200)], "pipeline_name": "p", "started": start,
                          "ended": start + rng.integers(0, 400, 200), "slice": 0})
    samples = pd.DataFrame({"counter_name": "c", "computer": rng.choice(["a", "b", "c"], 500), "value": rng.random(500),
                            "at": at_, "slice": 0, "before": -5})
    load = _load_in_slice(("c", "d"))(times, samples)
    assert len(load) == 400 and load[load["counter_name"] == "d"]["n"].sum() == 0
    for r in load[load["counter_name"] == "c"].itertuples():
        mine = samples[samples["at"].between(r.started, r.ended)]
        assert (r.n, r.hosts) == (len(mine), mine["computer"].nunique())
        if len(mine):
            assert (r.least, r.most) == (mine["value"].min(), mine["value"].max()) and r.total == pytest.approx(mine["value"].sum())
