"""Alerts on runs that started but did not end in time, while the run log streams in."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakerefine.operators.usage import FINAL

# What is known of each open run; those that haven't ended end at ``_NEVER``.
_STATE = ("run_id array<string>, pipeline_name array<string>, started array<long>, ended array<long>, last array<long>, "
          "reported array<boolean>")
_ALERT = "run_id string, pipeline_name string, started_at timestamp, due_at timestamp"
_NEVER = 2 ** 63 - 1


def stalled_runs(runs: DataFrame, limit: timedelta = timedelta(hours=1), delay: timedelta = timedelta(minutes=10),
                 remember: timedelta = timedelta(days=2), groups: int = 256) -> DataFrame:
    """``run_id, pipeline_name, started_at, due_at`` of every run without a final row ``limit`` after its start.

    Runs are dealt over ``groups``, each of which is judged at once and keeps its open runs as state, with a timer for
    the next ``due_at``. It goes off once rows of any run are newer by more than ``delay``, without a further row
    of the run itself. Rows that are later than
    ``delay`` may be left out. A run that ends is forgotten ``remember`` after its last row, since logs may
    list a run's progress after its end; one that was reported and never ends is kept, so that it is
    not reported again.
    """
    limit_us, remember_us = (int(t.total_seconds() * 1e6) for t in (limit, remember))
    fields = ["run_id", "pipeline_name", "started", "ended", "last", "reported"]

    def judge(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [pd.DataFrame({"run_id": b["run_id"], "pipeline_name": b["pipeline_name"], "started": b["at"],
                               "ended": b["at"].where(b["final"], _NEVER), "last": b["at"], "reported": False})
                 for b in rows if len(b)]  # a timer comes with an empty one
        if state.exists:
            parts.append(pd.DataFrame(dict(zip(fields, state.get))))
        runs = pd.concat(parts).sort_values(["started", "pipeline_name"]).groupby("run_id", sort=False, as_index=False).agg(
            {"pipeline_name": "first", "started": "min", "ended": "min", "last": "max", "reported": "max"})
        due, now = runs["started"] + limit_us, state.getCurrentWatermarkMs() * 1000
        stalled, has_ended = runs["ended"] > due, runs["ended"] < _NEVER
        alert = stalled & ~runs["reported"] & (due < now)
        if alert.any():
            yield pd.DataFrame({"run_id": runs["run_id"], "pipeline_name": runs["pipeline_name"],
                                "started_at": pd.to_datetime(runs["started"], unit="us", utc=True),
                                "due_at": pd.to_datetime(due, unit="us", utc=True)})[alert]
        runs["reported"] |= alert
        wake = due.where(stalled & ~runs["reported"], runs["last"] + remember_us)
        kept = ~has_ended | (wake > now)
        if not kept.any():
            state.remove()
            return
        state.update(tuple(runs.loc[kept, field].tolist() for field in fields))
        timers = wake[kept & (has_ended | ~runs["reported"])]
        if len(timers):
            state.setTimeoutTimestamp(int(max(timers.min(), now)) // 1000 + 1)

    # One millisecond more, as the watermark is kept in whole ones and drops what equals it.
    timed = runs.withWatermark("ts", f"{int(delay.total_seconds() * 1000) + 1} milliseconds").select(
        "run_id", "ts", F.unix_micros("ts").alias("at"), "pipeline_name", F.col("status").isin(*FINAL).alias("final"))
    dealt = timed.withColumn("group", F.pmod(F.xxhash64("run_id"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandasWithState(judge, _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_stalled_runs(runs: DataFrame, sink: str, checkpoint: str, available_now: bool = True, **limits) -> StreamingQuery:
    """Append each alert to a Parquet folder exactly once; a restart goes on from ``checkpoint``."""
    writer = (stalled_runs(runs, **limits).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
