"""Command line: ``python -m lakerefine <job> ...``.

Jobs:
  curate    ROOT OUT                      curate the whole raw feed of ROOT into OUT (Parquet)
  publish   RAW BASE DAY [DAY ...]        publish landing days into the deployment at BASE
  backfill  RAW BASE                      publish every pending landing day, resumable
  validate  CURATED_ROOT REPORTS          check the curated table; fails when the gate fails
  report    NAME ROOT OUT                 run an analytics job of plans.telemetry into OUT (JSON)
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from lakerefine.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakerefine")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("curate")
    p.add_argument("root")
    p.add_argument("out")
    p = sub.add_parser("publish")
    p.add_argument("raw")
    p.add_argument("base")
    p.add_argument("days", nargs="+")
    p.add_argument("--score-threshold", type=float, default=0.85)
    p.add_argument("--suite-threshold", type=float, default=0.95)
    p = sub.add_parser("backfill")
    p.add_argument("raw")
    p.add_argument("base")
    p.add_argument("--days-per-pass", type=int, default=31)
    p = sub.add_parser("validate")
    p.add_argument("curated_root")
    p.add_argument("reports")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("root")
    p.add_argument("out")
    for job in ("curate", "publish", "validate", "report"):
        sub.choices[job].add_argument("--as-of", type=datetime.fromisoformat, help="run time (ISO, UTC unless it has a zone)")
    args = parser.parse_args(argv)
    timed = {"as_of": args.as_of} if getattr(args, "as_of", None) else {}

    spark = build_session(f"lakerefine-{args.job}")
    if args.job == "curate":
        from lakerefine.plans.curation import curate_orders
        curate_orders(spark, args.root, **timed).write.mode("overwrite").parquet(args.out)
    elif args.job == "publish":
        from lakerefine.plans.publish import Layout, publish_days
        for o in publish_days(spark, args.raw, Layout(args.base), args.days,
                              args.score_threshold, args.suite_threshold, **timed):
            print(o)
    elif args.job == "backfill":
        from lakerefine.plans.publish import Layout, backfill
        for o in backfill(spark, args.raw, Layout(args.base), args.days_per_pass):
            print(o)
    elif args.job == "validate":
        from lakerefine.plans.quality import validate
        from lakerefine.sources.curated import scan_curated
        validate(scan_curated(spark, args.curated_root).drop("processing_date"), args.reports, **timed)
    elif args.job == "report":
        from lakerefine.plans import telemetry
        getattr(telemetry, args.name)(spark, args.root, **timed).write.mode("overwrite").json(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
