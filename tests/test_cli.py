"""The command line runs a job end to end in its own process."""

import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_job_writes_json(small_dir, workdir):
    out = os.path.join(workdir, "status")
    env = dict(os.environ, PYTHONPATH=ROOT)
    subprocess.run([sys.executable, "-m", "lakerefine", "report", "status_counts", small_dir, out],
                   check=True, env=env, cwd=workdir, capture_output=True, timeout=600)
    rows = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
            for line in open(os.path.join(out, name))]
    assert rows and set(rows[0]) == {"pipeline_name", "status", "run_count"}
