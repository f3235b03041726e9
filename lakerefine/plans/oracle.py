"""Check SQL kept beside the jobs, used to test them on other engines.

Each ``<query>.sql`` file in this folder states, in standard SQL over the
input tables (as views named after them), what the job of the same name
returns. Timestamps are compared in UTC.
"""

from __future__ import annotations

from importlib import resources


def load_oracle_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
