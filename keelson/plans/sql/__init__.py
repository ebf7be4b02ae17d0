"""DuckDB reference SQL for jobs whose result SQL can state, one file per job.

Each file reads the raw tables as views under their own names.  The test suite
runs them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
