"""DuckDB reference SQL for jobs whose result SQL can state, one .sql file per job.

Each file reads the tables as views named after them (articles, scores, runs, ...). The
test suite runs them beside the Spark jobs and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
