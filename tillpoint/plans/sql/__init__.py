"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state; tests compare the
Spark jobs with it.  Each file is named for the job it describes."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
