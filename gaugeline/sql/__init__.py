"""Reference SQL for queries whose result SQL can state, used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the source tables registered as views."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
