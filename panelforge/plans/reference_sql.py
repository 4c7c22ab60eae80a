"""Reference SQL for DuckDB that states what several queries return.

Each ``.sql`` file beside this module is named for the query it checks and
runs over views named after the input tables. The statements are written as
plain joins and ``GROUP BY``s, independently of the fused aggregates the
Spark jobs use, so agreement between the two is a real check.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
