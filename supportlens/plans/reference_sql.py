"""Independent SQL statements of what the jobs compute, for cross-checking.

Each ``sql/<job name>.sql`` file states one job's result in plain SQL over
the eight tables (registered as views under their own names).  Rounding is
done in integer arithmetic so that half-cent and half-percent ties come out
the same in every engine.  The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
