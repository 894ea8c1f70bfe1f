"""Reference SQL kept beside the jobs.

Each ``<name>.sql`` file in this folder states, in DuckDB SQL over the raw
tables registered as views under their table names, what the job ``name``
returns with its standing parameters. The test suite runs both and compares
the results; the SQL is documentation and a check, never an execution path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
