"""Warehouse jobs: marts, reports, profiling, data tests, curation and refresh runs.

Next to several jobs lies a ``<job>.sql`` file: the same result written as
plain SQL over the source tables (registered as views under their own names).
It documents the job's semantics and serves as an independent check of it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
