"""Reference SQL queries (DuckDB dialect) for cross-checking job output.

Each query is stored next to its job as ``<job>.sql``. A ``$name`` placeholder expands to the
shared common table expressions in ``<name>.cte.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_checked_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(name for name in _SQL_FILES if not name.endswith(".cte"))


def build_check_sql(job_name: str) -> str:
    """Return a job's reference query with placeholders expanded. It reads views named after the input tables."""
    template = _SQL_FILES[job_name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: build_check_sql(f"{match[1]}.cte"), template
    )
