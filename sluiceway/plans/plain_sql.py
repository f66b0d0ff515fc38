"""Reference implementations of the jobs in DuckDB SQL, not optimized for scale.

``sql/<job>.sql`` holds the query for each job, and ``sql/shared_steps.sql`` defines the shared
CTEs. The tests compare each job's output with that of its reference query.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("sluiceway.plans") / "sql"


def load_sql(name: str) -> str:
    """Return a job's full query, which expects each input table as a view of the same name."""
    shared_ctes = (_SQL_DIR / "shared_steps.sql").read_text(encoding="utf-8")
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
