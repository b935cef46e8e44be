"""DuckDB SQL stating what each query returns, used to test the Spark plans.

Each ``sql/<query>.sql`` file holds the final SELECT of one query, optionally
preceded by further common table expressions (starting with a comma).  The
shared prelude ``sql/accepted_lines.sql`` restates the ingest rules, so a
query's SQL reads the same raw tables as its Spark plan.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "accepted_lines"


@cache
def _read(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql(name: str) -> str | None:
    """Full DuckDB SQL of query ``name``, or None when it has none."""
    body = _read(name)
    if body is None or name == PRELUDE:
        return None
    prelude = _read(PRELUDE)
    # Queries walking reply chains or graphs need recursive CTEs.
    head = "WITH RECURSIVE" if "-- recursive" in body else "WITH"
    if body.lstrip().startswith(","):
        return f"{head} {prelude}{body}"
    return f"{head} {prelude}\n{body}"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)
