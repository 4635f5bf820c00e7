"""Reference SQL: each query stated again in plain SQL for DuckDB, over views
named after the input tables, as an independent check of the Spark jobs.

Each ``sql/<query>.sql`` holds one query's statement.  Statements may use the
shared views of ``sql/common.sql`` (typed report rows, good observations,
latest predictions, panel truth); ``reference_sql`` prepends them as a
``WITH`` clause so every returned statement runs on its own.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
COMMON = "common"


def _common() -> str:
    return (SQL_DIR / f"{COMMON}.sql").read_text().strip().rstrip(",")


def statement(name: str) -> str:
    """The complete statement of one query."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    if body.upper().startswith("WITH "):
        return f"WITH {_common()},\n{body[5:]}"
    return f"WITH {_common()}\n{body}"


def reference_sql() -> dict[str, str]:
    """Every query that has a reference statement, by query name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != COMMON}
