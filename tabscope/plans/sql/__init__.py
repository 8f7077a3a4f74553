"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each `<job name>.sql` reads the tables as views named after them (roster,
catalog, search_log, …).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
