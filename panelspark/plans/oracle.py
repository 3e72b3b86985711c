"""Expected-result SQL for the jobs, runnable in DuckDB over the landed tables.

Each job with a result SQL can state has a ``sql/<job>.sql`` body next to this
module; ``panel_ctes.sql`` holds the shared stages (cleaned rows, prepared
panel, rates, long forms, state roll-up) every body may reference. Tests run
these against DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def oracle_query(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    ctes = (_SQL_DIR / "panel_ctes.sql").read_text()
    body = (_SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    """Every job that has expected-result SQL, by name."""
    return {p.stem: oracle_query(p.stem) for p in sorted(_SQL_DIR.glob("*.sql")) if p.stem != "panel_ctes"}
