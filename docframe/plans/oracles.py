"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<name>.sql`` file beside the plans computes the result of the query
of the same name over the collections registered as views under their
collection names. The test suite runs both and compares them as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Spark SQL used by a query itself rather than as a reference.
SPARK_SQL_FILES = ("enrich_orders_subqueries", "movies_in_genres_params")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Every reference SQL by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in SPARK_SQL_FILES}
