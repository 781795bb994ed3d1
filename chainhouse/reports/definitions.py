"""Reference implementations of the exact (non-approximate) reports in plain DuckDB SQL.

The files in `sql/` are written for clarity, not for scale. The tests run them over the tables in a data directory
and compare the results with those of the Spark jobs. They can use the common table expressions in `_served.sql`.
"""

from importlib.resources import files

_SQL_DIR = files("chainhouse.reports") / "sql"


def list_sql_reports() -> list[str]:
    """Return the names of the reports that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if not file.name.startswith("_")
    )


def get_report_sql(report: str) -> str:
    """Return a self-contained SQL statement that computes the report."""
    return prepend_serving_ctes((_SQL_DIR / f"{report}.sql").read_text())


def prepend_serving_ctes(query: str) -> str:
    """Prepend the shared CTEs in `_served.sql` to a query."""
    return f"{(_SQL_DIR / '_served.sql').read_text()}SELECT * FROM (\n{query})"
