"""Reference implementations of the exact corpus reports in plain DuckDB SQL, written for clarity rather than scale."""

from importlib.resources import files


def load_report_definitions() -> dict[str, str]:
    """Return the reference SQL of each report that has one, keyed by report name."""
    sql_files = (files("chainhouse.llm") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in sorted(sql_files, key=str)
    }
