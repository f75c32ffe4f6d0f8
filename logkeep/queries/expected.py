"""Reference DuckDB SQL that defines each query's expected result. Not written to scale."""

from importlib.resources import files

_SQL_DIR = files("logkeep.queries") / "sql"


def load_expected_sql(query_name: str) -> str | None:
    """Return a query's reference SQL, or None if the query cannot be expressed in SQL.

    The SQL reads from views named after the input tables.
    """
    sql_file = _SQL_DIR / f"{query_name}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (_SQL_DIR / "_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
