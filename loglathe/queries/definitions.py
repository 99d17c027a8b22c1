"""Reference SQL in DuckDB's dialect, used to validate query results."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Load `<name>.sql`, recursively replacing each `{{other}}` with that file's SQL in parentheses.

    Files not found in `sql_dir` fall back to the bundled definitions.
    """
    path = sql_dir / f"{name}.sql"
    sql = (path if path.exists() else SQL_FOLDER / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1], sql_dir)})",
        sql,
    )
