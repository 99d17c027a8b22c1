"""Quoting helpers for generated SQL expressions.

Large generated expressions are built as SQL strings because that takes a single JVM call, whereas the
Column API needs several per expression node.
"""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column or field name so that any dots in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def field_path(names: Iterable[str]) -> str:
    """Build a quoted, dot-separated path to a nested field."""
    return ".".join(identifier(name) for name in names)


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
