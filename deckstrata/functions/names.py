"""Quote identifiers and string literals for generated SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(quote(name) for name in names)


def text_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Spark substitutes ${...} variables before parsing a statement, even inside literals.
    return "'" + escaped.replace("${", "$\\{") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as struct field access."""
    return F.col(quote(name))
