"""Helpers for building Spark SQL strings and using them with the DataFrame API."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column or table name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for None."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_in(value: str, candidates: Collection[str | None]) -> str:
    """Build an ``IN`` predicate, where None in ``candidates`` matches null."""
    literals = ", ".join(
        sorted(literal(text) for text in candidates if text is not None)
    )
    predicate = f"{value} IN ({literals})" if literals else "false"
    return f"({predicate} OR {value} IS NULL)" if None in candidates else predicate


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in column_types.items()
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
