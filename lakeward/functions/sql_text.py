"""Helpers for rendering SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def quote_identifier(*parts: str) -> str:
    """Quote each part with backticks and join them into a qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_literal(value: str | int | date) -> str:
    """Render a SQL literal. Dollar signs are also escaped to prevent Spark's ``${name}`` variable substitution."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"DATE '{value}'" if isinstance(value, date) else str(value)


def in_values(expr: str, values: Iterable[str | int | date]) -> Column:
    """Build an ``IN`` predicate. Avoids ``isin``, whose several JVM calls per value are slow for years of dates."""
    literals = ", ".join(sql_literal(value) for value in sorted(set(values)))
    return F.expr(f"{expr} IN ({literals})") if literals else lit(False)
