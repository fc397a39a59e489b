"""Quoting helpers for Spark SQL expression strings.

Feature tables have hundreds of columns. Building each from ``Column`` objects takes several JVM
calls, adding up to seconds, so wide projections are written as SQL strings instead.
"""

from collections.abc import Iterable


def text(value: str | None) -> str:
    """Quote a string literal. Braces are escaped because Spark would expand ``${name}``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def identifier(name: str) -> str:
    """Quote a column name so that it can safely contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    literals = ", ".join(map(text, values))
    return f"{column} IN ({literals})" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the distinct conditions with ``OR``, or return ``false`` if there are none."""
    return (
        " OR ".join(f"({condition})" for condition in dict.fromkeys(conditions))
        or "false"
    )
