"""Build columns from SQL expression strings.

Each ``Column`` operator costs several Py4J calls, while a SQL string costs one. Long or generated expressions are
therefore written as SQL, which saves seconds when building wide query plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} as `{name}`") for name, sql in expressions.items()]


def columns_by_name(**expressions: str) -> dict[str, Column]:
    """Return a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def to_sql_literals(values: Iterable[object]) -> str:
    """Format numbers or strings as comma-separated SQL literals. Strings must not contain quotes or backslashes."""
    return ", ".join(map(repr, values))
