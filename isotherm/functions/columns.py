"""Small helpers for building expressions."""

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def number_array(values: Iterable[int | float | Decimal | None]) -> Column:
    """Build an array literal of finite numbers in a single JVM call; `lit` makes one call per element."""

    def to_sql_literal(value: int | float | Decimal) -> str:
        return f"{value}{'D' if isinstance(value, float) else 'BD' if isinstance(value, Decimal) else 'L'}"

    return expr(
        f"array({', '.join('NULL' if value is None else to_sql_literal(value) for value in values)})"
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def evaluate_once(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Catalyst pushes filters through projections by inlining them, so five predicates on a parsed
    message would parse it five times. A generator blocks this predicate pushdown.
    """
    return explode(array(value))
