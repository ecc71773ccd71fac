"""Column helpers shared by the other expression modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark re-evaluates an expression at every reference in a conditional branch or lambda, and once per array
    element in a lambda. Binding it first keeps processing time linear on long texts.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def size_or_zero(array: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def count_where(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``; null for a null array."""
    return array_size(F.filter(array, predicate))


def is_true(condition: ColumnOrName) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert an empty string to null. Unlike ``nullif`` in a conditional branch, this evaluates ``text`` once."""
    return get(array_remove(F.array(text), ""), 0)
