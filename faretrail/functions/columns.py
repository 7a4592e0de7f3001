"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bind_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `col`, evaluating `col` once no matter how often `func` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so without
    this a JSON document would be reparsed for every field access.
    """
    return F.transform(F.array(col), lambda x: func(x))[0]


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expensive column so that predicate pushdown cannot duplicate its evaluation.

    Spark inlines a regular column's expression into every downstream filter on it. It cannot push such
    a filter through a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(col))


def array_size_or_zero(col: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(col), F.lit(0))
