"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    lit,
    transform,
    when,
)


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines an ordinary projection into every filter that references it, which would
    parse a payload once per predicate. A generator acts as an optimization barrier.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once no matter how often `func` references it."""
    return transform(array(expr), lambda bound: func(bound))[0]


def first_matching_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matching_names(**conditions: Column) -> Column:
    """Return an array with the names of all true conditions."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def null_safe_isin(col: Column | str, allowed: list[str]) -> Column:
    """Like `isin`, but return false instead of null for a null value."""
    return coalesce(as_column(col).isin(allowed), lit(False))


def is_finite(col: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(col) < float("inf")
