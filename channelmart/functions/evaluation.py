"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated once per row, for use in ``withColumn``.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at every
    reference in the filter, which can parse the same record dozens of times. Filters on a generator's output
    are not pushed down, and this generator yields exactly one row.
    """
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
