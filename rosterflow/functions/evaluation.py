"""Helpers that evaluate an expensive expression, such as JSON parsing, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters and projections reuse.

    Catalyst inlines a regular column's expression into every predicate it pushes down. It cannot push a predicate
    through the generator that produces the column, so a single-element ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(value))
