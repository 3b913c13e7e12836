"""Helpers for evaluating an expression once. The optimizer otherwise inlines it into every filter and reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimizer_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that the optimizer cannot inline it. Must be used as a top-level column."""
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]
