"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters and columns use it.

    Predicate pushdown through a projection inlines the projected expressions into the filter. Wrapping
    the expression in a generator blocks that pushdown.
    """
    return F.explode(F.array(expr))
