"""Helpers that control where Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimizer_barrier(value: Column | str) -> Column:
    """Return ``value`` unchanged, wrapped in a generator that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a timestamp once for the filter and again for the result. Filters on a generator's output
    are not pushed down, and a single-element generator is very cheap. Use with ``withColumn``.
    """
    return F.explode(F.array(value))
