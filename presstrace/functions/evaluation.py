"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression only once per row. Use as a top-level expression in ``select`` or ``withColumn``.

    Spark inlines a projected expression into every downstream filter on it, which doubles the scan cost for a
    parser. Exploding a single-element array blocks predicate pushdown for this column, but not for other columns.
    """
    return F.explode(F.array(expression))
