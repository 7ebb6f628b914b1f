"""Arithmetic helpers with explicit handling of null, NaN and infinity."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. Return null if any term is null."""
    return reduce(operator.add, terms)


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. Return null if both are null."""
    return F.coalesce(left + right, left, right)


def is_finite(*values: Column | str) -> Column:
    """Check that no value is NaN or infinite. The result is never true if any value is null."""
    return reduce(operator.and_, (F.abs(value) < math.inf for value in values))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``. The value must not be null."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def any_not_null(values: Iterable[Column | str]) -> Column:
    """Check whether at least one value is not null."""
    return reduce(operator.or_, (column(value).isNotNull() for value in values))


def norm(*components: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector, or null if any component is null."""
    return F.sqrt(
        sum_columns(component * component for component in map(column, components))
    )


def axis_length(*components: Column | str) -> Column:
    """Return the Manhattan (L1) norm of a vector, or null if any component is null."""
    return sum_columns(F.abs(component) for component in components)


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``low`` to ``high`` at the given ``fraction``."""
    return low + (high - low) * fraction
