"""Column expressions for finite differences. A null operand or a zero step yields null."""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class Stencil(NamedTuple):
    """A three-point stencil holding the previous, current and next values of a quantity."""

    before: Column
    here: Column
    after: Column

    @classmethod
    def over(cls, value: Column, window: WindowSpec) -> "Stencil":
        """Build a stencil from the previous, current and next rows of an ordered window."""
        return cls(F.lag(value).over(window), value, F.lead(value).over(window))

    @property
    def span(self) -> Column:
        return self.after - self.before


def central_difference(y: Stencil, t: Stencil) -> Column:
    """Estimate the first derivative using a central difference. The middle value is not required."""
    return F.try_divide(y.span, t.span)


def span_curvature(y: Stencil, t: Stencil) -> Column:
    """Return the second difference divided by the squared distance between the outer points.

    This is the acceleration stored in the feature dataset. With uniform spacing it is a quarter of :func:`curvature`.
    """
    return F.try_divide(y.after - 2 * y.here + y.before, t.span * t.span)


def curvature(y: Stencil, t: Stencil) -> Column:
    """Return the second derivative of the parabola through the three points. Supports non-uniform spacing."""
    dt_prev = t.here - t.before
    dt_next = t.after - t.here
    weighted_diff = (y.after - y.here) * dt_prev - (y.here - y.before) * dt_next
    return F.try_divide(2 * weighted_diff, dt_prev * dt_next * (dt_prev + dt_next))


def first_derivative(y: Column, t: Column, window: WindowSpec) -> Column:
    """Compute the :func:`central_difference` of ``y`` with respect to ``t`` over adjacent rows in ``window``."""
    return central_difference(Stencil.over(y, window), Stencil.over(t, window))


def second_derivative(
    y: Column, t: Column, window: WindowSpec, physical: bool = False
) -> Column:
    """Compute :func:`span_curvature`, or :func:`curvature` if ``physical``, over adjacent rows in ``window``."""
    formula = curvature if physical else span_curvature
    return formula(Stencil.over(y, window), Stencil.over(t.cast("double"), window))
