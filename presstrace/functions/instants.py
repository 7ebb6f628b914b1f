"""Timestamp parsing and arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)

# ISO-8601: a date, optionally followed by a time with optional fractional seconds and an optional UTC offset.
_ISO_8601 = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, defaulting to UTC. Return null for other formats and invalid dates.

    A plain Spark cast would accept many non-ISO-8601 strings and use the session time zone when none is specified.
    """
    return (
        F.when(_is_plain_utc(text), text)
        .otherwise(_validate_and_add_zone(F.trim(text)))
        .try_cast("timestamp")
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, stop: Column | str) -> Column:
    """Return elapsed microseconds. Timestamp subtraction uses wall-clock time and is an hour off across DST changes."""
    return F.unix_micros(stop) - F.unix_micros(start)


def as_interval(microseconds: Column) -> Column:
    """Convert microseconds to a day-time interval."""
    return F.expr("INTERVAL '0 00:00:00.000001' DAY TO SECOND") * microseconds


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, including for negative dividends."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def bin_number(time: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bin containing ``time``."""
    return floor_div(F.unix_micros(time), to_micros(width))


def bin_start(time: Column | str, width: timedelta | Column) -> Column:
    """Return the start of the epoch-aligned bin containing ``time``. A Column ``width`` must be in microseconds."""
    epoch_micros = F.unix_micros(time)
    width_micros = width if isinstance(width, Column) else F.lit(to_micros(width))
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, width_micros))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bin_number(time, DAY).cast("int"))


def _is_plain_utc(text: Column) -> Column:
    """Check for the most common timestamp format, ``YYYY-MM-DDThh:mm:ss.fZ``.

    With these separators in place, the cast accepts only ISO-8601. Checking them costs a tenth of the full regex.
    """

    def byte_at(position: int) -> Column:
        return F.substring(text.cast("binary"), position, 1)

    has_separators = (
        (byte_at(5) == b"-")
        & (byte_at(11) == b"T")
        & (byte_at(17) == b":")
        & (byte_at(20) == b".")
    )
    return text.endswith("Z") & has_separators & byte_at(-2).between(b"0", b"9")


def _validate_and_add_zone(text: Column) -> Column:
    """Add a UTC suffix to ISO-8601 strings that have no time zone. Return null for non-ISO-8601 strings."""
    zone_suffix = (
        F.when(text.endswith("Z"), "")
        .when(F.octet_length(text) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(F.substring(text, -len("+hh:mm"), 1).isin("+", "-"), "")
        .otherwise("Z")
    )
    return F.when(text.rlike(_ISO_8601), F.concat(text, zone_suffix))
