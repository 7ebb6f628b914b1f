"""Normalization helpers for manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(text: Column, common_values: Sequence[str] = ()) -> Column:
    """Lowercase text, trim spaces and replace each remaining space with an underscore. Other whitespace is kept.

    ``common_values`` lists frequent values that are already normalized; matching rows skip normalization.
    """
    cleaned = F.lower(F.replace(F.trim(text), F.lit(" "), F.lit("_")))
    return (
        F.when(text.isin(*common_values), text).otherwise(cleaned)
        if common_values
        else cleaned
    )


def clean_name(name: str) -> str:
    """Normalize a column name: `` Run UUID`` becomes ``run_uuid``."""
    return "_".join(name.strip().split(" ")).lower()


def clean_label(text: Column | str) -> Column:
    """Trim and lowercase a code from the plant tables. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
