"""Parsing of ``user,colour`` lines.

A line is split on commas with trailing empty fields dropped; it is valid
when exactly two fields remain: the user, then the colour, both kept as
written (no trimming, case folding or Unicode normalisation). ``"u,red,"``
is valid, ``"u,,red"`` and ``"u,"`` are not, and ``",red"`` has the empty
user. The empty line has one (empty) field. Null lines are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def colour_fields(value: Column) -> Column:
    """Comma-separated fields of a line with trailing empty fields dropped; null for null."""
    stripped = F.rtrim(value, F.lit(","))
    # Non-empty text first, so the trim runs once per row (see text.py).
    return (
        F.when(stripped != "", F.split(stripped, ",", -1))
        .when(value.isNull(), F.lit(None))
        .when(value == "", F.array(F.lit("")))
        .otherwise(F.array().cast("array<string>"))
    )


def parse_colour_line(value: Column) -> Column:
    """``struct(fields INT, user STRING, colour STRING, valid BOOLEAN)`` for a colour line."""
    parts = colour_fields(value)
    n = F.size(parts)
    valid = value.isNotNull() & (n == 2)
    return F.struct(
        F.when(value.isNotNull(), n).cast("int").alias("fields"),
        F.when(valid, F.element_at(parts, 1)).alias("user"),
        F.when(valid, F.element_at(parts, 2)).alias("colour"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
