"""Column expressions that clean raw text into labels and numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: spaces, tabs, newlines, carriage returns, form and line feeds.
_OUTER_SPACE = r"^\s+|\s+$"

# A finite decimal number: optional sign, digits with one optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

POSITIVE_LABEL = "Yes"
NEGATIVE_LABEL = "No"


def strip_outer(c: Column) -> Column:
    """Remove outer white space (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def encode_label(c: Column) -> Column:
    """1 when the stripped text equals ``Yes`` exactly, else 0 (null included)."""
    return F.when(strip_outer(c) == F.lit(POSITIVE_LABEL), F.lit(1)).otherwise(F.lit(0)).cast("int")


def encode_known_label(c: Column) -> Column:
    """Like :func:`encode_label`, but a null label (not yet known) stays null."""
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(encode_label(c))


def label_is_mapped(c: Column) -> Column:
    """True when the stripped label is exactly ``Yes`` or ``No``."""
    stripped = strip_outer(c)
    return F.coalesce(stripped.isin(POSITIVE_LABEL, NEGATIVE_LABEL), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """The number a text holds, or 0 for blanks, junk, non-finite values and null."""
    text = strip_outer(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def decimal_outcome(c: Column) -> Column:
    """How a text coerces: ``number``, ``null``, ``blank`` or ``junk``."""
    text = strip_outer(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return (F.when(c.isNull(), F.lit("null"))
            .when(text == F.lit(""), F.lit("blank"))
            .when(finite, F.lit("number"))
            .otherwise(F.lit("junk")))


def to_double(c: Column) -> Column:
    """Cast to double with NaN turned into null."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_missing(c: Column, is_double: bool) -> Column:
    """Null, or NaN for a double column."""
    if is_double:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def zoneless(moment: datetime) -> Column:
    """A moment as a timestamp without a zone, so comparisons don't depend on the session's."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
