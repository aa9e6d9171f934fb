"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Anything else (decimal commas already replaced) is junk.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Sums of doubles depend on the order rows arrive in; summing exact decimals
# makes totals independent of partitioning.
SUM_TYPE = "decimal(30,10)"


def r2(col: Column | str) -> Column:
    """Round to 2 places the way Python's ``round(x, 2)`` does.

    The exact binary value is rounded half to even, so 2.675 gives 2.67.
    Spark's ``round`` and ``bround`` round the shortest decimal form instead;
    ``format_number`` works on the exact value, but writing and reading text is
    slow.  It is only needed near a half, where the hundredfold may be off by
    its own rounding, and for values too large to tell.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = F.regexp_replace(F.format_number(c, 2), ",", "").try_cast("double")
    hundredfold = c.cast("double") * 100.0
    from_whole = F.abs(hundredfold - F.rint(hundredfold))
    return F.when((F.abs(hundredfold) < 1e11) & (from_whole < 0.4999), F.rint(hundredfold) / 100.0).otherwise(exact)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that comparisons behave as in the source data."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def plain_number(text: Column) -> Column:
    """Text read as a double when it is a plain number, else null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def cell(col: Column | str) -> Column:
    """A spreadsheet cell read as tonnes.

    White space is trimmed and a decimal comma counts as a point; null, empty,
    non-numeric or NaN text gives 0.  Negative numbers stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.regexp_replace(c.cast("string"), r"^\s+|\s+$", ""), ",", ".")
    return F.coalesce(plain_number(text), F.lit(0.0))


def clamp_percent(share: Column) -> Column:
    """A share as a percentage clamped to 0..100."""
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), share * 100.0))


def decimal_sum(col: Column) -> Column:
    """Sum of doubles through exact decimals, returned as a double."""
    return F.sum(col.cast(SUM_TYPE)).cast("double")
