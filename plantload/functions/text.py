"""String column expressions: flags, routing codes, formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantload.config import PROTO_SALES_TYPES, SERIES_MARKERS
from plantload.functions.numbers import plain_number, r2


def normalize_routing(routing: Column) -> Column:
    """Any routing containing ``LAS1`` (case-sensitive) becomes ``LAS1.``."""
    return F.when(routing.contains("LAS1"), F.lit("LAS1.")).otherwise(routing)


def is_proto_sales_type(sales_type: Column) -> Column:
    """Weekly rule: prototype only for two exact sales types."""
    return F.coalesce(sales_type.isin(*PROTO_SALES_TYPES), F.lit(False))


def is_proto_marker(marker: Column) -> Column:
    """Daily rule: prototype unless the marker is blank or a form of nan."""
    series = (
        marker.isNull()
        | (marker == "")
        | marker.contains("nan")
        | marker.isin(*SERIES_MARKERS)
    )
    return ~F.coalesce(series, F.lit(True))


def parse_dimensions(fmt: Column) -> Column:
    """A format text ``TxLxW mm`` as a struct of thickness, length, width.

    ``" mm"`` is removed and the rest split on ``x``.  A missing, empty or
    non-plain part (a decimal comma counts as bad) gives 0; each value is
    rounded to 2 places.
    """
    parts = F.split(F.replace(fmt, F.lit(" mm"), F.lit("")), "x")

    def part(i: int) -> Column:
        text = F.regexp_replace(F.try_element_at(parts, F.lit(i)), r"^\s+|\s+$", "")
        return r2(F.coalesce(plain_number(text), F.lit(0.0)))

    return F.struct(part(1).alias("thickness"), part(2).alias("length"), part(3).alias("width"))


def format_number_eu(value: Column, decimals: int = 2) -> Column:
    """A number with ``.`` grouping thousands and ``,`` before the decimals.

    1234.5 gives ``1.234,50``; null gives ``0``.
    """
    return F.coalesce(F.translate(F.format_number(value, decimals), ",.", ".,"), F.lit("0"))
