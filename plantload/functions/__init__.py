"""Column expressions shared by the operators; all run inside the JVM."""

from plantload.functions.numbers import cell, clamp_percent, decimal_sum, nan_to_null, plain_number, r2
from plantload.functions.text import (
    format_number_eu,
    is_proto_marker,
    is_proto_sales_type,
    normalize_routing,
    parse_dimensions,
)
from plantload.functions.dates import run_timestamp, week_label

__all__ = [
    "cell",
    "clamp_percent",
    "decimal_sum",
    "nan_to_null",
    "plain_number",
    "r2",
    "format_number_eu",
    "is_proto_marker",
    "is_proto_sales_type",
    "normalize_routing",
    "parse_dimensions",
    "run_timestamp",
    "week_label",
]
