"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantload.functions.numbers import plain_number

MICROS_PER_DAY = 86_400_000_000


def day_fraction(text: Column) -> Column:
    """A fraction of a day written with a decimal comma; junk gives null."""
    cleaned = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), ",", ".")
    return plain_number(cleaned)


def run_timestamp(run_date: Column, fraction: Column) -> Column:
    """Midnight of the run day plus a fraction of a day, cut to whole seconds."""
    micros = F.round(fraction * F.lit(MICROS_PER_DAY)).cast("long")
    exact = F.timestamp_add("MICROSECOND", micros, run_date)
    return F.date_trunc("second", exact).cast("timestamp_ntz")


def week_label(week_start: Column) -> Column:
    """``Forecast W<n>`` with the ISO week number of the week's Monday."""
    return F.concat(F.lit("Forecast W"), F.weekofyear(week_start).cast("string"))
