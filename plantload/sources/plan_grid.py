"""Planner grids: one row per key, one column per week, turned into long tables.

Planners keep their inputs (planned shifts, extra tonnes) as a grid whose
columns are weeks counted from an anchor Monday.  The scan unpivots the grid
into ``(keys..., week_start, value)`` rows.  It is a narrow transformation:
each grid row becomes its week rows in the same task, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.functions.numbers import decimal_sum

#: Grid column of what is due whatever the week.
BACKLOG = "backlog"


def week_columns(grid: DataFrame, prefix: str = "w") -> list[str]:
    """The grid's week columns ``<prefix><offset>``, in offset order."""
    pattern = re.compile(re.escape(prefix) + r"(-?\d+)$")
    found = [(int(m.group(1)), c) for c in grid.columns if (m := pattern.match(c))]
    return [c for _, c in sorted(found)]


def scan_plan_grid(
    grid: DataFrame,
    keys: list[str],
    anchor: dt.date,
    value: str = "value",
    prefix: str = "w",
    keep_blank: bool = True,
) -> DataFrame:
    """Long rows ``keys..., week_start, value`` of a week-per-column grid.

    Column ``<prefix>k`` holds the week starting ``anchor + 7k`` days.  A column
    ``backlog``, unless it is a key, gives rows without a week.  Blank cells
    (null) stay as null values unless ``keep_blank`` is false.
    """
    cols = week_columns(grid, prefix)
    if BACKLOG in grid.columns and BACKLOG not in keys:
        cols.append(BACKLOG)
    if not cols:
        raise ValueError(f"no week columns named {prefix}<offset> in {grid.columns}")
    long = grid.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        keys, cols, "week_col", value
    )
    offset = F.regexp_extract("week_col", re.escape(prefix) + r"(-?\d+)$", 1).try_cast("int")  # null for the backlog
    out = long.select(*keys, F.date_add(F.lit(anchor), offset * 7).alias("week_start"), value)
    return out if keep_blank else out.where(F.col(value).isNotNull())


def plan_grid(rows: DataFrame, keys: list[str], anchor: dt.date, value: str, prefix: str = "w") -> DataFrame:
    """Long rows laid out as a grid: one row per key, one column per week that occurs, from ``anchor``.

    A cell is the sum of its values, blank where there are none.  Rows without a
    week go to the column ``backlog``.  :func:`scan_plan_grid` reads the grid back.
    """
    days = F.datediff("week_start", F.lit(anchor))
    column = F.when(days.isNull(), BACKLOG).otherwise(F.concat(F.lit(prefix), F.floor(days / 7).cast("string")))
    named = rows.withColumn("_column", column)
    columns = sorted(r[0] for r in named.select("_column").distinct().collect())
    return named.groupBy(*keys).pivot("_column", columns or [f"{prefix}0"]).agg(decimal_sum(F.col(value)))
