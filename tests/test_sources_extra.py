"""Workbook folders and planner grids read back exactly."""

import datetime as dt
import os

import pyarrow as pa
from plantload.sources.plan_grid import scan_plan_grid


def _write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_plan_grid_unpivots_by_offset(spark):
    grid = spark.createDataFrame(
        [("L1", 1.0, None, 3.0), ("R6", None, 2.0, 0.0)], "line string, w0 double, w1 double, w2 double"
    )
    anchor = dt.date(2026, 3, 16)
    got = sorted(tuple(r) for r in scan_plan_grid(grid, ["line"], anchor, "shifts").collect())
    assert len(got) == 6
    assert ("L1", dt.date(2026, 3, 30), 3.0) in got
    assert ("L1", dt.date(2026, 3, 23), None) in got
    kept = scan_plan_grid(grid, ["line"], anchor, "shifts", keep_blank=False).count()
    assert kept == 4
