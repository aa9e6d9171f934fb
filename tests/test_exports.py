"""Spreadsheet exports, line files and their caches, and planner grids."""

import datetime as dt
import os

from plantload.config import PlanConfig
from plantload.operators import planning
from plantload.sources import scan_history


LINES = ["LAS1.", "R1", "r1", "a b+c%*_-é/", "", " R1"]


def test_carrying_planner_inputs_twice_changes_nothing(spark):
    cfg, anchor = PlanConfig(), dt.date(2026, 3, 9)
    grids = {
        "shifts": spark.createDataFrame([("R1", 5.0, 0.0, None), ("L1", 1.0, None, 2.5)], "line string, w0 double, w1 double, w9 double"),
        "extra": spark.createDataFrame([("R1", True, None, 7.0, 8.0)], "line string, is_proto boolean, rate_tph double, w2 double, w10 double"),
        "laser": spark.createDataFrame([(3, 0.4, 1.0, 2.0), (4, 0.0, None, None)], "item_id int, rate_tph double, backlog double, w0 double"),
    }
    once = planning.carry_inputs(grids, anchor, cfg)
    facts = lambda df: sorted(map(repr, map(tuple, df.collect())))
    day = lambda bucket: cfg.week_start(bucket)
    assert facts(once) == sorted(map(repr, [
        ("shifts", "R1", None, None, None, 0, day(0), 0.0), ("shifts", "L1", None, None, None, 8, day(8), 2.5),
        ("extra", "R1", True, None, None, 1, day(1), 7.0), ("laser", None, None, 3, 0.4, -1, None, 1.0),
    ]))
    again = {kind: planning.carried_grid(once, kind, cfg) for kind in grids}
    assert facts(planning.carry_inputs(again, cfg.week0, cfg)) == facts(once)
