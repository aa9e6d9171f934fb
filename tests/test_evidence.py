"""Hand-worked rows for the runs behind a match, labels, work order scans and the shift gap."""

import datetime as dt

from plantload.config import PlanConfig
from plantload.operators import evidence, planning
from plantload.sources import tables

CFG = PlanConfig()


def test_runs_behind_each_match(spark):
    matches = spark.createDataFrame([(10, 0), (11, 4), (12, 2)], "material bigint, level int")
    runs = spark.createDataFrame([(10, 1), (10, 2), (12, 99)], "material bigint, run_id bigint")
    day = dt.datetime(2026, 3, 2)
    history = spark.createDataFrame(
        [(1, day, 0.500001, 20.0, 1.234, 10.0), (2, day, None, None, 2.0, None)],
        "run_id bigint, run_date timestamp_ntz, day_fraction double, rate_tph double, hours double, tonnes double",
    )
    got = {tuple(r) for r in evidence.match_evidence(matches, runs, history).collect()}
    assert got == {
        (10, 0, 1, dt.datetime(2026, 3, 2, 12), 20.0, 1.23, 10.0),
        (10, 0, 2, day, None, 2.0, None),
        (11, 4, None, None, None, None, None),
        (12, 2, 99, None, None, None, None),
    }


def test_labels_of_rows_and_groups(spark):
    rows = [
        (1, -1, 8000001, "ACME", "LYON", 2000.0, 1000.0, 1.5, "LINE1", True),
        (2, 0, 8000002, None, None, None, 1000.0, 1.5, "LINE1", False),
        (3, 8, None, "BETA", "NICE", 10.0, 10.0, 10.0, None, False),
    ]
    detail = spark.createDataFrame(
        rows,
        "row_id bigint, bucket int, material bigint, sold_to string, ship_to string, length double, width double, "
        "thickness double, line string, is_proto boolean",
    )
    got = {r.row_id: (r.label, r.title) for r in evidence.detail_labels(detail, CFG).collect()}
    assert got == {
        1: ("8000001:ACME - 2000.0x1000.0x1.5 : LYON", "Details for : LINE1 proto - Backlog"),
        2: ("8000002: - x1000.0x1.5 : ", "Details for : LINE1 serie - Forecast W12"),
        3: (":BETA - 10.0x10.0x10.0 : NICE", "Details for :  serie - Forecast W20"),
    }


def test_work_orders_keep_their_cells(spark):
    schema = (
        "line string, row_id bigint, order_no string, article string, client string, proto_marker string, "
        "format string, weight_t double"
    )
    rows = [("R1", 1, "A1", " 8000001 ", "ACME", "P", "2x1000x2000", 1.5), ("R2", 2, None, "x", None, None, None, None)]
    got = tables.scan_work_orders(spark.createDataFrame(rows, schema).selectExpr("*", "1 AS more"))
    assert got.columns == [part.split()[0] for part in schema.split(", ")]
    assert [tuple(r) for r in got.orderBy("row_id").collect()] == rows


def test_gap_between_planned_and_required_shifts(spark):
    monday = CFG.week0
    week = dt.timedelta(days=7)
    planned = spark.createDataFrame(
        [("A", monday, 2.0), ("A", monday, 1.5), ("A", monday + week, 1.0), ("B", monday, 1.0), ("B", monday - week, 9.0)],
        "line string, week_start date, shifts double",
    )
    summary = spark.createDataFrame(
        [("A", True, 0, 1.25), ("A", False, 0, 1.25), ("A", False, 1, 1.0), ("A", False, -1, 7.0), ("C", False, 0, 4.0)],
        "line string, is_proto boolean, bucket int, shifts double",
    )
    got = {tuple(r) for r in planning.shift_gap(planned, summary, CFG).collect()}
    assert got == {
        ("A", 0, monday, 3.5, 2.5, 1.0, "ahead"),
        ("A", 1, monday + week, 1.0, 1.0, 0.0, "on plan"),
        ("B", 0, monday, 1.0, 0.0, 1.0, "ahead"),
        ("C", 0, monday, 0.0, 4.0, -4.0, "behind"),
    }
