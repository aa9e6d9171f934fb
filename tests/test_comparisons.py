import datetime as dt

from plantload.config import BUCKET_COLUMNS, PlanConfig
from plantload.operators import comparisons
from plantload.plans import catalog

CFG = PlanConfig()
MONDAY = CFG.week0
RUNS = "run_id bigint, articles string, clients string, proto int, thickness double, width double, length double, station string, rate_tph double, run_date date"
DEMAND = "row_id bigint, material bigint, sold_to string, is_proto boolean, routing string, length double, width double, thickness double, " + ", ".join(f"{c} double" for c in BUCKET_COLUMNS)


def order_row(row_id, day, backlog, w0, routing="R1"):
    cells = {c: "0" for c in BUCKET_COLUMNS} | {"backlog": backlog, "w0": w0}
    return dict(row_id=row_id, snapshot_at=dt.datetime(2026, 3, day), plant="ORVAL", material=1, sold_to="A", ship_to="B", sales_type="x",
                routing=routing, length=1.0, width=1.0, thickness=1.0, stock_free=0.0, **cells)


ORDER_SCHEMA = (
    "row_id bigint, snapshot_at timestamp, plant string, material bigint, sold_to string, ship_to string, sales_type string, routing string, "
    "length double, width double, thickness double, stock_free double, " + ", ".join(f"{c} string" for c in BUCKET_COLUMNS)
)


def test_export_changes(spark):
    rows = [
        order_row(9, 4, "99", "99"),  # two exports ago: not looked at
        order_row(1, 11, "5", "10"), order_row(2, 11, "1", "2"),
        order_row(1, 18, "4", "12"), order_row(1, 18, "4", "12"), order_row(3, 18, "0", "7"),
    ]
    got = comparisons.export_changes(spark.createDataFrame(rows, ORDER_SCHEMA), CFG).where("before <> 0 or after <> 0").collect()
    assert {r.week_start: tuple(r)[2:] for r in got} == {
        None: (6.0, 4.0, 0.0, 1.0, -1.0),
        dt.date(2026, 3, 9): (12.0, 0.0, 0.0, 2.0, -10.0),
        dt.date(2026, 3, 16): (0.0, 19.0, 7.0, 0.0, 12.0),
    }
    first = comparisons.export_changes(spark.createDataFrame(rows[:1], ORDER_SCHEMA), CFG).where("after <> 0").collect()
    assert [tuple(r)[2:] for r in first] == [(0.0, 99.0, 99.0, 0.0, 0.0)] * 2


def test_backlog_catch_up(spark):
    week = lambda n: MONDAY + dt.timedelta(days=7 * n)
    board = spark.createDataFrame([("R1", True, -1, 2.0), ("R1", False, -1, 4.0), ("R6", False, -1, -3.0)], "line string, is_proto boolean, bucket int, shifts double")
    summary = spark.createDataFrame([("R1", False, b, 5.0) for b in range(3)], "line string, is_proto boolean, bucket int, shifts double")
    planned = spark.createDataFrame(
        [("R1", week(0), 8.0), ("R1", week(1), 12.0), ("R1", week(2), 4.0), ("P3", week(3), 1.0), ("L1", week(20), 1.0)], "line string, week_start date, shifts double"
    )
    got = comparisons.backlog_catch_up(board, summary, planned, CFG).orderBy("line", "bucket").collect()
    assert [r.open_shifts for r in got if r.line == "R1"] == [3.0, 0.0] + [1.0] * 7
    assert {r.line for r in got} == {"R1", "R6", "P3"} and len(got) == 27
    assert all(r.open_shifts == 0 for r in got if r.line != "R1") and got[0].week_start == MONDAY


def demand(spark, rows):
    return spark.createDataFrame([(i, m, c, False, r, 1.0, 1.0, 1.0, *[1.0] * 10) for i, m, c, r in rows], DEMAND)


def run(i, articles, station, rate=1.0, day=dt.date(2025, 5, 1), client="A"):
    return (i, articles, client, 0, 1.0, 1.0, 1.0, station, rate, day)


def test_unknown_routings(spark):
    rows = demand(spark, [(1, 11, "A", "r1"), (2, 22, "A", None), (3, None, "A", "?"), (4, 11, "A", "R1"), (5, 33, "A", "?")])
    runs = [run(1, "11", "R6"), run(2, "11;22", "P3"), run(3, "x22", "LAS1"), run(4, "22 22", "LAS1"), run(5, "33", None)]
    got = comparisons.unknown_routings(rows, spark.createDataFrame(runs, RUNS), CFG).collect()
    assert {r.row_id: (r.tonnes, r.suggested_line, r.runs) for r in got} == {
        1: (10.0, "P3", 1), 2: (10.0, "LASS1,", 2), 3: (10.0, None, 0), 5: (10.0, None, 0),
    }


def test_match_backtest(spark):
    new = dt.date(2026, 1, 1)
    runs = [run(1, "11", "LAS1", 0.6), run(2, "22", "LAS1", 0.4), run(3, "11", "LAS1", 0.5, new), run(4, "22", "LAS1", 0.5, new), run(5, "11", "LAS1", 0.7, None)]
    got = comparisons.match_backtest(demand(spark, [(1, 11, "A", "?"), (2, 22, "A", "?")]), spark.createDataFrame(runs, RUNS), new, CFG).collect()
    found = {r.level: (r.articles, r.bias if r.bias is None else round(r.bias, 9), r.abs_error if r.abs_error is None else round(r.abs_error, 9)) for r in got}
    assert found == {0: (2, 0.0, 0.2), 1: (2, 0.0, 0.0), 2: (2, 0.0, 0.0), 3: (2, 0.0, 0.0), 4: (0, None, None)}


def test_reports_on_tables(spark, data_root):
    folder = f"{data_root}/odd"
    moved = catalog.export_changes(spark, folder)
    assert moved.where("abs(after - before - added + dropped - changed) > 1e-6").isEmpty() and not moved.isEmpty()
    known = [r for _, routings in CFG.weekly_lines for r in routings]
    rows = catalog.clean_demand(spark, folder)
    assert catalog.unknown_routing_report(spark, folder).count() == rows.count() - rows.where(rows.routing.isin(known)).count()
    assert catalog.match_backtest(spark, folder).count() == 5
    assert catalog.backlog_catch_up(spark, folder).where("open_shifts < 0").isEmpty()
