"""Deliveries, the month, saved rates, run context and the order-line history on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from plantload.config import BUCKET_COLUMNS, PlanConfig
from plantload.operators import comparisons, history, order_history, outlook
from plantload.sources import scan_history
from plantload.sources.tables import SCHEMAS

CFG = PlanConfig()
MONDAY = CFG.week0


def test_deliveries_follow_the_planned_shifts(spark):
    rows = [  # two lines, of which one starts with extra work; the last rows are not open
        (1, -1, "a", "R1", 10.0, 2.0, 0.0, True), (2, 0, "b", "R1", 10.0, 6.0, 50.0, True), (3, 1, "c", "R1", 10.0, 1.0, 0.0, True),
        (4, 0, "d", "L1", 5.0, 1.0, 0.0, True), (5, 8, "e", "L1", 5.0, 90.0, 0.0, True), (6, 0, "f", "X", 5.0, 1.0, 0.0, True),
        (7, 0, "g", "R1", 5.0, 9.0, 100.0, True), (8, 0, "h", "R1", 5.0, 9.0, 0.0, False), (9, 0, "i", None, 5.0, 9.0, 0.0, True),
    ]
    netted = spark.createDataFrame(rows, "row_id bigint, bucket int, sold_to string, line string, tonnes double, shifts double, pct double, active boolean")
    extra = spark.createDataFrame([("L1", 0, 3.5), ("L1", 1, None)], "line string, bucket int, shifts double")
    laser = spark.createDataFrame([(-1, 1.0)], "bucket int, shifts double")
    gap = spark.createDataFrame([("R1", 0, 4.0), ("R1", 1, 4.0), ("L1", 0, 4.0), ("L1", 2, 4.0)], "line string, bucket int, planned_shifts double")
    got = {r.row_id: (r.open_tonnes, r.made_week, r.weeks_late) for r in outlook.delivery_forecast(netted, extra, laser, gap, CFG).collect()}
    week = lambda n: MONDAY + dt.timedelta(days=7 * n)
    assert got == {
        1: (10.0, week(0), 1), 2: (5.0, week(1), 1), 3: (10.0, week(1), 0),
        4: (5.0, week(2), 2), 5: (5.0, None, None), 6: (5.0, None, None),
    }


def run(run_id, station, day, fraction="0,25", tonnes=1.0, articles="x"):
    return (run_id, articles, "c", 0, None, None, None, station, 1.0, day, fraction, tonnes, 1.0)


def test_month_adds_what_is_made_and_to_make(spark):
    at = lambda day: dt.datetime(2026, *day)
    runs = [run(1, "R1", at((3, 1)), tonnes=50.0), run(2, "R1", at((2, 28))), run(3, "R1", at((3, 18))), run(4, "LAS1", at((3, 17)), tonnes=float("nan")), run(5, None, at((3, 2)))]
    board = spark.createDataFrame([("R1", b % 2 == 0, b, 100.0) for b in range(-1, 9)] + [("P3", True, -1, 7.0)], "line string, is_proto boolean, bucket int, tonnes double")
    got = {r.line: (r.made, r.to_make, r.total) for r in outlook.month_outlook(spark.createDataFrame(runs, SCHEMAS["run_history"]), board, CFG).collect()}
    assert got == {"R1": (50.0, 240.0, 290.0), "LASS1,": (0.0, 0.0, 0.0), "P3": (0.0, 0.0, 0.0)}


def test_outdated_rates_count_the_shifts_they_misstate(spark):
    demand = spark.createDataFrame([(m, *([75.0] + [0.0] * 9)) for m in (1, 2, 3, 4)], "material bigint, " + ", ".join(f"{c} double" for c in BUCKET_COLUMNS))
    schema = "material bigint, level int, rate_tph double"
    saved = spark.createDataFrame([(1, 3, 10.0), (2, 0, 5.0), (3, -1, None), (5, 0, 1.0)], schema)
    fresh = spark.createDataFrame([(1, 0, 20.0), (2, 1, 5.0), (3, 0, 10.0), (4, 0, 1.0)], schema)
    got = sorted(map(tuple, comparisons.outdated_rates(demand, saved, fresh, CFG).collect()))
    assert got == [(1, 3, 10.0, 0, 20.0, 1.0, 0.5, 0.5), (3, -1, None, 0, 10.0, None, 1.0, None)]


def test_run_context_follows_each_station(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    runs = [run(5, "R1", day(9), "0,5", articles="a"), run(2, "R1", day(2), "0,1", articles="a"), run(3, "R1", day(2), "0,1", articles=None), run(4, "R1", None), run(6, None, day(2)), run(1, "P3", day(2), "0,9")]
    got = {r.run_id: tuple(r)[2:] for r in history.run_context(scan_history(spark.createDataFrame(runs, SCHEMAS["run_history"]))).collect()}
    assert got == {
        2: ("morning", None, None, None, 1), 3: ("morning", 2, "a", None, 2), 5: ("afternoon", 3, None, None, 1),
        1: ("afternoon", None, None, None, 1), 4: (None,) * 5, 6: ("morning", None, None, None, None),
    }


def test_order_history_restores_every_export(spark, scratch):
    at = [dt.datetime(2026, 3, d, 5) for d in range(1, 6)]
    held = {1: "aaaaa", 2: "ab ab", 3: " c c ", 4: "  dd ", 5: "e"}  # the value of each line in each export
    names = [c.split()[0] for c in SCHEMAS["order_book"].split(", ")]
    value = lambda row, t, text: tuple({"row_id": row, "snapshot_at": t, "loaded_at": at[4], "plant": text, "width": float("nan")}.get(n) for n in names)
    rows = [value(row, t, text) for row, texts in held.items() for t, text in zip(at, texts) if text != " "]
    book = spark.createDataFrame(rows + rows[:3], SCHEMAS["order_book"])
    facts = lambda df: sorted((r.row_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.plant) for r in df.collect())
    want = [
        (1, 1, None, "a"), (2, 1, 2, "a"), (2, 2, 3, "b"), (2, 4, 5, "a"), (2, 5, None, "b"),
        (3, 2, 3, "c"), (3, 4, 5, "c"), (4, 3, 5, "d"), (5, 1, 2, "e"),
    ]
    assert facts(order_history.line_history(book)) == want
    late = (F.col("row_id") == 2) & (F.dayofmonth("snapshot_at") == 2)
    for part in (book.where(F.dayofmonth("snapshot_at").isin(1, 2, 3) & ~late), book.where(F.dayofmonth("snapshot_at") > 3), book.where(late), book.limit(0)):
        saved = order_history.extend_history(part, f"{scratch}/history")
    assert facts(saved) == want
    assert {(r.row_id, r.plant) for r in order_history.book_at(saved, F.lit(at[3])).collect()} == {(1, "a"), (2, "a"), (3, "c"), (4, "d")}
