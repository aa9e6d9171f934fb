import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.operators import coverage, netting, planning
from plantload.operators.ranking import position_within

CFG = PlanConfig()
PROC = "row_id bigint, material bigint, line string, is_proto boolean, bucket int, tonnes double, shifts double"


def shares(spark, produced_kg, tonnes_by_bucket, cfg=CFG):
    rows = [(1, 1, "R1", False, b, t, t / 10) for b, t in tonnes_by_bucket]
    proc = spark.createDataFrame(rows, PROC)
    prod = spark.createDataFrame([(1, produced_kg)], "material bigint, net_kg double")
    out = netting.produced_share(proc, proc, prod, cfg)
    return {r.bucket: r.share for r in out.collect()}


def test_carry_netting_skips_unexceeded_buckets(spark):
    got = shares(spark, 8000.0, [(-1, 10.0), (0, 4.0), (1, 3.0), (2, 2.0)])
    assert got == {-1: 0.8, 0: 2.0, 1: 1.33, 2: 0.5}
    assert shares(spark, 10000.0, [(-1, 10.0), (0, 5.0)]) == {-1: 1.0, 0: 2.0}


def test_fifo_netting(spark):
    got = shares(spark, 8000.0, [(-1, 10.0), (0, 4.0), (1, 3.0), (2, 2.0)], PlanConfig(netting="fifo"))
    assert got == {-1: 0.8, 0: 0.0, 1: 0.0, 2: 0.0}


def test_net_load_and_rate(spark):
    rows = [(1, 75.0, 1.0, 10.0, 0.0, True), (2, 300.0, 2.0, 20.0, 50.0, True), (3, 30.0, 0.8, 5.0, 200.0, True),
            (4, 99.0, 9.0, 1.0, 0.0, False)]
    df = spark.createDataFrame(
        [("R1", False, 0, r, t, s, rate, min(100.0, max(0.0, p)), a) for r, t, s, rate, p, a in rows],
        "line string, is_proto boolean, bucket int, row_id bigint, tonnes double, shifts double, rate_tph double, pct double, active boolean",
    )
    net = netting.net_load(df).first()
    assert (net.tonnes, net.shifts) == (225.0, 2.0)
    avg = netting.net_avg_rate(df).first().avg_rate
    assert abs(avg - 40 / 3) < 1e-9


def test_overrides_latest_wins_and_off_breaks_ties(spark):
    ov = spark.createDataFrame(
        [(1, 0, True, dt.datetime(2026, 3, 1)), (1, 0, False, dt.datetime(2026, 3, 2)),
         (2, 0, True, dt.datetime(2026, 3, 2)), (2, 0, False, dt.datetime(2026, 3, 2)),
         (3, 0, None, dt.datetime(2026, 3, 2))],
        "row_id bigint, bucket int, active boolean, set_at timestamp_ntz",
    )
    got = {r.row_id: r.override for r in netting.latest_overrides(ov).collect()}
    assert got == {1: False, 2: False, 3: True}


def test_board_extra_and_laser(spark):
    net = spark.createDataFrame([("R1", False, 0, 225.0, 2.0)], "line string, is_proto boolean, bucket int, tonnes double, shifts double")
    extra = planning.extra_load(
        spark.createDataFrame([("R1", False, dt.date(2026, 3, 16), 15.0, 2.0), ("R1", False, dt.date(2026, 3, 9), 5.0, 1.0)],
                              "line string, is_proto boolean, week_start date, tonnes double, rate_tph double"),
        CFG,
    )
    laser = planning.laser_proto_load(
        spark.createDataFrame([(1, None, 3.0, 0.4), (2, None, 2.0, 0.0)], "item_id int, week_start date, tonnes double, rate_tph double"),
        CFG,
    )
    assert [(r.bucket, r.tonnes, r.shifts) for r in laser.collect()] == [(-1, 5.0, 1.0)]
    board = planning.load_board(net, net, extra, laser, PlanConfig(shift_divisor=0.8))
    got = {(r.line, r.bucket): (r.tonnes, r.shifts, r.week_start) for r in board.collect()}
    assert got[("R1", 0)] == (240.0, 3.75, dt.date(2026, 3, 16))
    assert got[("LASS1,", -1)] == (5.0, 1.25, None)


def test_coverage(spark):
    proc = spark.createDataFrame(
        [(1, "R1", 1, 10.0, 4.0), (2, "R1", 1, 10.0, 8.0), (3, "R1", 1, 0.0, 99.0)],
        "row_id bigint, line string, bucket int, tonnes double, stock_free double",
    )
    r = coverage.stock_coverage(proc, CFG).first()
    assert (r.pct, r.low) == (60.0, True)
    lines = spark.createDataFrame([(c, 1, p) for c, p in zip("ABCDE", [100.0, 50.0, 0.0, 80.0, 70.0])], "line string, bucket int, pct double")
    o = coverage.stock_coverage_overall(lines, CFG).first()
    assert (o.pct, o.low, o.mean_pct) == (75.0, True, 60.0)
    single = coverage.stock_coverage_overall(lines.where("line = 'A'"), CFG).first()
    assert (single.pct, single.low) == (None, False)


def test_calendar(spark):
    months = {r.month_start: r.tonnes for r in planning.monthly_forecast(
        spark.createDataFrame([(CFG.week_start(k), 100.0) for k in range(9)], "week_start date, total double"), CFG).collect()}
    assert months == {dt.date(2026, 3, 1): 240.0, dt.date(2026, 4, 1): 440.0, dt.date(2026, 5, 1): 120.0}
    weights = planning.week_month_weights(spark, CFG).groupBy("bucket").agg(F.sum("weight").alias("w")).collect()
    assert all(abs(r.w - 1.0) < 1e-12 for r in weights)
    late = PlanConfig(as_of=dt.date(2026, 12, 21))
    weeks = [r.iso_week for r in planning.week_calendar(spark, late).orderBy("bucket").collect()]
    assert weeks[:3] == [52, 53, 1]
    assert [r.month_start for r in planning.horizon_months(spark, late).collect()][:3] == [
        dt.date(2026, 12, 1), dt.date(2027, 1, 1), dt.date(2027, 2, 1)]


def test_roll_forward_is_keyed_by_date(spark):
    plan = spark.createDataFrame([("L1", CFG.week_start(k), float(k + 1)) for k in range(9)], "line string, week_start date, shifts double")
    moved = PlanConfig(as_of=dt.date(2026, 4, 1))
    got = {r.bucket: r.shifts for r in planning.roll_plan_forward(plan, moved).collect()}
    assert got == {k: float(k + 3) for k in range(7)}
    again = planning.roll_plan_forward(plan, moved).collect()
    assert sorted(again) == sorted(planning.roll_plan_forward(plan, moved).collect())


def test_position_within_matches_pandas(spark):
    rows = [("g" + str(i % 3), i, float((i * 7) % 5) / 2) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, row_id bigint, share double")
    got = position_within(df, ["g"], "share", "row_id", chunk=16).toPandas().sort_values("row_id")
    pdf = pd.DataFrame(rows, columns=["g", "row_id", "share"]).sort_values(["g", "share", "row_id"], ascending=[True, False, True])
    pdf["position"] = pdf.groupby("g").cumcount() + 1
    assert got["position"].tolist() == pdf.sort_values("row_id")["position"].tolist()
