"""Planner inputs, the load board and its roll-up, and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.functions.numbers import decimal_sum
from plantload.sources.plan_grid import plan_grid, scan_plan_grid

KEY = ("line", "is_proto", "bucket")
LASER_LINE = "LASS1,"

#: What names a row in each of the planners' grids, and the types of these columns.
GRID_KEYS = {"shifts": ("line",), "extra": ("line", "is_proto", "rate_tph"), "laser": ("item_id", "rate_tph")}
GRID_COLUMNS = {"line": "string", "is_proto": "boolean", "item_id": "int", "rate_tph": "double"}


def week_bucket(week_start: Column, cfg: PlanConfig, weeks: int = 9) -> Column:
    """The bucket 0..weeks-1 of a week's Monday; null for other dates."""
    days = F.datediff(week_start, F.lit(cfg.week0))
    return F.when((days % 7 == 0) & days.between(0, 7 * (weeks - 1)), (days / 7).cast("int"))


def bucket_start(bucket: Column, cfg: PlanConfig) -> Column:
    """Monday of a bucket; null for the backlog."""
    return F.when(bucket >= 0, F.date_add(F.lit(cfg.week0), (bucket * 7).cast("int")))


def week_calendar(spark: SparkSession, cfg: PlanConfig, weeks: int = 9) -> DataFrame:
    """Buckets 0..weeks-1 with ISO week, label, Monday and Sunday."""
    b = F.col("id").cast("int")
    monday = F.date_add(F.lit(cfg.week0), b * 7)
    return spark.range(weeks).select(
        b.alias("bucket"),
        monday.alias("week_start"),
        F.date_add(monday, 6).alias("week_end"),
        F.weekofyear(monday).alias("iso_week"),
        F.concat(F.lit("W"), F.weekofyear(monday).cast("string")).alias("label"),
    )


def week_month_weights(spark: SparkSession, cfg: PlanConfig, weeks: int = 8) -> DataFrame:
    """Share of each week's five weekdays that falls in each month."""
    cal = week_calendar(spark, cfg, weeks)
    days = cal.select("bucket", "week_start", F.explode(F.sequence("week_start", F.date_add("week_start", 4))).alias("day"))
    return days.groupBy("bucket", "week_start", F.trunc("day", "month").alias("month_start")).agg(
        (F.count("*") / 5.0).alias("weight")
    )


def horizon_months(spark: SparkSession, cfg: PlanConfig, weeks: int = 8) -> DataFrame:
    """The distinct months the horizon touches, in calendar order."""
    return week_month_weights(spark, cfg, weeks).select("month_start").distinct().orderBy("month_start")


def roll_plan_forward(planned: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Planner rows re-keyed to buckets by date; elapsed and far weeks drop."""
    b = week_bucket(F.col("week_start"), cfg)
    return planned.select("line", "week_start", b.alias("bucket"), "shifts").where(F.col("bucket").isNotNull())


def carry_inputs(grids: dict[str, DataFrame], anchor: dt.date, cfg: PlanConfig) -> DataFrame:
    """Last week's hand-filled grids carried to this week: one row per filled cell still ahead.

    ``grids`` holds a week grid for each kind of ``GRID_KEYS``, whose column ``w0``
    is the week of ``anchor``.  Cells keep their date and get the bucket it has
    now, so elapsed weeks and those beyond the horizon drop out; backlog stays.
    :func:`carried_grid` lays the rows out again for the next week.
    """
    out = None
    for kind, grid in grids.items():
        cells = scan_plan_grid(grid, list(GRID_KEYS[kind]), anchor, "amount", keep_blank=False)
        bucket = F.when(F.col("week_start").isNull(), F.lit(-1)).otherwise(week_bucket(F.col("week_start"), cfg))
        own = [(F.col(c) if c in GRID_KEYS[kind] else F.lit(None)).cast(t).alias(c) for c, t in GRID_COLUMNS.items()]
        rows = cells.select(F.lit(kind).alias("kind"), *own, bucket.alias("bucket"), "week_start", "amount")
        out = rows if out is None else out.unionByName(rows)
    return out.where(F.col("bucket").isNotNull())


def carried_grid(carried: DataFrame, kind: str, cfg: PlanConfig) -> DataFrame:
    """This week's grid of one kind from carried rows; its column ``w0`` is the current week."""
    return plan_grid(carried.where(F.col("kind") == kind), list(GRID_KEYS[kind]), cfg.week0, "amount")


def shift_gap(planned: DataFrame, summary: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Planned shifts against the gross shifts that demand requires, per line and week.

    ``gap`` is planned minus required; ``status`` says whether the line is
    ahead, behind or on plan.  Lines with plans but no demand, and demand
    without plans, both appear; the backlog has no week and is left out.
    """
    have = roll_plan_forward(planned, cfg).groupBy("line", "bucket").agg(decimal_sum(F.col("shifts")).alias("have"))
    need = summary.where(F.col("bucket") >= 0).groupBy("line", "bucket").agg(decimal_sum(F.col("shifts")).alias("need"))
    p, r = F.coalesce("have", F.lit(0.0)), F.coalesce("need", F.lit(0.0))
    status = F.when(p - r > 1e-9, "ahead").when(p - r < -1e-9, "behind").otherwise("on plan")
    return have.join(need, ["line", "bucket"], "full_outer").select(
        "line", "bucket", bucket_start(F.col("bucket"), cfg).alias("week_start"),
        p.alias("planned_shifts"), r.alias("required_shifts"), (p - r).alias("gap"), status.alias("status"),
    )


def extra_load(extra: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Planner's extra tonnes and shifts per line, flag and week (never backlog)."""
    rows = extra.withColumn("bucket", week_bucket(F.col("week_start"), cfg)).where(F.col("bucket").isNotNull())
    good = F.col("rate_tph") > 0
    return rows.groupBy(*KEY).agg(
        decimal_sum(F.col("tonnes")).alias("tonnes"),
        decimal_sum(F.when(good, F.col("tonnes") / F.col("rate_tph") / cfg.hours_per_shift)).alias("shifts"),
        F.count_if(~F.coalesce(good, F.lit(False))).alias("bad_rate_rows"),
    )


def laser_proto_load(items: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Laser prototype items per bucket; an item without a week is backlog."""
    b = F.when(F.col("week_start").isNull(), F.lit(-1)).otherwise(week_bucket(F.col("week_start"), cfg))
    rows = items.withColumn("bucket", b).where(F.col("bucket").isNotNull())
    shifts = F.when(F.col("rate_tph") > 0, F.col("tonnes") / F.col("rate_tph") / cfg.hours_per_shift).otherwise(0.0)
    return rows.groupBy("bucket").agg(
        decimal_sum(F.col("tonnes")).alias("tonnes"), decimal_sum(shifts).alias("shifts")
    )


def load_board(net: DataFrame, summary: DataFrame, extra: DataFrame, laser: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Net demand plus extra tonnes plus laser items per line, flag and week.

    The net term of a measure is dropped where the gross sum of that measure
    is 0 or absent.  Shifts, not tonnes, are divided by ``shift_divisor``.
    """
    gross = summary.select(*KEY, F.col("tonnes").alias("g_t"), F.col("shifts").alias("g_s"))
    n = net.join(gross, list(KEY), "left").select(
        *KEY,
        F.when(F.coalesce(F.col("g_t"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("tonnes")).alias("t"),
        F.when(F.coalesce(F.col("g_s"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("shifts")).alias("s"),
    )
    e = extra.select(*KEY, F.col("tonnes").alias("t"), F.coalesce(F.col("shifts"), F.lit(0.0)).alias("s"))
    lz = laser.select(
        F.lit(LASER_LINE).alias("line"), F.lit(True).alias("is_proto"), "bucket",
        F.col("tonnes").alias("t"), F.col("shifts").alias("s"),
    )
    terms = n.unionByName(e).unionByName(lz)
    board = terms.groupBy(*KEY).agg(
        decimal_sum(F.col("t")).alias("tonnes"), decimal_sum(F.col("s")).alias("shifts")
    )
    return board.select(
        *KEY,
        bucket_start(F.col("bucket"), cfg).alias("week_start"),
        "tonnes",
        (F.col("shifts") / F.lit(cfg.shift_divisor)).alias("shifts"),
    )


def load_rollup(board: DataFrame) -> DataFrame:
    """Board rows, a subtotal per line and a grand total, for each bucket."""
    agg = board.rollup("bucket", "line", "is_proto").agg(
        decimal_sum(F.col("tonnes")).alias("tonnes"),
        decimal_sum(F.col("shifts")).alias("shifts"),
        F.grouping_id().alias("gid"),
    )
    kind = F.when(F.col("gid") == 0, "row").when(F.col("gid") == 1, "line").when(F.col("gid") == 3, "total")
    return agg.where(F.col("gid").isin(0, 1, 3)).select(
        kind.alias("kind"), "line", "is_proto", "bucket", "tonnes", "shifts"
    )


def monthly_forecast(weekly_totals: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Weekly totals of weeks 0..7 spread over months by weekday shares."""
    weights = F.broadcast(week_month_weights(weekly_totals.sparkSession, cfg, 8))
    spread = weekly_totals.join(weights, "week_start")
    return spread.groupBy("month_start").agg(decimal_sum(F.col("total") * F.col("weight")).alias("tonnes"))
