"""What the plan means for deliveries and for the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.functions.numbers import decimal_sum, nan_to_null
from plantload.operators import planning
from plantload.operators.work_orders import queue_position_hours

#: Shifts by which a week may fall short and still finish an order.
SHORTFALL = 1e-6


def delivery_forecast(netted: DataFrame, extra: DataFrame, laser: DataFrame, gap: DataFrame, cfg: PlanConfig) -> DataFrame:
    """In which week each open order gets made with the planned shifts, and how many weeks late that is.

    A line works through its open orders by bucket, the backlog first, then by row.  In each
    bucket the planners' extra tonnes and laser items come first.  An order is made in the first
    week by whose end the shifts planned so far cover all work up to and including it.
    """
    left = 1 - F.col("pct") / 100
    orders = netted.where(F.col("active") & F.col("line").isNotNull()).select(
        "row_id", "bucket", "sold_to", "line", (F.col("tonnes") * left).alias("open_tonnes"), (F.col("shifts") * left).alias("hours")
    ).where(F.col("open_tonnes") > 0)
    # the place of an order within its line and bucket
    queued = queue_position_hours(orders.withColumnRenamed("line", "_line").withColumn("line", F.struct("_line", "bucket"))).drop("line").withColumnRenamed("_line", "line")
    first = extra.select("line", "bucket", "shifts").unionByName(laser.select(F.lit(planning.LASER_LINE).alias("line"), "bucket", "shifts"))
    first = first.groupBy("line", "bucket").agg(decimal_sum(F.coalesce("shifts", F.lit(0.0))).alias("first"))
    work = orders.groupBy("line", "bucket").agg(decimal_sum(F.col("hours")).alias("work")).join(first, ["line", "bucket"], "full_outer")
    work = work.na.fill(0.0, ["first", "work"])
    earlier = Window.partitionBy("line").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("first") + F.col("work")).over(earlier), F.lit(0.0)) + F.col("first")
    so_far = Window.partitionBy("line").orderBy("bucket")
    planned = gap.select("line", "bucket", F.sum("planned_shifts").over(so_far).alias("capacity"))
    weeks = planned.groupBy("line").agg(F.array_sort(F.collect_list(F.struct("bucket", "capacity"))).alias("weeks"))  # nine at most
    ends = queued.join(work.select("line", "bucket", before.alias("before")), ["line", "bucket"]).join(weeks, "line", "left")
    ends = ends.withColumn("end", F.col("before") + F.col("hours_before") + F.col("hours"))
    made = F.get(F.filter("weeks", lambda w: w["capacity"] >= F.col("end") - SHORTFALL), F.lit(0))["bucket"]
    return ends.withColumn("made", made).select(
        "row_id", "bucket", "sold_to", "line", "open_tonnes", planning.bucket_start(F.col("made"), cfg).alias("made_week"),
        F.when(F.col("made").isNotNull(), F.greatest(F.col("made") - F.col("bucket"), F.lit(0))).alias("weeks_late"),
    )


def month_outlook(runs: DataFrame, board: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Tonnes each line has made since the first of the month, and those still to make by its end.

    A week at the end of the month counts by its weekdays in it; the current week counts whole, as
    its load is already net of output.  The backlog has no week and is left out.
    """
    month = cfg.as_of.replace(day=1)
    line = F.when(F.col("station") == cfg.laser_station, planning.LASER_LINE).otherwise(F.col("station"))
    done = runs.where(F.col("station").isNotNull() & (F.col("run_date") >= F.lit(month)) & (F.col("run_date") < F.lit(cfg.as_of)))
    made = done.groupBy(line.alias("line")).agg(decimal_sum(F.coalesce(nan_to_null("tonnes"), F.lit(0.0))).alias("made"))
    weights = planning.week_month_weights(board.sparkSession, cfg, 9).where(F.col("month_start") == F.lit(month))
    share = F.when(F.col("bucket") == 0, 1.0).otherwise(F.coalesce("weight", F.lit(0.0)))
    ahead = board.where(F.col("line").isNotNull()).join(F.broadcast(weights.select("bucket", "weight")), "bucket", "left")
    to_make = ahead.groupBy("line").agg(decimal_sum(F.when(F.col("bucket") >= 0, F.col("tonnes") * share).otherwise(0.0)).alias("to_make"))
    both = made.join(to_make, "line", "full_outer").na.fill(0.0, ["made", "to_make"])
    return both.select("line", "made", "to_make", (F.col("made") + F.col("to_make")).alias("total"))
