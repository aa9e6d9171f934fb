"""Reports that set one export, week or period against another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.functions.numbers import decimal_sum
from plantload.operators import cleaning, history, matching, planning, rating
from plantload.operators.conversion import demand_total, shifts_of, unpivot_buckets


def export_changes(order_book: DataFrame, cfg: PlanConfig) -> DataFrame:
    """How demand moved from the previous export to the current one, per line and week.

    ``added`` and ``dropped`` are the tonnes of rows that only one export has,
    ``changed`` is what rows of both gained.  Weeks are those of each export's
    own calendar; the backlog has none.  So ``after - before = added - dropped
    + changed``.  Without a previous export everything is added.
    """
    latest = order_book.select(F.max("snapshot_at")).scalar()
    earlier = order_book.where(F.col("snapshot_at") < latest).select(F.max("snapshot_at")).scalar()
    both = order_book.where((F.col("snapshot_at") == latest) | (F.col("snapshot_at") == earlier))
    rows = cleaning.clean_exports(cleaning.distinct_rows(both), cfg)
    rows = rows.withColumns({
        "now": F.col("snapshot_at") == latest, "exports": F.count("*").over(Window.partitionBy("row_id")),
    })
    cells = unpivot_buckets(cleaning.map_routing_to_line(rows, cfg), ["line", "snapshot_at", "now", "exports"])
    monday = F.to_date(F.date_trunc("week", "snapshot_at"))
    week = F.when(F.col("bucket") >= 0, F.date_add(monday, F.col("bucket") * 7))
    now, alone, t = F.col("now"), F.col("exports") == 1, F.col("tonnes")
    total = lambda amount: decimal_sum(F.coalesce(amount, F.lit(0.0)))
    return cells.groupBy("line", week.alias("week_start")).agg(
        total(F.when(~now, t)).alias("before"),
        total(F.when(now, t)).alias("after"),
        total(F.when(now & alone, t)).alias("added"),
        total(F.when(~now & alone, t)).alias("dropped"),
        total(F.when(~alone, F.when(now, t).otherwise(-t))).alias("changed"),
    )


def backlog_catch_up(board: DataFrame, summary: DataFrame, planned: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Shifts still open at the end of each week, per line.

    The first week starts with the board's backlog.  Every week adds what
    demand requires and takes off what is planned; shifts left unused do not
    help later weeks.  What is open is thus the running balance less its
    lowest point below zero so far.
    """
    gap = planning.shift_gap(planned, summary, cfg).select("line", "bucket", "gap")
    start = board.groupBy("line").agg(decimal_sum(F.when(F.col("bucket") == -1, F.col("shifts"))).alias("backlog"))
    lines = board.select("line").union(planning.roll_plan_forward(planned, cfg).select("line")).where("line is not null").distinct()
    weeks = lines.join(start, "line", "left").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(8))))
    so_far = Window.partitionBy("line").orderBy("bucket")
    begin = F.greatest(F.coalesce("backlog", F.lit(0.0)), F.lit(0.0))
    balance = weeks.join(gap, ["line", "bucket"], "left").withColumn("balance", begin - F.sum(F.coalesce("gap", F.lit(0.0))).over(so_far))
    lowest = F.least(F.min("balance").over(so_far), F.lit(0.0))
    return balance.select(
        "line", "bucket", planning.bucket_start(F.col("bucket"), cfg).alias("week_start"), (F.col("balance") - lowest).alias("open_shifts")
    )


def unknown_routings(demand: DataFrame, runs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Demand rows whose routing no line lists, with the line that mostly made the article.

    ``runs`` counts the runs that name the article at that line's station; of
    stations with equally many the first by name is taken.  Articles never
    made have no suggestion.
    """
    known = [routing for _, routings in cfg.weekly_lines for routing in routings]
    lost = demand.where(~F.coalesce(F.col("routing").isin(known), F.lit(False)))
    lost = lost.select("row_id", "routing", "material", demand_total().alias("tonnes"))
    made = runs.where("station is not null and articles is not null").groupBy("articles", "station").agg(F.count("*").alias("n"))
    keys = lost.select("material", F.col("material").cast("string").alias("k")).where("material is not null").distinct()
    bridge = matching.containment_bridge(keys, made.select(F.col("articles").alias("t")), matching.NUMBER_RUN)
    per_station = (
        keys.join(bridge, "k").join(made, F.col("t") == F.col("articles")).groupBy("material", "station").agg(F.sum("n").alias("n"))
    )
    best = per_station.groupBy("material").agg(F.min(F.struct((-F.col("n")).alias("n"), "station")).alias("best"))
    line = F.when(F.col("best.station") == cfg.laser_station, planning.LASER_LINE).otherwise(F.col("best.station"))
    return lost.join(best, "material", "left").select(
        "row_id", "routing", "material", "tonnes", line.alias("suggested_line"), F.coalesce(-F.col("best.n"), F.lit(0)).cast("bigint").alias("runs")
    )


def match_backtest(demand: DataFrame, runs: DataFrame, since: dt.date, cfg: PlanConfig) -> DataFrame:
    """How far each match level's rate, from runs before ``since``, is off the rate measured from then on.

    Every level is judged by itself, also where a lower one would win.
    ``bias`` is the mean relative error, ``abs_error`` the mean of its size;
    both are null for a level that rates no article made since.
    """
    dated = runs.where("rate_tph is not null and run_date is not null")
    before, after = (
        rating.match_inputs(demand, history.trim_percentile(dated.where(part), cfg), cfg)
        for part in (F.col("run_date") < F.lit(since), F.col("run_date") >= F.lit(since))
    )
    actual = matching.level_article(after).select("material", matching.mean_rate().alias("actual")).where("actual > 0")
    levels = (matching.level_article, matching.level_client_dims, matching.level_client_thickness, matching.level_client)
    rates = matching.level_line_default(before).select(F.lit(4).alias("level"), "material", "rate_tph")
    for level, stats in enumerate(levels):
        rates = rates.unionByName(stats(before).select(F.lit(level).alias("level"), "material", matching.mean_rate().alias("rate_tph")))
    error = (F.col("rate_tph") - F.col("actual")) / F.col("actual")
    found = rates.where("rate_tph is not null").join(actual, "material").groupBy("level").agg(
        F.count("*").alias("articles"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("abs_error")
    )
    every = demand.sparkSession.range(5).select(F.col("id").cast("int").alias("level"))
    return every.join(found, "level", "left").select("level", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"), "bias", "abs_error")


def outdated_rates(demand: DataFrame, saved: DataFrame, fresh: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Saved rates that a fresh match no longer gives, and the shifts that they misstate.

    ``saved`` and ``fresh`` are match results by article.  An article counts if its rates differ or
    only one is missing; shifts are those of all its demand at each rate.
    """
    old = saved.select("material", F.col("level").alias("saved_level"), F.col("rate_tph").alias("saved_rate"))
    new = fresh.select("material", F.col("level").alias("fresh_level"), F.col("rate_tph").alias("fresh_rate"))
    changed = old.join(new, "material").where(~F.col("saved_rate").eqNullSafe(F.col("fresh_rate")))
    cells = unpivot_buckets(demand.join(changed, "material"), changed.columns)
    shifts = lambda rate: decimal_sum(shifts_of(F.col("tonnes"), F.col(rate), cfg))
    found = cells.groupBy(*changed.columns).agg(shifts("saved_rate").alias("saved_shifts"), shifts("fresh_rate").alias("fresh_shifts"))
    return found.withColumn("misstated", F.col("saved_shifts") - F.col("fresh_shifts"))
