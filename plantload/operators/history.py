"""Cleaning of the run history: the laser cap and the percentile trim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantload.config import PlanConfig
from plantload.functions import run_timestamp
from plantload.session import reused

#: Chunks into which a group's distinct values are split for ranking.
CHUNKS = 100
#: Stations whose thresholds fit into a filter.
FEW_STATIONS = 100


def cap_laser_rate(runs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Drops laser runs above the plausible rate; null rates and stations stay."""
    over = (F.col("station") == cfg.laser_station) & (F.col("rate_tph") > cfg.laser_rate_cap)
    return runs.where(~F.coalesce(over, F.lit(False)))


def exact_quantile(df: DataFrame, group: str, value: str, q: float, accuracy: int = 10000) -> DataFrame:
    """Exact linearly interpolated ``q`` quantile of ``value`` per ``group``.

    Returns ``group`` and ``threshold``: the value at position ``q * (n - 1)``
    of the group's ascending non-null values, interpolated between the two
    neighbours.

    The rows are read once, to count them per group and value.  A group can
    have any number of values, so these are split into chunks at the values
    that a sketch gives; chunk totals tell in which chunks the two ranks lie,
    and only the values of those are ranked.
    """
    counts = reused(
        df.select(F.col(group).alias("g"), F.col(value).alias("v"))
        .where(F.col("g").isNotNull() & F.col("v").isNotNull())
        .groupBy("g", "v")
        .agg(F.count("*").alias("n"))
    )
    pos = (F.sum("n") - 1) * F.lit(q)
    # written, so that its size is known and the many values are not sent to the task of the few groups
    groups = reused(counts.groupBy("g").agg(
        F.percentile_approx("v", [i / CHUNKS for i in range(1, CHUNKS)], accuracy).alias("edges"), pos.alias("pos")
    ))
    placed = counts.join(groups, "g").select(
        "g", "v", "n", "pos", F.size(F.filter("edges", lambda edge: edge < F.col("v"))).alias("chunk")
    )
    by_chunk = Window.partitionBy("g").orderBy("chunk")
    totals = placed.groupBy("g", "pos", "chunk").agg(F.sum("n").alias("n"))
    totals = totals.select("g", "chunk", "n", (F.sum("n").over(by_chunk) - F.col("n")).alias("before"), F.floor("pos").alias("lo"), F.ceil("pos").alias("hi"))
    needed = totals.where("before <= hi and before + n > lo").drop("n")
    by_value = Window.partitionBy("g", "chunk").orderBy("v")
    after = F.col("before") + F.sum("n").over(by_value)
    ranked = placed.join(needed, ["g", "chunk"]).select("g", "v", "pos", "lo", "hi", after.alias("after"), (after - F.col("n")).alias("first"))
    at = lambda rank: F.min(F.when((F.col("first") <= F.col(rank)) & (F.col(rank) < F.col("after")), F.col("v")))
    hits = ranked.groupBy("g", "pos", "lo").agg(at("lo").alias("v_lo"), at("hi").alias("v_hi"))
    threshold = F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    )
    return hits.select(F.col("g").alias(group), threshold.alias("threshold"))


def trim_percentile(runs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Capped runs without those above their station's quantile rate.

    Laser runs, null stations and null rates are never trimmed; ``threshold``
    is the station's quantile, null where none applies.  Thresholds of up to
    ``FEW_STATIONS`` stations become part of the scan's filter, so the history
    is neither shuffled nor written; more are joined.
    """
    capped = cap_laser_rate(runs, cfg)
    stations = capped.where(F.col("station") != cfg.laser_station)
    thresholds = exact_quantile(stations, "station", "rate_tph", cfg.trim_quantile, cfg.quantile_accuracy)
    few = thresholds.limit(FEW_STATIONS + 1).collect()
    if len(few) > FEW_STATIONS:
        joined = capped.join(thresholds, "station", "left")
    else:
        known = F.lit(None).cast("double")
        for row in few:
            known = F.when(F.col("station") == row.station, F.lit(row.threshold)).otherwise(known)
        joined = capped.withColumn("threshold", known)
    over = F.coalesce(F.col("rate_tph") > F.col("threshold"), F.lit(False))
    return joined.where(~over).select(*runs.columns, "threshold")


def run_context(runs: DataFrame) -> DataFrame:
    """Under which conditions each run was made: half of the day, the run before, and its place in the day.

    Runs of a station follow each other by time, then by id.  They are ordered day by day, and
    each day's first run looks up the last one of the station's day before, so no task orders all
    runs of a station.  Runs without a time or a station have no neighbours.
    """
    timed = runs.select("run_id", "articles", "station", run_timestamp(F.col("run_date"), F.col("day_fraction")).alias("run_time"))
    timed = timed.withColumn("day", F.to_date("run_time"))
    placed = timed.where(F.col("run_time").isNotNull() & F.col("station").isNotNull())
    run, day = F.struct("run_time", "run_id", "articles"), ["station", "day"]
    last = placed.groupBy(*day).agg(F.max(run).alias("last"))
    before = last.select(*day, F.lag("last").over(Window.partitionBy("station").orderBy("day")).alias("day_before"))
    order = Window.partitionBy(*day).orderBy("run_time", "run_id")
    placed = placed.select("*", F.lag(run).over(order).alias("same_day"), F.row_number().over(order).cast("bigint").alias("place")).join(before, day)
    previous = F.coalesce("same_day", "day_before")
    half = F.when(F.hour("run_time") < 12, "morning").when(F.col("run_time").isNotNull(), "afternoon").alias("half_day")
    found = placed.select(
        "run_id", "run_time", half, previous["run_id"].alias("previous_run_id"), previous["articles"].alias("previous_articles"),
        (previous["articles"] == F.col("articles")).alias("same_articles"), "place",
    )
    alone = timed.where(F.col("run_time").isNull() | F.col("station").isNull()).select("run_id", "run_time", half)
    return found.unionByName(alone, allowMissingColumns=True)
