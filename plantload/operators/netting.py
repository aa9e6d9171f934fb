"""Netting demand against what is already produced.

Output is credited per article: first against the backlog, then week by
week.  The per-article bucket totals are at most ten values, so the fold over
earlier buckets runs as an array ``aggregate`` on one row per article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.functions import clamp_percent, r2
from plantload.functions.numbers import decimal_sum


def produced_by_article(materials: DataFrame, production: DataFrame) -> DataFrame:
    """Tonnes already produced per article of ``materials``; 0 where none."""
    made = production.groupBy("material").agg((decimal_sum(F.col("net_kg")) / 1000.0).alias("made"))
    return materials.select("material").distinct().join(made, "material", "left").select(
        "material", F.coalesce(F.col("made"), F.lit(0.0)).alias("produced_t")
    )


def remaining_by_bucket(processed: DataFrame, produced: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per article: ``left``, the output still to credit before each bucket.

    ``left[0]`` is for the backlog, ``left[k + 1]`` for week ``k``.  With
    ``carry`` netting a bucket is subtracted only if output still exceeds it
    afterwards; with ``fifo`` output is used up bucket by bucket, never below
    zero.
    """
    totals = processed.groupBy("material", "bucket").agg(decimal_sum(F.col("tonnes")).alias("t"))
    per_article = totals.groupBy("material").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "t"))).alias("ts")
    ).join(produced, "material", "left")
    p = F.coalesce(F.col("produced_t"), F.lit(0.0))
    start = F.struct(p.alias("left"), F.array(p).alias("lefts"))

    def step(acc, x):
        after = acc["left"] - x["t"]
        if cfg.netting == "carry":
            nxt = F.when(after > 0, after).otherwise(acc["left"])
        else:
            nxt = F.greatest(after, F.lit(0.0))
        return F.struct(nxt.alias("left"), F.array_append(acc["lefts"], nxt).alias("lefts"))

    folded = F.aggregate(F.col("ts"), start, step)
    return per_article.select("material", folded["lefts"].alias("left"))


def produced_share(detail: DataFrame, processed: DataFrame, production: DataFrame, cfg: PlanConfig) -> DataFrame:
    """``detail`` with ``share`` of its bucket already produced and ``pct``.

    ``share = r2(left / tonnes)``, 0 when tonnes is 0, floored at 0 but not
    capped; ``pct`` is the share as a percentage clamped to 0..100.
    """
    produced = produced_by_article(processed, production)
    left = remaining_by_bucket(processed, produced, cfg)
    joined = detail.join(left, "material", "left")
    credit = F.element_at(F.col("left"), (F.col("bucket") + 2).cast("int"))
    share = F.when(F.col("tonnes") == 0, F.lit(0.0)).otherwise(
        F.greatest(r2(F.try_divide(credit, F.col("tonnes"))), F.lit(0.0))
    )
    return joined.withColumn("share", share).drop("left").withColumn("pct", clamp_percent(F.col("share")))


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """The planner's last switch per ``(row_id, bucket)``.

    The latest ``set_at`` wins; at a tie "off" wins; a null switch counts as
    on.  ``max`` of a struct is a partial aggregate.
    """
    off = ~F.coalesce(F.col("active"), F.lit(True))
    last = overrides.groupBy("row_id", "bucket").agg(F.max(F.struct("set_at", off.alias("off"))).alias("m"))
    return last.select("row_id", "bucket", (~F.col("m.off")).alias("override"))


def apply_overrides(detail: DataFrame, overrides: DataFrame) -> DataFrame:
    """``active`` from the planner's switches; rows without one stay on."""
    joined = detail.join(latest_overrides(overrides), ["row_id", "bucket"], "left")
    return joined.withColumn("active", F.coalesce(F.col("override"), F.lit(True))).drop("override")


GROUP = ("line", "is_proto", "bucket")


def net_load(detail: DataFrame) -> DataFrame:
    """Remaining tonnes and shifts per line, flag and bucket over active rows."""
    remaining = 1.0 - F.col("pct") / 100.0

    def net(c: str):
        return decimal_sum(F.when(F.col("active"), F.col(c) * remaining).otherwise(F.lit(0.0)))

    return detail.groupBy(*GROUP).agg(net("tonnes").alias("tonnes"), net("shifts").alias("shifts"))


def net_avg_rate(detail: DataFrame) -> DataFrame:
    """Mean rate per group weighted by the remaining share of active rows."""
    w = F.when(F.col("active"), 1.0).otherwise(0.0) * (1.0 - F.col("pct") / 100.0)
    agg = detail.groupBy(*GROUP).agg(
        decimal_sum(w * F.col("rate_tph")).alias("wr"), decimal_sum(w).alias("w")
    )
    avg = F.when(F.col("w") == 0, F.lit(0.0)).otherwise(F.col("wr") / F.col("w"))
    return agg.select(*GROUP, avg.alias("avg_rate"))
