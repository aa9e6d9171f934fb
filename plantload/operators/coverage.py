"""Free stock as a share of forecast, per line and week and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.functions import r2
from plantload.functions.numbers import decimal_sum


def stock_coverage(processed: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per line and week 1..8: free stock over forecast in percent, flagged when low.

    Only rows with non-zero forecast count; stock is not used up from week to
    week.
    """
    rows = processed.where(F.col("line").isNotNull() & F.col("bucket").between(1, 8))
    nz = F.col("tonnes") != 0
    agg = rows.groupBy("line", "bucket").agg(
        decimal_sum(F.when(nz, F.coalesce(F.col("stock_free"), F.lit(0.0)))).alias("st"),
        decimal_sum(F.when(nz, F.col("tonnes"))).alias("tt"),
    )
    pct = F.when(F.coalesce(F.col("tt"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        r2(F.coalesce(F.col("st"), F.lit(0.0)) / F.col("tt") * 100.0)
    )
    return agg.select("line", "bucket", pct.alias("pct")).withColumn(
        "low", F.col("pct") < cfg.coverage_threshold
    )


def stock_coverage_overall(coverage: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per week: the sum of line percentages over (lines - 1), and the true mean."""
    agg = coverage.groupBy("bucket").agg(
        decimal_sum(F.col("pct")).alias("s"), F.count("*").alias("n"), decimal_sum(F.col("pct")).alias("m")
    )
    pct = r2(F.try_divide(F.col("s"), (F.col("n") - 1).cast("double")))
    return agg.select(
        "bucket",
        pct.alias("pct"),
        F.coalesce(pct < cfg.coverage_threshold, F.lit(False)).alias("low"),
        r2(F.col("m") / F.col("n")).alias("mean_pct"),
    )
