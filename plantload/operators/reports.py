"""Audit reports over the cleaning and matching steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.config import BUCKET_COLUMNS, PlanConfig
from plantload.functions import r2
from plantload.functions.numbers import SUM_TYPE, decimal_sum
from plantload.operators.cleaning import false_backlog, junk_cell_count
from plantload.operators.conversion import demand_total

LEVELS = (0, 1, 2, 3, 4, -1)


def match_level_counts(demand: DataFrame, matches: DataFrame) -> DataFrame:
    """Demand rows per match level, all six levels shown; a null material counts as -1.

    Rows are counted per article first, so an article on many rows adds one
    number, not its rows, to the join.
    """
    per_article = demand.groupBy("material").agg(F.count("*").alias("n"))
    levelled = per_article.join(matches.select("material", "level"), "material", "left")
    counts = levelled.groupBy(F.coalesce(F.col("level"), F.lit(-1)).alias("level")).agg(F.sum("n").alias("rows"))
    spark: SparkSession = demand.sparkSession
    levels = spark.createDataFrame([(lv,) for lv in LEVELS], "level int")
    return F.broadcast(levels).join(counts, "level", "left").select(
        "level", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def cleaning_audit(raw_rows: DataFrame, cfg: PlanConfig) -> DataFrame:
    """One row: rows whose false backlog was zeroed, rows still with backlog, junk cells.

    ``raw_rows`` are the plant's rows of the current export before coercion.
    """
    from plantload.operators.cleaning import coerce_buckets

    junk = junk_cell_count().alias("_junk")
    typed = coerce_buckets(raw_rows.withColumn("_junk", junk))
    hit = false_backlog(cfg)
    after = F.when(hit, F.lit(0.0)).otherwise(F.col("backlog"))
    return typed.agg(
        F.count_if(hit).alias("hire_work_zeroed"),
        F.count_if(after > 0).alias("backlog_rows"),
        F.coalesce(F.sum("_junk"), F.lit(0)).cast("bigint").alias("junk_cells"),
    )


def line_rate_calibration(trimmed: DataFrame) -> DataFrame:
    """Mean trimmed rate per station and prototype flag, rounded to 2 places."""
    rows = trimmed.where(F.col("station").isNotNull() & F.col("proto").isin(0, 1))
    agg = rows.groupBy("station", "proto").agg(
        F.sum(F.col("rate_tph").cast(SUM_TYPE)).alias("s"), F.count("rate_tph").alias("k"), F.count("*").alias("runs")
    )
    return agg.select(
        "station", F.col("proto").cast("int").alias("proto"),
        F.when(F.col("k") > 0, r2(F.col("s").cast("double") / F.col("k"))).alias("rate_tph"), "runs",
    )


def unmatched_demand_report(demand: DataFrame, matches: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Per article without a usable rate: its level, rows, total tonnes and routing."""
    per_article = demand.groupBy("material").agg(
        F.count("*").alias("rows"), decimal_sum(demand_total()).alias("tonnes")
    )
    joined = per_article.join(matches.select("material", "level", "rate_tph"), "material", "left")
    bad = joined.where(F.col("rate_tph").isNull() | (F.col("rate_tph") == 0))
    return bad.join(first_rows.select("material", "routing"), "material", "left").select(
        "material", F.coalesce(F.col("level"), F.lit(-1)).alias("level"), "rows", "tonnes", "routing"
    )
