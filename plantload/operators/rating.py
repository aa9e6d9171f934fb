"""Rating demand: match keys per article, default rates, and cached results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.operators import matching

KEY_COLUMNS = ("row_id", "sold_to", "is_proto", "routing", "length", "width", "thickness")


def first_row_per_article(demand: DataFrame) -> DataFrame:
    """Each article's first row (smallest ``row_id``): it supplies the match keys.

    ``min`` of a struct led by ``row_id`` is a partial aggregate, so an
    article found on a large share of rows is reduced map-side.
    """
    first = F.min(F.struct(*KEY_COLUMNS)).alias("f")
    return (
        demand.where(F.col("material").isNotNull())
        .groupBy("material")
        .agg(first)
        .select("material", *[F.col(f"f.{c}").alias(c) for c in KEY_COLUMNS])
    )


def weekly_defaults(spark: SparkSession, cfg: PlanConfig) -> DataFrame:
    """Routing -> line and that line's default rates: a fixed small table."""
    rates = {line: (p, s) for line, p, s in cfg.weekly_line_rates}
    rows = [
        (r, line, float(rates[line][0]), float(rates[line][1]))
        for line, routings in cfg.weekly_lines
        for r in routings
        if line in rates
    ]
    return spark.createDataFrame(rows, "routing string, default_line string, proto_rate double, serie_rate double")


def daily_defaults(spark: SparkSession, cfg: PlanConfig) -> DataFrame:
    """Routing -> daily default rates; the routing names its own line."""
    rows = [(r, r, float(p), float(s)) for routings, p, s in cfg.daily_routing_rates for r in routings]
    return spark.createDataFrame(rows, "routing string, default_line string, proto_rate double, serie_rate double")


def weekly_keys(first_rows: DataFrame) -> DataFrame:
    """Match keys of articles from their first demand rows."""
    return first_rows.select(
        "material",
        F.col("material").cast("string").alias("article_text"),
        F.col("sold_to").alias("client"),
        "is_proto",
        "routing",
        "length",
        "width",
        "thickness",
    )


def match_inputs(demand: DataFrame, runs: DataFrame, cfg: PlanConfig, run_ids: bool = False) -> matching.MatchInputs:
    """Shared match inputs for the articles of ``demand``."""
    keys = weekly_keys(first_row_per_article(demand))
    return matching.prepare(keys, runs, weekly_defaults(demand.sparkSession, cfg), cfg, run_ids=run_ids)


def match_cascade(demand: DataFrame, runs: DataFrame, cfg: PlanConfig, run_ids: bool = True) -> DataFrame:
    """Per article of ``demand``: ``material, level, rate_tph, run_ids, note``."""
    mi = match_inputs(demand, runs, cfg, run_ids)
    result = matching.cascade(mi)
    if run_ids:
        result = matching.with_run_ids(mi, result)
        return result.select("material", "level", "rate_tph", "run_ids", "note")
    return result.select("material", "level", "rate_tph", "note")


def match_cached(demand: DataFrame, runs: DataFrame, cache: DataFrame, cfg: PlanConfig, run_ids: bool = True) -> DataFrame:
    """Cached articles keep their saved result, failures included; others are matched.

    Only articles absent from the cache reach the cascade.
    """
    materials = demand.where(F.col("material").isNotNull()).select("material").distinct()
    columns = ["material", "level", "rate_tph", *(["run_ids"] if run_ids else []), "note"]
    hits = materials.join(cache, "material").select(*columns, F.lit(True).alias("from_cache"))
    misses = demand.join(cache.select("material"), "material", "left_anti")
    fresh = match_cascade(misses, runs, cfg, run_ids).withColumn("from_cache", F.lit(False))
    return hits.unionByName(fresh)


def rate_cache_merge(cache: DataFrame, matches: DataFrame) -> DataFrame:
    """Insert-only union by article: old entries stay, new articles are added."""
    cols = ["material", "level", "rate_tph", "run_ids", "note"]
    old = cache.select(*cols)
    new = matches.select(*cols).join(old.select("material"), "material", "left_anti")
    return old.unionByName(new)
