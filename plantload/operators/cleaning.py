"""Cleaning of the order book.

The order book holds several exports; the current one is the rows with the
greatest ``snapshot_at``.  Rows delivered twice are identical, so one copy per
``(row_id, snapshot_at)`` is kept.  Demand stays wide (one row per sales
line, ten bucket columns) until the rows are rated, because the cleaning
rules look across a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantload.config import BUCKET_COLUMNS, PlanConfig
from plantload.functions import cell, is_proto_sales_type, normalize_routing
from plantload.functions.numbers import PLAIN_NUMBER

FORECASTS = BUCKET_COLUMNS[1:]

CLEAN_COLUMNS = (
    "row_id",
    "material",
    "sold_to",
    "ship_to",
    "sales_type",
    "is_proto",
    "routing",
    "length",
    "width",
    "thickness",
    *BUCKET_COLUMNS,
    "stock_free",
)


def current_export(order_book: DataFrame) -> DataFrame:
    """Rows of the latest export, one copy of each delivered row.

    The latest ``snapshot_at`` is a scalar subquery, evaluated once before
    the scan's filter runs.
    """
    latest = order_book.select(F.max("snapshot_at")).scalar()
    return distinct_rows(order_book.where(F.col("snapshot_at") == latest))


def distinct_rows(order_book: DataFrame) -> DataFrame:
    """One copy per ``(row_id, snapshot_at)``: copies are equal in every column."""
    return order_book.dropDuplicates(["row_id", "snapshot_at"])


def filter_plant(order_book: DataFrame, pattern: str) -> DataFrame:
    """Rows whose plant contains ``pattern`` in any case; null plants drop."""
    return order_book.where(F.lower(F.col("plant")).contains(pattern.lower()))


def coerce_buckets(order_book: DataFrame) -> DataFrame:
    """The ten bucket cells as tonnes; junk and blanks become 0."""
    return order_book.withColumns({c: cell(c) for c in BUCKET_COLUMNS})


def junk_cell_count(cols=BUCKET_COLUMNS) -> Column:
    """Number of bucket cells in a row that are null, blank or not numbers."""
    def junk(c: str) -> Column:
        text = F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), ",", ".")
        return F.when(F.coalesce(text.rlike(PLAIN_NUMBER), F.lit(False)), 0).otherwise(1)

    return reduce(lambda a, b: a + b, [junk(c) for c in cols])


def forecast_total(cols=FORECASTS) -> Column:
    """``w0 + ... + w8`` added in that order."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def false_backlog(cfg: PlanConfig) -> Column:
    """Hire-work rows with no forecast carry a backlog that is not demand."""
    hit = F.lower(F.col("sales_type")).contains("hire work") & (forecast_total() == 0)
    if cfg.min_backlog is not None:
        hit = hit & (F.col("backlog") > cfg.min_backlog)
    return F.coalesce(hit, F.lit(False))


def zero_false_backlog(demand: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Backlog set to 0 on hire-work rows whose nine forecasts sum to 0."""
    return demand.withColumn(
        "backlog", F.when(false_backlog(cfg), F.lit(0.0)).otherwise(F.col("backlog"))
    )


def clean_demand(order_book: DataFrame, cfg: PlanConfig) -> DataFrame:
    """The current export of one plant, cleaned and flagged, one row per ``row_id``."""
    return clean_exports(current_export(order_book), cfg).drop("snapshot_at")


def clean_exports(order_book: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Every export of one plant cleaned and flagged, keeping ``snapshot_at``.

    ``order_book`` must already hold one copy per ``(row_id, snapshot_at)``.
    """
    demand = filter_plant(order_book, cfg.plant_pattern)
    demand = zero_false_backlog(coerce_buckets(demand), cfg)
    return demand.select(
        "snapshot_at",
        *[
            normalize_routing(F.col("routing")).alias("routing")
            if c == "routing"
            else is_proto_sales_type(F.col("sales_type")).alias("is_proto")
            if c == "is_proto"
            else F.col(c)
            for c in CLEAN_COLUMNS
        ]
    )


def routing_map(spark, cfg: PlanConfig) -> DataFrame:
    """Routing code -> line: a fixed table of a few dozen rows."""
    rows = [(r, line) for line, routings in cfg.weekly_lines for r in routings]
    return spark.createDataFrame(rows, "routing string, line string")


def map_routing_to_line(df: DataFrame, cfg: PlanConfig, routing: str = "routing") -> DataFrame:
    """Adds ``line``: the line whose list holds the routing, else the routing itself."""
    mapping = F.broadcast(routing_map(df.sparkSession, cfg).withColumnRenamed("routing", "_r"))
    joined = df.join(mapping, df[routing] == mapping["_r"], "left")
    return joined.withColumn("line", F.coalesce(F.col("line"), F.col(routing))).drop("_r")
