"""Fixed schemas and scans of the raw tables.

Every scan applies an explicit schema at the read, so a drifting export fails
loudly instead of changing types, and Parquet column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.config import BUCKET_COLUMNS
from plantload.functions import cell, nan_to_null
from plantload.functions.dates import day_fraction

_BUCKETS_TEXT = ", ".join(f"{c} string" for c in BUCKET_COLUMNS)

SCHEMAS: dict[str, str] = {
    "order_book": (
        "row_id bigint, snapshot_at timestamp_ntz, loaded_at timestamp_ntz, material bigint, "
        "plant string, sold_to string, ship_to string, sales_type string, routing string, "
        f"length double, width double, thickness double, {_BUCKETS_TEXT}, stock_free double"
    ),
    "run_history": (
        "run_id bigint, articles string, clients string, proto int, thickness double, "
        "width double, length double, station string, rate_tph double, run_date timestamp_ntz, "
        "day_fraction string, tonnes double, hours double"
    ),
    "output_log": "material bigint, net_kg double",
    "work_orders": (
        "line string, row_id bigint, order_no string, article string, client string, "
        "proto_marker string, format string, weight_t double"
    ),
    "rate_cache_lines": "line_no bigint, text string",
    "row_overrides": "row_id bigint, bucket int, active boolean, set_at timestamp_ntz",
    "planned_shifts": "line string, week_start date, shifts double",
    "extra_tonnes": "line string, is_proto boolean, week_start date, tonnes double, rate_tph double",
    "laser_items": "item_id int, week_start date, tonnes double, rate_tph double",
    "weekly_totals": "week_start date, total double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` read as Parquet with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The raw inputs of one planning run."""

    order_book: DataFrame
    run_history: DataFrame
    output_log: DataFrame
    work_orders: DataFrame
    rate_cache_lines: DataFrame
    row_overrides: DataFrame
    planned_shifts: DataFrame
    extra_tonnes: DataFrame
    laser_items: DataFrame
    weekly_totals: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """All raw inputs of ``data_dir``; nothing is read until an action runs."""
    return Tables(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})


def scan_demand(order_book: DataFrame) -> DataFrame:
    """The order book typed: bucket cells as tonnes, export time kept.

    All exports and delivered copies stay; rows keep their source order key
    ``row_id``.
    """
    cols = [
        F.col("row_id"),
        F.col("snapshot_at").alias("export_time"),
        "material",
        "plant",
        "sold_to",
        "ship_to",
        "sales_type",
        "routing",
        "length",
        "width",
        "thickness",
        *[cell(c).alias(c) for c in BUCKET_COLUMNS],
        "stock_free",
    ]
    return order_book.select(*cols)


def scan_history(run_history: DataFrame) -> DataFrame:
    """The run history typed: NaN rates null, invalid ``proto`` null, day fraction as double."""
    return run_history.select(
        "run_id",
        "articles",
        "clients",
        F.when(F.col("proto").isin(0, 1), F.col("proto")).alias("proto"),
        "thickness",
        "width",
        "length",
        "station",
        nan_to_null("rate_tph").alias("rate_tph"),
        "run_date",
        day_fraction(F.col("day_fraction")).alias("day_fraction"),
        "tonnes",
        "hours",
    )


def scan_production(output_log: DataFrame) -> DataFrame:
    """Recent output: article and net weight in kg, repeats kept."""
    return output_log.select("material", "net_kg")


def scan_work_orders(work_orders: DataFrame) -> DataFrame:
    """Open work orders of all lines; ``line`` names the routing of the source."""
    return work_orders.select(
        "line", "row_id", "order_no", "article", "client", "proto_marker", "format", "weight_t"
    )
