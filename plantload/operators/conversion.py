"""Tonnes to shifts, and the processed demand table.

Rated demand is filtered while still wide (one row per sales line) and only
then unpivoted to one row per ``(row_id, bucket)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.config import BUCKET_COLUMNS, PlanConfig
from plantload.functions import r2
from plantload.functions.numbers import decimal_sum
from plantload.operators.cleaning import map_routing_to_line

BUCKET_OF = dict(zip(BUCKET_COLUMNS, range(-1, 9)))

PROCESSED_COLUMNS = ("row_id", "material", "line", "is_proto", "bucket", "tonnes", "shifts")


def shifts_of(tonnes, rate, cfg: PlanConfig):
    """``r2(tonnes / rate / hours_per_shift)``; null for a null or zero rate."""
    return r2(F.try_divide(F.try_divide(tonnes, rate), F.lit(cfg.hours_per_shift)))


def unpivot_buckets(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per bucket: ``keep`` columns, ``bucket`` (-1 backlog, 0..8) and ``tonnes``."""
    cells = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(c).alias("tonnes")) for c, b in BUCKET_OF.items()])
    return df.select(*keep, F.inline(cells))


def with_rates(demand: DataFrame, rates: DataFrame) -> DataFrame:
    """Demand with its article's ``rate_tph``; a null material has none."""
    return demand.join(rates.select("material", "rate_tph"), "material", "left")


def tonnes_to_shifts(demand: DataFrame, rates: DataFrame, cfg: PlanConfig) -> DataFrame:
    """One row per ``(row_id, bucket)`` with tonnes, the article's rate and shifts."""
    long = unpivot_buckets(with_rates(demand, rates), ["row_id", "rate_tph"])
    return long.select(
        "row_id", "bucket", "tonnes", "rate_tph", shifts_of(F.col("tonnes"), F.col("rate_tph"), cfg).alias("shifts")
    )


def demand_total():
    """``backlog + w0 + ... + w8`` added in that order."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in BUCKET_COLUMNS])


def rated(df: DataFrame):
    """All ten shift values are valid exactly when the rate is non-null and non-zero."""
    return F.col("rate_tph").isNotNull() & (F.col("rate_tph") != 0)


def drop_unrated_rows(rated_demand: DataFrame) -> DataFrame:
    return rated_demand.where(rated(rated_demand))


def drop_zero_demand(demand: DataFrame) -> DataFrame:
    return demand.where(demand_total() != 0)


def processed_wide(demand: DataFrame, rates: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Rated, non-zero demand rows, still wide, with ``line`` and ``rate_tph``."""
    kept = drop_zero_demand(drop_unrated_rows(with_rates(demand, rates)))
    return map_routing_to_line(kept, cfg)


CARRIED = ("sold_to", "ship_to", "length", "width", "thickness", "stock_free", "rate_tph")


def processed_long(wide: DataFrame, cfg: PlanConfig, carried=CARRIED) -> DataFrame:
    """One row per ``(row_id, bucket)`` of the processed rows, with shifts.

    ``carried`` columns ride along for the reports built on this table.
    """
    keep = ["row_id", "material", "line", "is_proto", *carried]
    long = unpivot_buckets(wide.withColumn("rate_tph", F.col("rate_tph")), keep)
    return long.withColumn("shifts", shifts_of(F.col("tonnes"), F.col("rate_tph"), cfg)).select(
        *PROCESSED_COLUMNS, *carried
    )


def project_processed(demand: DataFrame, rates: DataFrame, cfg: PlanConfig) -> DataFrame:
    """The processed demand: ``row_id, material, line, is_proto, bucket, tonnes, shifts``."""
    return processed_long(processed_wide(demand, rates, cfg), cfg, carried=()).select(*PROCESSED_COLUMNS)


def detail_rows(processed: DataFrame) -> DataFrame:
    """Processed rows behind each line, flag and bucket; all-zero cells are skipped."""
    return processed.where(~((F.col("tonnes") == 0) & (F.col("shifts") == 0))).withColumn("active", F.lit(True))


def load_summary(processed: DataFrame) -> DataFrame:
    """Gross tonnes and (already rounded) shifts per line, flag and bucket."""
    return (
        processed.where(F.col("line").isNotNull())
        .groupBy("line", "is_proto", "bucket")
        .agg(decimal_sum(F.col("tonnes")).alias("tonnes"), decimal_sum(F.col("shifts")).alias("shifts"))
    )
