"""Reading the corpus tables, written steps, and running totals over a global order."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantload.session import checkpoint_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the work area that all executors share."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a step to the shared work area and reads it back.

    Later steps start from these files: a lost executor costs a re-read, and what is
    read twice is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z only; accented letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def running_total(
    df: DataFrame, order: list[str], totals: dict[str, str], within: list[str] = ()
) -> DataFrame:
    """Adds, for each ``new: column`` of ``totals``, the sum of the column over all earlier rows.

    Earlier means smaller in ``order``, among the rows equal in ``within``. Rows are dealt
    out by ranges of (within, order), so that one huge group still fills many tasks: each
    range adds up its own rows, and the totals of whole ranges are added on top. Rows that
    tie in ``order`` follow each other in any order.
    """
    spark, within = df.sparkSession, list(within)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = written(
        df.repartitionByRange(ranges, *[F.col(c).asc_nulls_last() for c in [*within, *order]])
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_key{i}") for i, c in enumerate(within)]
    nulls = [F.col(c).isNull().alias(f"_null{i}") for i, c in enumerate(within)]
    by = [f"_key{i}" for i in range(len(within))] + [f"_null{i}" for i in range(len(within))]
    dealt = dealt.select("*", *keys, *nulls)
    ranged = dealt.groupBy("_range", *by).agg(
        *[F.sum(c).alias(f"_sum_{new}") for new, c in totals.items()]
    )
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.select(
        "_range", *by, *[F.coalesce(F.sum(f"_sum_{new}").over(earlier), F.lit(0)).alias(f"_base_{new}") for new in totals]
    )
    inside = (
        Window.partitionBy("_range", *by)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    own = dealt.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_own_{new}") for new, c in totals.items()])
    return own.join(ranged, ["_range", *by]).select(
        *df.columns, *[(F.col(f"_own_{new}") + F.col(f"_base_{new}")).alias(new) for new in totals]
    )
