"""All order-book exports kept as one history of order lines that stores only changes.

A version of a line lasts over successive exports that hold it with the same
values, from ``valid_from`` until ``valid_to``, the first export that no longer
does.  The saved table also remembers every export, so that one that changed
nothing still counts when late rows arrive for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantload.operators.cleaning import distinct_rows
from plantload.sources.sinks import read_latest, write_version
from plantload.sources.tables import SCHEMAS

VALUES = [c.split()[0] for c in SCHEMAS["order_book"].split(", ") if c.split()[0] not in ("row_id", "snapshot_at", "loaded_at")]
COLUMNS = ["row_id", "valid_from", "valid_to", *VALUES]


def versions(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Versions of the order lines in ``rows``, which may name in ``since`` when theirs began.

    ``exports`` lists every ``snapshot_at``.  Values are compared exactly; null equals null and
    NaN equals NaN.
    """
    in_order = Window.orderBy("snapshot_at")  # a short list, one row per export
    times = exports.select("snapshot_at", F.row_number().over(in_order).alias("number"), F.lead("snapshot_at").over(in_order).alias("next_at"))
    line, values = Window.partitionBy("row_id").orderBy("number"), F.struct(*VALUES)
    goes_on = (F.lag("number").over(line) == F.col("number") - 1) & F.lag(values).over(line).eqNullSafe(values)
    marked = rows.join(times, "snapshot_at").withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    found = marked.withColumn("version", F.sum("new").over(line)).groupBy("row_id", "version").agg(
        F.min_by("since", "number").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"), F.min_by(values, "number").alias("v")
    )
    return found.select("row_id", "valid_from", "valid_to", "v.*")


def line_history(order_book: DataFrame) -> DataFrame:
    """The history of all exports of an order book; repeated rows count once."""
    rows = distinct_rows(order_book).withColumn("since", F.col("snapshot_at"))
    return versions(rows, order_book.select("snapshot_at").distinct())


def book_at(history: DataFrame, time) -> DataFrame:
    """The order book as the latest export up to ``time`` had it."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).select("row_id", *VALUES)


def saved_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The saved history, or None."""
    saved = read_latest(spark, table)
    return None if saved is None else saved.where("kind = 'line'").select(*COLUMNS)


def extend_history(order_book: DataFrame, table: str) -> DataFrame:
    """Takes further exports, or late rows of earlier ones, into the saved history and returns it.

    Versions that ended before the first export concerned are kept as they are; only later ones
    are laid out by export and built anew.
    """
    spark = order_book.sparkSession
    saved, new = read_latest(spark, table), distinct_rows(order_book)
    exports = new.select("snapshot_at").distinct()
    if saved is None:
        found = line_history(order_book)
    else:
        old, known = saved.where("kind = 'line'").select(*COLUMNS), saved.where("kind = 'export'").select(F.col("valid_from").alias("snapshot_at"))
        first = new.agg(F.min("snapshot_at")).first()[0]
        if first is None:
            return old
        start = known.where(F.col("snapshot_at") < first).agg(F.max("snapshot_at")).first()[0] or first
        ended = F.coalesce(F.col("valid_to") <= start, F.lit(False))
        exports = exports.union(known).distinct()
        held = old.where(~ended).join(
            F.broadcast(known.where(F.col("snapshot_at") >= start)),
            (F.col("snapshot_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("snapshot_at") < F.col("valid_to"))),
        )
        since = F.when(F.col("snapshot_at") == start, F.col("valid_from")).otherwise(F.col("snapshot_at")).alias("since")
        held = held.select("row_id", "snapshot_at", *VALUES, since)
        added = new.select("row_id", "snapshot_at", *VALUES, F.col("snapshot_at").alias("since"))
        rows = held.unionByName(added).dropDuplicates(["row_id", "snapshot_at"])
        found = old.where(ended).unionByName(versions(rows, exports.where(F.col("snapshot_at") >= start)))
    marks = exports.select(F.lit("export").alias("kind"), F.col("snapshot_at").alias("valid_from"))
    write_version(found.withColumn("kind", F.lit("line")).unionByName(marks, allowMissingColumns=True), table)
    return saved_history(spark, table)
