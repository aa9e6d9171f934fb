"""Exact positions within large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantload.session import reused


def position_within(df: DataFrame, group: list[str], score: str, tie: str, chunk: int = 1 << 16) -> DataFrame:
    """``df`` with ``position``: 1-based rank in ``group`` by ``score`` descending, then ``tie`` ascending.

    A group may hold a large share of all rows and many rows may share a
    score, so the rank is assembled from three exact parts: the rows with a
    higher score (from per-score counts), the rows with the same score in
    earlier ``tie`` chunks (from per-chunk counts), and the row's number
    inside its chunk, which holds at most ``chunk`` rows.  Only the small
    count tables are ordered as a whole.  ``score`` and ``tie`` must be
    non-null; ``tie`` is an integer.
    """
    g = [F.col(c) for c in group]
    part = F.floor(F.col(tie) / chunk).alias("_chunk")
    rows = reused(df.withColumn("_chunk", part))
    per_score = rows.groupBy(*group, score).agg(F.count("*").alias("_n"))
    above = per_score.select(
        *group, score,
        (F.sum("_n").over(Window.partitionBy(*g).orderBy(F.desc(score))) - F.col("_n")).alias("_above"),
    )
    per_chunk = rows.groupBy(*group, score, "_chunk").agg(F.count("*").alias("_n"))
    before = per_chunk.select(
        *group, score, "_chunk",
        (F.sum("_n").over(Window.partitionBy(*g, F.col(score)).orderBy("_chunk")) - F.col("_n")).alias("_before"),
    )
    local = F.row_number().over(Window.partitionBy(*g, F.col(score), F.col("_chunk")).orderBy(tie))
    ranked = rows.withColumn("_local", local)
    keys = [*group, score]
    out = ranked.join(above, keys, "left").join(before, [*keys, "_chunk"], "left")
    return out.withColumn("position", (F.col("_above") + F.col("_before") + F.col("_local")).cast("int")).drop(
        "_chunk", "_local", "_above", "_before"
    )
