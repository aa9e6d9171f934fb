"""Removing boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.llm.tables import written

#: Size of a sketch as a power of two, and its relative error at three standard deviations.
LOG_SIZE = 10
ERROR = 3 * 1.04 / 2 ** (LOG_SIZE / 2)


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, source, at, line_key`` of every line that holds more than blanks."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    keyed = F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))
    return docs.select("doc_id", "source", F.posexplode(keyed).alias("at", "line_key")).where("line_key is not null")


def widespread(lines: DataFrame, sites: int = 10) -> DataFrame:
    """Keys of the lines that occur on ``sites`` sites or more.

    HyperLogLog sketches per line, merged as the aggregation goes, estimate the distinct
    sites. Only lines whose estimate is too near the threshold to tell are counted exactly.
    A null source is a site of its own.
    """
    site = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    spread = written(
        lines.groupBy("line_key").agg(F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(LOG_SIZE))).alias("spread"))
        .where(F.col("spread") >= sites * (1 - ERROR)),
        "spread",
    )
    sure = F.col("spread") > sites * (1 + ERROR)
    exact = lines.join(spread.where(~sure), "line_key", "left_semi").select("line_key", site.alias("site")).distinct()
    exact = exact.groupBy("line_key").count().where(F.col("count") >= sites)
    return spread.where(sure).select("line_key").unionByName(exact.select("line_key"))


def remove_boilerplate(docs: DataFrame, sites: int = 10) -> DataFrame:
    """Every document without the lines that ``sites`` sites or more share.

    Returns ``doc_id, text, n_lines, removed``; ``removed`` lists the removed lines, counted from
    0. Blank lines stay, and lines that differ only in blanks are equal. Null texts stay null,
    with no lines; repeated rows give repeated results; other columns are ignored.
    """
    lines = written(split_lines(docs.select("doc_id", "text", "source")), "lines")
    cut = lines.join(widespread(lines, sites), "line_key", "left_semi")
    cut = cut.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("removed"))
    both = docs.select("doc_id", "text").join(cut, "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    return both.select(
        "doc_id", F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"), removed.alias("removed"),
    )
