"""Traceability: the runs behind each match, readable match tags, detail labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.config import LEVEL_DESCRIPTIONS, LINE_AVERAGE_DESCRIPTION, PlanConfig
from plantload.functions import r2, run_timestamp, week_label
from plantload.operators.ranking import position_within


def match_evidence(matches: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """One row per run behind each article's match, with its time, rate, hours and tonnes.

    ``matches``: ``material, level``.  ``runs``: the long list
    ``material, run_id`` of the winning level.  An article without runs gets
    one row with null run fields; a run id absent from ``history`` too.
    """
    return run_details(matches.select("material", "level").join(runs, "material", "left"), history)


def run_details(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Adds time, rate, hours and tonnes of each run to ``material, level, run_id``."""
    h = history.select(
        "run_id",
        run_timestamp(F.col("run_date"), F.coalesce(F.col("day_fraction"), F.lit(0.0))).alias("run_time"),
        "rate_tph",
        r2("hours").alias("hours"),
        "tonnes",
    )
    return runs.join(h, "run_id", "left").select(
        "material", "level", "run_id", "run_time", "rate_tph", "hours", "tonnes"
    )


def exploded_runs(matches: DataFrame) -> DataFrame:
    """The long list ``material, level, run_id`` from result rows carrying ``run_ids``; one null run for an empty list."""
    return matches.select("material", "level", F.explode_outer("run_ids").alias("run_id"))


def match_provenance(matches: DataFrame) -> DataFrame:
    """Per article: tag ``[ids]#level``, run count and level description.

    ``matches`` carries ``material, level, run_ids, note, default_line``.
    """
    ids = F.concat(F.lit("["), F.array_join(F.col("run_ids").cast("array<string>"), ", "), F.lit("]"))
    level = F.col("level")
    tag = (
        F.when(level.between(0, 3), F.concat(ids, F.lit("#"), level.cast("string")))
        .when(level == 4, F.concat(F.col("note"), F.lit("#4")))
        .otherwise(F.lit("None#-1"))
    )
    desc = F.when(level == 4, F.concat(F.lit(LINE_AVERAGE_DESCRIPTION), F.col("default_line")))
    for lv, text in LEVEL_DESCRIPTIONS:
        desc = desc.when(level == lv, F.lit(text))
    return matches.select("material", tag.alias("tag"), F.size("run_ids").alias("runs"), desc.alias("description"))


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def with_labels(detail: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Detail rows with a ``label`` of their own and the ``title`` of their group."""
    label = F.concat(
        _text("material"), F.lit(":"), _text("sold_to"), F.lit(" - "),
        _text("length"), F.lit("x"), _text("width"), F.lit("x"), _text("thickness"),
        F.lit(" : "), _text("ship_to"),
    )
    week = F.date_add(F.lit(cfg.week0), (F.col("bucket") * 7).cast("int"))
    when = F.when(F.col("bucket") == -1, F.lit("Backlog")).otherwise(week_label(week))
    kind = F.when(F.col("is_proto"), F.lit("proto")).otherwise(F.lit("serie"))
    title = F.concat(F.lit("Details for : "), _text("line"), F.lit(" "), kind, F.lit(" - "), when)
    return detail.withColumns({"label": label, "title": title})


def detail_labels(detail: DataFrame, cfg: PlanConfig) -> DataFrame:
    """A label per detail row and a title per detail group."""
    return with_labels(detail, cfg).select("row_id", "bucket", "label", "title")


GROUP = ["line", "is_proto", "bucket"]


def rate_extremes(detail: DataFrame) -> DataFrame:
    """``mark``: 'fastest' at the group's top rate, else 'slowest' at its lowest.

    Group extremes come from a partial aggregate joined back, so a large
    group is never gathered in one task.
    """
    ext = detail.groupBy(*GROUP).agg(F.max("rate_tph").alias("_hi"), F.min("rate_tph").alias("_lo"))
    ext = ext.select(*[F.col(c).alias("_" + c) for c in GROUP], "_hi", "_lo")
    joined = detail.join(ext, [detail[c].eqNullSafe(ext["_" + c]) for c in GROUP])
    mark = F.when(F.col("rate_tph") == F.col("_hi"), "fastest").when(F.col("rate_tph") == F.col("_lo"), "slowest")
    return joined.select("row_id", "bucket", mark.alias("mark"))


def order_details(detail: DataFrame) -> DataFrame:
    """``position`` of each detail row in its group by share, highest first."""
    keyed = detail.select(
        F.coalesce(F.col("line"), F.lit("\u0000")).alias("_line"), "is_proto", "bucket", "row_id", "share"
    )
    ranked = position_within(keyed, ["_line", "is_proto", "bucket"], "share", "row_id")
    return ranked.select("row_id", "bucket", "position")
