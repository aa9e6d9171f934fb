"""The weekly run: from the raw order book to the published load board.

:class:`WeeklyRun` holds the lazily built steps over one set of tables, so
every report is the same plan cut at a different point.
:func:`weekly_load_refresh` runs the whole job, writing the rate cache, the
processed snapshot and the published tables as new versions in a work
folder, and reading each back before the next step, which cuts lineage and
keeps a lost executor from recomputing the match.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.operators import (
    cleaning,
    conversion,
    coverage,
    evidence,
    history,
    matching,
    netting,
    planning,
    rating,
)
from plantload.session import reused
from plantload.sources import scan_history
from plantload.sources.cache_text import CACHE_SCHEMA, rate_cache_import
from plantload.sources.exports import read_export
from plantload.sources.sinks import read_latest, write_partition_version, write_version
from plantload.sources.tables import Tables

PROCESSED_SCHEMA = (
    "row_id bigint, material bigint, line string, is_proto boolean, bucket int, tonnes double, "
    "shifts double, sold_to string, ship_to string, length double, width double, thickness double, "
    "stock_free double, rate_tph double"
)


class WeeklyRun:
    """Steps of one weekly run.  Nothing runs until a report is collected.

    ``cache``: saved match results (``CACHE_SCHEMA``); cached articles keep
    them and only the others are matched.  ``matches``: saved results of all
    articles; nothing is matched then.  ``processed``: a saved processed
    table; when given, demand is not matched again.  ``run_ids``: whether
    reports of this run show the runs behind the matches, which are then
    gathered in the same pass as their rates.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        cfg: PlanConfig | None = None,
        cache: DataFrame | None = None,
        processed: DataFrame | None = None,
        matches: DataFrame | None = None,
        run_ids: bool = False,
    ):
        self.spark = spark
        self.t = tables
        self.cfg = cfg or PlanConfig()
        self.cache = cache
        self.run_ids = run_ids
        self._saved_processed = processed
        self._saved_matches = matches
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # Demand
    @property
    def current_rows(self) -> DataFrame:
        """The latest export, one copy per delivered row, all plants, raw cells."""
        return self._get("current", lambda: cleaning.current_export(self.t.order_book))

    @property
    def plant_rows(self) -> DataFrame:
        return self._get("plant", lambda: cleaning.filter_plant(self.current_rows, self.cfg.plant_pattern))

    @property
    def demand(self) -> DataFrame:
        return self._get("demand", lambda: reused(cleaning.clean_demand(self.t.order_book, self.cfg)))

    @property
    def first_rows(self) -> DataFrame:
        return self._get("first", lambda: rating.first_row_per_article(self.demand))

    # History
    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: scan_history(self.t.run_history))

    @property
    def trimmed(self) -> DataFrame:
        return self._get("trimmed", lambda: history.trim_percentile(self.history, self.cfg))

    # Matching
    @property
    def match_inputs(self) -> matching.MatchInputs:
        return self._get("mi", lambda: rating.match_inputs(self.demand, self.trimmed, self.cfg, self.run_ids))

    @property
    def cascade(self) -> DataFrame:
        """Fresh match of every article: ``material, level, rate_tph, note, default_line``."""
        return self._get("cascade", lambda: reused(matching.cascade(self.match_inputs)))

    @property
    def cascade_with_ids(self) -> DataFrame:
        return self._get("cascade_ids", lambda: matching.with_run_ids(self.match_inputs, self.cascade))

    @property
    def matches(self) -> DataFrame:
        """The match used for rating: cached where available, else fresh."""
        if self._saved_matches is not None:
            return self._saved_matches
        if self.cache is None:
            return self.cascade
        return self._get(
            "cached", lambda: reused(rating.match_cached(self.demand, self.trimmed, self.cache, self.cfg, run_ids=False))
        )

    # Conversion
    @property
    def processed(self) -> DataFrame:
        """Processed demand, one row per ``(row_id, bucket)``, with carried fields."""
        if self._saved_processed is not None:
            return self._saved_processed
        return self._get(
            "processed",
            lambda: reused(
                conversion.processed_long(conversion.processed_wide(self.demand, self.matches, self.cfg), self.cfg)
            ),
        )

    @property
    def summary(self) -> DataFrame:
        return self._get("summary", lambda: conversion.load_summary(self.processed))

    @property
    def detail(self) -> DataFrame:
        return self._get("detail", lambda: conversion.detail_rows(self.processed))

    # Netting
    @property
    def shared(self) -> DataFrame:
        return self._get(
            "shared",
            lambda: reused(netting.produced_share(self.detail, self.processed, self.t.output_log, self.cfg)),
        )

    @property
    def netted(self) -> DataFrame:
        return self._get("netted", lambda: netting.apply_overrides(self.shared, self.t.row_overrides))

    @property
    def net(self) -> DataFrame:
        return self._get("net", lambda: netting.net_load(self.netted))

    # Planner inputs and board
    @property
    def extra(self) -> DataFrame:
        return self._get("extra", lambda: planning.extra_load(self.t.extra_tonnes, self.cfg))

    @property
    def laser(self) -> DataFrame:
        return self._get("laser", lambda: planning.laser_proto_load(self.t.laser_items, self.cfg))

    @property
    def board(self) -> DataFrame:
        return self._get(
            "board", lambda: planning.load_board(self.net, self.summary, self.extra, self.laser, self.cfg)
        )

    @property
    def coverage(self) -> DataFrame:
        return self._get("coverage", lambda: coverage.stock_coverage(self.processed, self.cfg))

    @property
    def export_time(self):
        """Greatest ``snapshot_at`` of the order book, as a scalar subquery column."""
        return self.t.order_book.select(F.max("snapshot_at")).scalar()


BOARD_COLUMNS = ("line", "is_proto", "bucket", "week_start", "tonnes", "shifts")


def published_detail(run: WeeklyRun) -> DataFrame:
    """Detail rows with their produced share, planner switch and labels."""
    return evidence.with_labels(run.netted, run.cfg).select(
        "row_id", "bucket", "material", "line", "is_proto", "tonnes", "shifts", "share", "pct", "active",
        "label", "title",
    )


def publish(
    run: WeeklyRun, out_dir: str, board: DataFrame, matches: DataFrame, runs: DataFrame | None = None,
    refreshed_at: datetime | None = None,
) -> dict[str, str]:
    """Publishes board, detail and evidence for the run's ``as_of``.

    Each table gets a new version of its ``as_of`` partition, which takes the
    place of the one before; other dates keep theirs.  Rows carry the export
    time and the time of this refresh (now, unless the caller names one).
    ``runs`` are the runs to show as evidence, by default the whole history.
    """
    stamp = {"export_time": run.export_time, "refreshed_at": F.lit(refreshed_at or datetime.now())}
    as_of = run.cfg.as_of.isoformat()
    ev = evidence.run_details(evidence.exploded_runs(matches), run.history if runs is None else runs)
    out = {}
    for name, df in (("board", board), ("detail", published_detail(run)), ("evidence", ev)):
        out[name] = write_partition_version(df.withColumns(stamp), f"{out_dir}/{name}", "as_of", as_of)
    return out


def save_cache(run: WeeklyRun, out_dir: str) -> DataFrame:
    """Matches the articles that the run's cache lacks; saves old and new results as the cache."""
    missing = run.demand.join(run.cache.select("material"), "material", "left_anti")
    merged = rating.rate_cache_merge(run.cache, rating.match_cascade(missing, run.trimmed, run.cfg))
    path = write_version(merged, f"{out_dir}/rate_cache")
    return run.spark.read.schema(CACHE_SCHEMA).parquet(path)


def weekly_load_refresh(spark: SparkSession, tables: Tables, out_dir: str, cfg: PlanConfig | None = None) -> DataFrame:
    """The full weekly job; returns the board as published.

    1. Clean the current export and trim the history.
    2. Match the articles missing from the saved cache, merge them into it and
       write the merged cache as a new version.
    3. Rate and convert demand; write the processed snapshot.
    4. From the snapshot: net, add planner inputs, publish board, detail and
       evidence, and write coverage and the monthly forecast.
    """
    cfg = cfg or PlanConfig()
    cache = save_cache(WeeklyRun(spark, tables, cfg, cache=rate_cache_import(tables.rate_cache_lines)), out_dir)
    snap_path = save_processed(WeeklyRun(spark, tables, cfg, matches=cache), out_dir)
    processed = spark.read.schema(PROCESSED_SCHEMA).parquet(snap_path)
    final = WeeklyRun(spark, tables, cfg, cache=cache, processed=processed)
    board = final.board.select(*BOARD_COLUMNS)
    board_path = publish(final, out_dir, board, cache.join(processed.select("material").distinct(), "material"))["board"]
    write_partition_version(final.coverage, f"{out_dir}/coverage", "as_of", cfg.as_of.isoformat())
    write_partition_version(
        planning.monthly_forecast(tables.weekly_totals, cfg), f"{out_dir}/monthly_forecast", "as_of", cfg.as_of.isoformat()
    )
    return spark.read.parquet(board_path).select(*BOARD_COLUMNS)


def load_from_workbooks(
    spark: SparkSession, folders: dict[str, str], tables: Tables, out_dir: str, cfg: PlanConfig | None = None
) -> DataFrame:
    """The full weekly job fed by spreadsheet exports; returns the board as published.

    ``folders`` names a folder of workbooks for each table that comes as
    spreadsheets, such as ``order_book``; the others are taken from ``tables``.
    Workbooks are decoded once, into a written step.
    """
    read = {table: reused(read_export(spark, folder, table).drop("file_name")) for table, folder in folders.items()}
    return weekly_load_refresh(spark, replace(tables, **read), out_dir, cfg)


def save_processed(run: WeeklyRun, out_dir: str) -> str:
    """Writes the run's processed rows as a new snapshot version."""
    return write_version(run.processed, f"{out_dir}/processed")


def report_from_snapshot(
    spark: SparkSession, tables: Tables, out_dir: str, cfg: PlanConfig | None = None
) -> DataFrame:
    """The board rebuilt from the newest saved snapshot and cache, without matching.

    History is still loaded and trimmed for the evidence table.  The snapshot
    is not checked against the current order book.
    """
    cfg = cfg or PlanConfig()
    processed = read_latest(spark, f"{out_dir}/processed", PROCESSED_SCHEMA)
    if processed is None:
        raise FileNotFoundError(f"no saved processed snapshot under {out_dir}")
    cache = read_latest(spark, f"{out_dir}/rate_cache", CACHE_SCHEMA)
    run = WeeklyRun(spark, tables, cfg, cache=cache, processed=processed)
    board = run.board.select(*BOARD_COLUMNS)
    matches = cache if cache is not None else spark.createDataFrame([], CACHE_SCHEMA)
    used = matches.join(processed.select("material").distinct(), "material")
    board_path = publish(run, out_dir, board, used, runs=run.trimmed.select(*run.history.columns))["board"]
    return spark.read.parquet(board_path).select(*BOARD_COLUMNS)
