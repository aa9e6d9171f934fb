"""The report catalogue: one function per report, each ``(spark, data_dir) -> DataFrame``.

Each function reads the raw tables of ``data_dir`` with their fixed schemas
and runs the operators with the default :class:`PlanConfig`.  Reports that
write (caches, snapshots, published tables) use a work folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.config import BUCKET_COLUMNS, PlanConfig
from plantload.functions import format_number_eu as eu_text
from plantload.functions import is_proto_marker, is_proto_sales_type, normalize_routing as routing_rewrite
from plantload.functions import parse_dimensions as dims_of
from plantload.functions import run_timestamp as run_time_of
from plantload.operators import (
    cleaning,
    comparisons,
    conversion,
    coverage,
    evidence,
    history,
    matching,
    netting,
    order_history,
    outlook,
    planning,
    rating,
    reports,
    work_orders,
)
from plantload.plans.weekly import BOARD_COLUMNS, WeeklyRun, publish, report_from_snapshot, save_processed
from plantload.plans import weekly
from plantload.session import work_dir
from plantload.sources import load_tables, scan_history as history_scan, sinks
from plantload.sources import tables as raw
from plantload.sources.cache_text import (
    CACHE_SCHEMA,
    cache_lines,
    rate_cache_import as import_lines,
    read_cache_text,
    read_line_caches,
    rejected_cache_lines as rejected_lines,
    save_line_caches,
)

CFG = PlanConfig()
#: Runs from this day on are what match rates are tested against.
BACKTEST_SINCE = date(2026, 1, 1)


def _run(spark: SparkSession, data_dir: str, **kw) -> WeeklyRun:
    return WeeklyRun(spark, load_tables(spark, data_dir), CFG, **kw)


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return import_lines(raw.read_table(spark, data_dir, "rate_cache_lines"))


# Scans


def scan_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order book typed, all exports and copies, with the export time."""
    return raw.scan_demand(raw.read_table(spark, data_dir, "order_book"))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run history typed; NaN rates and invalid flags become null."""
    return history_scan(raw.read_table(spark, data_dir, "run_history"))


def scan_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent output: article and net weight in kg."""
    return raw.scan_production(raw.read_table(spark, data_dir, "output_log"))


def scan_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open work orders of all lines in one table."""
    return raw.scan_work_orders(raw.read_table(spark, data_dir, "work_orders"))


# Cleaning


def filter_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every export whose plant contains the plant pattern in any case."""
    ob = raw.read_table(spark, data_dir, "order_book")
    return cleaning.filter_plant(ob, CFG.plant_pattern).select("row_id", "snapshot_at", "plant")


def coerce_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten bucket cells of each export row read as tonnes."""
    ob = cleaning.distinct_rows(raw.read_table(spark, data_dir, "order_book"))
    return cleaning.coerce_buckets(ob).select("row_id", "snapshot_at", *BUCKET_COLUMNS)


def zero_false_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog before and after zeroing hire-work rows with no forecast."""
    rows = cleaning.coerce_buckets(_run(spark, data_dir).current_rows)
    hit = cleaning.false_backlog(CFG)
    return rows.select(
        "row_id",
        F.col("backlog").alias("backlog_before"),
        F.when(hit, F.lit(0.0)).otherwise(F.col("backlog")).alias("backlog_after"),
        hit.alias("hit"),
    )


def normalize_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laser routings unified to 'LAS1.' on the current export."""
    rows = _run(spark, data_dir).current_rows
    return rows.select("row_id", F.col("routing").alias("routing_raw"), routing_rewrite(F.col("routing")).alias("routing"))


def flag_proto_sales_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly prototype flag of each current-export row."""
    rows = _run(spark, data_dir).current_rows
    return rows.select("row_id", "sales_type", is_proto_sales_type(F.col("sales_type")).alias("is_proto"))


def clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current export of the plant, cleaned, one row per row_id."""
    return _run(spark, data_dir).demand


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the cleaning step over the plant's current export."""
    return reports.cleaning_audit(_run(spark, data_dir).plant_rows, CFG)


def map_routing_to_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routing of the cleaned demand and the line it runs on."""
    routings = _run(spark, data_dir).demand.select("routing").where(F.col("routing").isNotNull()).distinct()
    return cleaning.map_routing_to_line(routings, CFG).select("routing", "line")


def first_row_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first demand row of each article, which supplies its match keys."""
    return _run(spark, data_dir).first_rows.select(
        "material", "row_id", "sold_to", "is_proto", "routing", "length", "width", "thickness"
    )


# History


def cap_laser_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs without the laser runs above the plausible rate."""
    runs = history.cap_laser_rate(_run(spark, data_dir).history, CFG)
    return runs.select("run_id", "station", "rate_tph")


def trim_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped runs without those above their station's 90th percentile rate."""
    return _run(spark, data_dir).trimmed.select("run_id", "station", "rate_tph", "threshold")


def run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the day, the run before and the place in its day of each run."""
    return history.run_context(_run(spark, data_dir).history)


def line_rate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trimmed rate per station and prototype flag."""
    return reports.line_rate_calibration(_run(spark, data_dir).trimmed)


def run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start time of each run, and its display text."""
    h = _run(spark, data_dir).history
    t = run_time_of(F.col("run_date"), F.col("day_fraction"))
    return h.select("run_id", t.alias("run_time"), F.date_format(t, "dd/MM/yyyy HH:mm:ss").alias("run_text"))


# Matching


def _level(spark, data_dir, stats_fn, level):
    mi = _run(spark, data_dir, run_ids=True).match_inputs
    return matching.level_with_ids(mi, stats_fn(mi), level)


def match_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 0: runs whose article text contains the article number."""
    return _level(spark, data_dir, matching.level_article, 0)


def match_client_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 1: runs of the same client and flag with the same dimensions."""
    return _level(spark, data_dir, matching.level_client_dims, 1)


def match_client_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 2: runs of the same client and flag with the same thickness."""
    return _level(spark, data_dir, matching.level_client_thickness, 2)


def match_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 3: runs of the same client and flag."""
    return _level(spark, data_dir, matching.level_client, 3)


def match_line_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 4: the default rate of the routing's line."""
    return matching.level_line_default(_run(spark, data_dir).match_inputs).select("material", "rate_tph", "note")


def match_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's result from the lowest matching level, with its runs."""
    return _run(spark, data_dir, run_ids=True).cascade_with_ids.select("material", "level", "rate_tph", "run_ids", "note")


def match_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved results for cached articles, fresh matches for the others."""
    run = _run(spark, data_dir)
    return rating.match_cached(run.demand, run.trimmed, _cache(spark, data_dir), CFG)


def match_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand rows per match level."""
    run = _run(spark, data_dir)
    return reports.match_level_counts(run.demand, run.cascade)


def match_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable tag, run count and description of each article's match."""
    return evidence.match_provenance(_run(spark, data_dir, run_ids=True).cascade_with_ids)


def match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs behind each article's match, with time, rate, hours and tonnes."""
    run = _run(spark, data_dir, run_ids=True)
    runs = matching.level_runs(run.match_inputs, run.cascade)
    return evidence.match_evidence(run.cascade, runs, run.history)


def unmatched_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand whose article has no usable rate, per article."""
    run = _run(spark, data_dir)
    return reports.unmatched_demand_report(run.demand, run.cascade, run.first_rows)


# Conversion


def tonnes_to_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes and shifts per demand row and bucket at the article's rate."""
    run = _run(spark, data_dir)
    return conversion.tonnes_to_shifts(run.demand, run.cascade, CFG)


def drop_unrated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand rows whose ten shift values are all valid."""
    run = _run(spark, data_dir)
    return conversion.drop_unrated_rows(conversion.with_rates(run.demand, run.cascade)).select("row_id")


def drop_zero_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand rows whose ten buckets do not sum to zero, with that sum."""
    rows = conversion.drop_zero_demand(_run(spark, data_dir).demand)
    return rows.select("row_id", conversion.demand_total().alias("total"))


def project_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed demand, one row per row and bucket."""
    return _run(spark, data_dir).processed.select(*conversion.PROCESSED_COLUMNS)


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand rows behind each line, flag and bucket."""
    return _run(spark, data_dir).detail.select(
        "row_id", "bucket", "material", "line", "is_proto", "tonnes", "shifts", "sold_to", "ship_to", "active"
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross tonnes and shifts per line, flag and bucket."""
    return _run(spark, data_dir).summary


def gross_load_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross tonnes and shifts per line, flag and bucket from the raw tables, no cache."""
    return _run(spark, data_dir).summary


def processed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the processed rows as a new snapshot and returns them as read back."""
    run = _run(spark, data_dir)
    path = save_processed(run, work_dir(spark, "processed_snapshot", data_dir))
    return spark.read.schema(weekly.PROCESSED_SCHEMA).parquet(path).select(*conversion.PROCESSED_COLUMNS)


# Netting


def produced_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes already produced per demand article."""
    run = _run(spark, data_dir)
    materials = run.demand.where(F.col("material").isNotNull())
    return netting.produced_by_article(materials, run.t.output_log)


def produced_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each detail row's bucket already produced."""
    return _run(spark, data_dir).shared.select("row_id", "bucket", "share", "pct")


def clamp_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produced share as a percentage clamped to 0..100."""
    return _run(spark, data_dir).shared.select("row_id", "bucket", "pct")


def net_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining tonnes and shifts per line, flag and bucket."""
    return _run(spark, data_dir).net


def net_avg_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate per group weighted by the remaining share of active rows."""
    return netting.net_avg_rate(_run(spark, data_dir).netted)


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each detail row in its group by produced share."""
    return evidence.order_details(_run(spark, data_dir).shared)


def rate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slowest and fastest detail rows of each group."""
    return evidence.rate_extremes(_run(spark, data_dir).detail)


def detail_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of each detail row and title of its group."""
    return evidence.detail_labels(_run(spark, data_dir).detail, CFG)


# Planner inputs and board


def extra_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planner's extra tonnes and shifts per line, flag and week."""
    return planning.extra_load(raw.read_table(spark, data_dir, "extra_tonnes"), CFG)


def laser_proto_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laser prototype items per bucket."""
    return planning.laser_proto_load(raw.read_table(spark, data_dir, "laser_items"), CFG)


def roll_plan_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned shifts re-keyed to the current buckets."""
    return planning.roll_plan_forward(raw.read_table(spark, data_dir, "planned_shifts"), CFG)


def load_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net demand plus planner extras and laser items per line, flag and week."""
    return _run(spark, data_dir).board.select(*BOARD_COLUMNS)


def load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board with line subtotals and a grand total per bucket."""
    return planning.load_rollup(_run(spark, data_dir).board)


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals spread over months by weekday shares."""
    return planning.monthly_forecast(raw.read_table(spark, data_dir, "weekly_totals"), CFG)


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free stock over forecast per line and week."""
    return _run(spark, data_dir).coverage


def stock_coverage_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock coverage per week across lines."""
    return coverage.stock_coverage_overall(_run(spark, data_dir).coverage, CFG)


def shift_gap_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned shifts against required gross shifts per line and week."""
    run = _run(spark, data_dir)
    return planning.shift_gap(run.t.planned_shifts, run.summary, CFG)


# Comparisons


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, dropped and changed tonnes per line and week since the previous export."""
    return comparisons.export_changes(raw.read_table(spark, data_dir, "order_book"), CFG)


def backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts still open per line at the end of each week."""
    run = _run(spark, data_dir)
    return comparisons.backlog_catch_up(run.board, run.summary, run.t.planned_shifts, CFG)


def unknown_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand that no line lists, with the line that mostly made its article."""
    run = _run(spark, data_dir)
    return comparisons.unknown_routings(run.demand, run.history, CFG)


def match_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each match level's rate against the rates measured since."""
    run = _run(spark, data_dir)
    return comparisons.match_backtest(run.demand, run.history, BACKTEST_SINCE, CFG)


def outdated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rates that no longer agree with the run history, and the shifts they misstate."""
    run = _run(spark, data_dir)
    return comparisons.outdated_rates(run.demand, _cache(spark, data_dir), run.cascade, CFG)


def delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which week each open order gets made with the planned shifts."""
    run = _run(spark, data_dir)
    gap = planning.shift_gap(run.t.planned_shifts, run.summary, CFG)
    return outlook.delivery_forecast(run.netted, run.extra, run.laser, gap, CFG)


def month_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes each line has made this month and has still to make."""
    run = _run(spark, data_dir)
    return outlook.month_outlook(run.t.run_history, run.board, CFG)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order-book exports saved as one history of order lines."""
    table = f"{work_dir(spark, 'order_line_history', data_dir)}/order_lines"
    return order_history.extend_history(raw.read_table(spark, data_dir, "order_book"), table)


# Cache


def rate_cache_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cache lines parsed into one match result per article."""
    return _cache(spark, data_dir).select("material", "rate_tph", "run_ids", "note", "level")


def rejected_cache_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache lines that cannot be parsed."""
    return rejected_lines(raw.read_table(spark, data_dir, "rate_cache_lines"))


def rate_cache_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache written as text lines, returned as read back and parsed."""
    lines = cache_lines(_cache(spark, data_dir))
    folder = sinks.write_version(lines.select("text"), f"{work_dir(spark, 'rate_cache_export', data_dir)}/text", fmt="text")
    return cache_lines(import_lines(read_cache_text(spark, folder)))


def rate_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cache plus the fresh matches of articles it lacks, written as a new version."""
    run = _run(spark, data_dir, cache=_cache(spark, data_dir))
    saved = weekly.save_cache(run, work_dir(spark, "rate_cache_merge", data_dir))
    return saved.select("material", "level", "rate_tph", "run_ids", "note")


def rate_cache_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh match of every article, saved as the new cache, replacing the old."""
    result = _run(spark, data_dir, run_ids=True).cascade_with_ids.select("material", "level", "rate_tph", "run_ids", "note")
    path = sinks.write_version(result, f"{work_dir(spark, 'rate_cache_rebuild', data_dir)}/rate_cache")
    return spark.read.schema(CACHE_SCHEMA).parquet(path).select("material", "level", "rate_tph", "run_ids", "note")


# Whole runs


def weekly_load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full weekly run up to the published board."""
    out = work_dir(spark, "weekly_load_refresh", data_dir)
    return weekly.weekly_load_refresh(spark, load_tables(spark, data_dir), out, CFG)


def weekly_report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the processed rows and cache, then rebuilds the board from them alone."""
    out = work_dir(spark, "weekly_report_from_snapshot", data_dir)
    tables = load_tables(spark, data_dir)
    cache = weekly.save_cache(WeeklyRun(spark, tables, CFG, cache=import_lines(tables.rate_cache_lines)), out)
    save_processed(WeeklyRun(spark, tables, CFG, matches=cache), out)
    return report_from_snapshot(spark, tables, out, CFG)


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes board, detail and evidence for ``as_of``; returns the published board."""
    run = _run(spark, data_dir, run_ids=True)
    out = work_dir(spark, "publish_report", data_dir)
    board = run.board.select(*BOARD_COLUMNS)
    publish(run, out, board, run.cascade_with_ids)
    published = spark.read.parquet(f"{out}/board")
    return published.select(
        F.col("as_of").cast("date").alias("as_of"), "export_time", "line", "is_proto", "bucket", "tonnes", "shifts"
    )


# Daily work orders


def _orders(spark, data_dir):
    return raw.read_table(spark, data_dir, "work_orders")


def flag_proto_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prototype flag of each work order."""
    return _orders(spark, data_dir).select("row_id", "proto_marker", is_proto_marker(F.col("proto_marker")).alias("is_proto"))


def parse_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thickness, length and width read from each work order's format."""
    d = dims_of(F.col("format"))
    return _orders(spark, data_dir).select("row_id", "format", d["thickness"].alias("thickness"), d["length"].alias("length"), d["width"].alias("width"))


def format_number_eu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work order weights as European display text."""
    return _orders(spark, data_dir).select("row_id", eu_text(F.col("weight_t")).alias("weight_text"))


def adapt_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders mapped onto the match inputs."""
    return work_orders.adapt_work_orders(_orders(spark, data_dir))


def validate_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and normalised match keys of each work order."""
    return work_orders.validate_match_keys(_orders(spark, data_dir))


def _daily(spark, data_dir, run_ids=True):
    runs = history_scan(raw.read_table(spark, data_dir, "run_history"))
    return work_orders.match_work_orders(_orders(spark, data_dir), runs, CFG, run_ids=run_ids)


def match_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cascade for the work orders of all lines."""
    return _daily(spark, data_dir).select("row_id", "line", "material", "level", "rate_tph", "run_ids")


def work_order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each work order needs at its matched rate."""
    return work_orders.work_order_hours(_daily(spark, data_dir, run_ids=False)).select("row_id", "rate_tph", "hours")


def daily_work_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: rates and hours of every open work order, one saved cache per line."""
    orders, runs = _orders(spark, data_dir), history_scan(raw.read_table(spark, data_dir, "run_history"))
    matches = work_orders.match_articles(orders, runs, CFG).select("line", "material", "level", "rate_tph", "run_ids", "note")
    out = work_dir(spark, "daily_work_order_rates", data_dir)
    saved = spark.read.schema(matches.schema).parquet(sinks.write_version(matches, f"{out}/rate_cache", partition_by=["line"]))
    rated = work_orders.rated_orders(orders, saved.drop("run_ids"))
    return work_orders.work_order_hours(rated).select("row_id", "line", "order_no", "material", "level", "rate_tph", "hours")


def line_rate_caches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily matches saved as one text cache per line, as read back."""
    orders, runs = _orders(spark, data_dir), history_scan(raw.read_table(spark, data_dir, "run_history"))
    table = f"{work_dir(spark, 'line_rate_caches', data_dir)}/rate_caches"
    save_line_caches(work_orders.match_articles(orders, runs, CFG), table)
    lines = read_line_caches(spark, table)
    material = F.substring_index("text", ":", 1).cast("bigint")
    return lines.select("line", material.alias("material"), "text")


def work_orders_finished_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: the open work orders forecast to finish within today's shifts.

    Orders are worked in queue order at their daily matched rate; an order
    counts when its running hours fit in ``shifts_per_day`` shifts.
    """
    hours = work_orders.work_order_hours(_daily(spark, data_dir, run_ids=False))
    flags = work_orders.finished_today(hours.select("row_id", "line", "order_no", "weight_t", "hours"), CFG)
    return work_orders.finished_today_by_line(flags, CFG)


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-book exports streamed oldest first; the board of the latest one."""
    from plantload.streaming import refresh

    out = work_dir(spark, "refresh_stream", data_dir)
    return refresh.refresh_stream(spark, f"{data_dir}/order_book.parquet", load_tables(spark, data_dir), out, CFG)
