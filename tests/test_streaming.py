"""The refresh stream against a sequential replay of the exports."""

import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.operators import cleaning, history, rating
from plantload.plans.weekly import BOARD_COLUMNS, WeeklyRun
from plantload.sources import load_tables, scan_history
from plantload.streaming.refresh import refresh_stream

CFG = PlanConfig()


def sequential_board(spark, tables):
    """Exports handled one at a time in snapshot order; first export holding an article wins."""
    ob = cleaning.distinct_rows(tables.order_book)
    runs = history.trim_percentile(scan_history(tables.run_history), CFG)
    snaps = sorted(r[0] for r in ob.select("snapshot_at").distinct().collect())
    cache = None
    for snap in snaps:
        export = cleaning.clean_exports(ob.where(F.col("snapshot_at") == snap), CFG).drop("snapshot_at")
        todo = export if cache is None else export.join(cache.select("material"), "material", "left_anti")
        fresh = rating.match_cascade(todo, runs, CFG).select("material", "level", "rate_tph", "run_ids", "note")
        cache = fresh if cache is None else cache.unionByName(fresh)
        cache = spark.createDataFrame(cache.collect(), cache.schema)
    return WeeklyRun(spark, tables, CFG, cache=cache).board.select(*BOARD_COLUMNS)


def land(df, path):
    """Writes a small export as one Parquet file, the way exports arrive."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(df.toArrow(), path)


def test_stream_matches_sequential_exports_and_resumes(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    tables = load_tables(spark, data)
    ob = tables.order_book
    snaps = sorted(r[0] for r in ob.select("snapshot_at").distinct().collect())
    src = os.path.join(scratch, "exports")
    # Land the oldest export in two parts: its last rows arrive after the newest export.
    first = ob.where(F.col("snapshot_at") == snaps[0])
    late = first.where(F.col("row_id") % 5 == 0)
    parts = [first.subtract(late)] + [ob.where(F.col("snapshot_at") == s) for s in snaps[1:]] + [late]
    out = os.path.join(scratch, "work")
    for i, part in enumerate(parts[:2]):
        land(part, os.path.join(src, f"order_book_{i}.parquet"))
    refresh_stream(spark, src, tables, out, CFG, files_per_batch=1)
    for i, part in enumerate(parts[2:], start=2):
        land(part, os.path.join(src, f"order_book_{i}.parquet"))
    got = refresh_stream(spark, src, tables, out, CFG, files_per_batch=1)
    again = refresh_stream(spark, src, tables, out, CFG, files_per_batch=1)
    want = sequential_board(spark, tables)
    key = ["line", "is_proto", "bucket"]

    def rows(df):
        return sorted((r.line or "", r.is_proto, r.bucket, r.week_start, round(r.tonnes, 9), round(r.shifts, 9)) for r in df.collect())

    assert rows(got) == rows(want)
    assert rows(again) == rows(got)
    assert got.select(*key).distinct().count() == got.count()


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_no_export_is_an_error(spark, data_root, scratch):
    os.makedirs(os.path.join(scratch, "none"))
    with pytest.raises(FileNotFoundError):
        refresh_stream(spark, os.path.join(scratch, "none"), load_tables(spark, os.path.join(data_root, "sf0.001")), os.path.join(scratch, "out"), CFG)


def test_late_files_count_however_old_they_are(spark, data_root, scratch):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    src, out = os.path.join(scratch, "exports"), os.path.join(scratch, "work")
    land(tables.order_book.where("row_id % 2 = 0"), os.path.join(src, "first.parquet"))
    refresh_stream(spark, src, tables, out, CFG)
    late = os.path.join(src, "late.parquet")
    land(tables.order_book.where("row_id % 2 <> 0"), late)
    old = os.path.getmtime(late) - 20 * 86400
    os.utime(late, (old, old))
    got = refresh_stream(spark, src, tables, out, CFG)
    whole = refresh_stream(spark, os.path.join(data_root, "sf0.001", "order_book.parquet"), tables, os.path.join(scratch, "whole"), CFG)
    assert rows_of(got) == rows_of(whole)
