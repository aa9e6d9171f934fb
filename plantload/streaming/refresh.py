"""Refresh the board as order-book exports land, oldest export first.

The order book is read as a file stream.  An export is the set of rows that
share ``snapshot_at``; rows may land late, after a newer export, and still
belong to their own export.  Each micro-batch:

1. lands its rows as a new version of the ``landed`` table, keyed by batch
   id, so a replayed batch is not counted twice;
2. extends the rate cache: an article keeps the match computed from the
   first row of the earliest export that held it.  That is the minimum of
   ``(snapshot_at, row_id)`` over the article's cleaned rows, so the cache is
   a pure function of the landed rows and late rows of an older export
   correct it without replaying exports one by one.  Only articles that are
   new, or whose first row moved back, are matched again;
3. writes the cache as a new version (never over its own input) and
   publishes a board for each export of the batch that is no older than the
   newest one landed before, oldest first, and last of all for the newest.

Progress lives in the stream checkpoint under the work folder, so a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantload.config import PlanConfig
from plantload.operators import cleaning, history, matching, rating
from plantload.plans.weekly import BOARD_COLUMNS, WeeklyRun
from plantload.session import reused
from plantload.sources import scan_history
from plantload.sources.sinks import committed_versions, read_latest, write_version
from plantload.sources.tables import SCHEMAS, Tables

ENTRY_SCHEMA = (
    "material bigint, level int, rate_tph double, run_ids array<bigint>, note string, "
    "first_export timestamp_ntz, first_row_id bigint"
)

#: Board versions are numbered by batch, then by export; a batch holds fewer exports than this.
EXPORTS_PER_BATCH = 10_000


def landed_rows(spark: SparkSession, out_dir: str, below: int | None = None) -> DataFrame | None:
    """Every order-book row landed so far (``below``: by earlier batches), one copy per ``(row_id, snapshot_at)``."""
    paths = [p for n, p in committed_versions(spark, f"{out_dir}/landed") if below is None or n < below]
    if not paths:
        return None
    return cleaning.distinct_rows(spark.read.schema(SCHEMAS["order_book"]).parquet(*paths))


def first_holders(exports: DataFrame) -> DataFrame:
    """Per article: the keys of its first row in the earliest export holding it."""
    cols = ("snapshot_at", "row_id", "sold_to", "is_proto", "routing", "length", "width", "thickness")
    first = F.min(F.struct(*cols)).alias("f")
    return (
        exports.where(F.col("material").isNotNull())
        .groupBy("material")
        .agg(first)
        .select("material", *[F.col(f"f.{c}").alias(c) for c in cols])
    )


def extend_cache(old: DataFrame | None, holders: DataFrame, runs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """The cache after new rows: old entries stay unless an earlier row now holds the article."""
    spark = holders.sparkSession
    if old is None:
        old = spark.createDataFrame([], ENTRY_SCHEMA)
    cur = old.select("material", F.struct("first_export", "first_row_id").alias("_old"))
    stale = holders.join(cur, "material", "left").where(
        F.col("_old").isNull() | (F.struct(F.col("snapshot_at").alias("first_export"), F.col("row_id").alias("first_row_id")) < F.col("_old"))
    ).drop("_old")
    keys = rating.weekly_keys(stale)
    mi = matching.prepare(keys, runs, rating.weekly_defaults(spark, cfg), cfg, run_ids=True)
    fresh = matching.with_run_ids(mi, matching.cascade(mi)).join(
        stale.select("material", F.col("snapshot_at").alias("first_export"), F.col("row_id").alias("first_row_id")), "material"
    )
    kept = old.join(stale.select("material"), "material", "left_anti")
    return kept.unionByName(fresh.select(*[c.split()[0] for c in ENTRY_SCHEMA.split(", ")]))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: Tables, out_dir: str, cfg: PlanConfig) -> None:
    """One micro-batch: land rows, extend the cache, publish a board per export."""
    before = landed_rows(spark, out_dir, below=batch_id)
    newest = before.agg(F.max("snapshot_at")).first()[0] if before is not None else None
    folder = write_version(batch, f"{out_dir}/landed", number=batch_id, replace=False)
    landed = landed_rows(spark, out_dir)
    exports = reused(cleaning.clean_exports(landed, cfg))
    runs = history.trim_percentile(scan_history(tables.run_history), cfg)
    old = read_latest(spark, f"{out_dir}/cache", ENTRY_SCHEMA)
    cache_path = write_version(extend_cache(old, first_holders(exports), runs, cfg), f"{out_dir}/cache", number=batch_id + 1)
    cache = spark.read.schema(ENTRY_SCHEMA).parquet(cache_path).drop("first_export", "first_row_id")
    arrived = spark.read.schema(SCHEMAS["order_book"]).parquet(folder).select("snapshot_at").distinct().collect()
    arrived = {r[0] for r in arrived if r[0] is not None}
    boards = sorted(t for t in arrived | ({newest} - {None}) if newest is None or t >= newest)
    for place, export in enumerate(boards):
        known = Tables(**{**tables.__dict__, "order_book": landed.where(F.col("snapshot_at") <= F.lit(export))})
        board = WeeklyRun(spark, known, cfg, cache=cache).board.select(*BOARD_COLUMNS)
        write_version(board, f"{out_dir}/board", number=batch_id * EXPORTS_PER_BATCH + place)


def start_refresh(
    spark: SparkSession,
    source: str,
    tables: Tables,
    out_dir: str,
    cfg: PlanConfig | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the refresh stream over ``source``: one export file, or a folder of them."""
    cfg = cfg or PlanConfig()
    # which files are new is told by the record of those taken in, never by their dates
    reader = spark.readStream.schema(SCHEMAS["order_book"]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = source.rstrip("/").rpartition("/")
    stream = reader.parquet(f"{folder}/{{{name}}}")  # as a pattern, a stream takes a single file too
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, tables, out_dir, cfg)
    ).option("checkpointLocation", f"{out_dir}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def refresh_stream(
    spark: SparkSession, source: str, tables: Tables, out_dir: str, cfg: PlanConfig | None = None, **kw
) -> DataFrame:
    """Runs the stream over every export available now; returns the latest published board.

    Raises an error where no export was ever found.
    """
    q = start_refresh(spark, source, tables, out_dir, cfg, **kw)
    q.awaitTermination()
    board = read_latest(spark, f"{out_dir}/board")
    if board is None:
        raise FileNotFoundError(f"no order-book export under {source}")
    return board.select(*BOARD_COLUMNS)
