"""Sharding by balanced label propagation over links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.llm.tables import running_total, written


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Links each document with the first of its text: ``src, dst``.

    ``docs`` has ``doc_id`` and ``text_key``. A star per text has as many links as members.
    """
    hubs = docs.groupBy("text_key").agg(F.min("doc_id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    return docs.join(hubs, "text_key").where("doc_id <> dst").select(F.col("doc_id").alias("src"), "dst").distinct()


def propagate(nodes: DataFrame, links: DataFrame, shards: int, slack: float = 0.05) -> DataFrame:
    """Moves linked documents to the shards of those they follow: ``doc_id, shard``.

    Everyone starts in a shard drawn from the id. ``src`` of a link follows ``dst``; links must
    not lead in a circle, so what nobody leads holds still and the others come to rest. A
    document asks for the shard where most of those it follows are. A shard lets in as many as
    its free room (``slack`` above an even share) allows; which ones is drawn from the ids.
    This goes on until no shard that documents ask for has room.
    """
    start = nodes.select("doc_id").distinct().withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    total = start.count()
    links = written(links.select("src", "dst").distinct(), "links")
    linked = links.select(F.col("src").alias("doc_id")).union(links.select("dst")).distinct()
    free = start.join(linked, "doc_id", "left_anti")
    now = written(start.join(linked, "doc_id"), "shards")
    room = written(free.groupBy("shard").agg(F.count("*").alias("fixed")), "room")
    limit, turn = total / shards * (1 + slack), 0
    while True:
        near = links.join(now.withColumnRenamed("doc_id", "dst"), "dst").groupBy("src", "shard").count()
        wish = near.groupBy("src").agg(F.max(F.struct("count", "shard")).alias("best"))
        asked = now.join(wish.select(F.col("src").alias("doc_id"), F.col("best.shard").alias("wish")), "doc_id", "left")
        draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moving = F.coalesce(F.col("wish") != F.col("shard"), F.lit(False))
        asked = written(asked.select("doc_id", "shard", "wish", draw.alias("draw"), moving.alias("moving")), "wishes")
        held = asked.groupBy("shard").agg(F.count("*").alias("held"))
        wanted = asked.where("moving").groupBy(F.col("wish").alias("shard")).agg(F.count("*").alias("asking"))
        spare = F.lit(limit) - F.coalesce("fixed", F.lit(0)) - F.coalesce("held", F.lit(0))
        quota = wanted.join(held, "shard", "left").join(room, "shard", "left").where(spare >= 1).select(
            F.col("shard").alias("wish"), (spare / F.col("asking")).alias("share")
        )  # a row per shard at most
        quota = written(quota, "quota")
        if quota.isEmpty():
            return now.unionByName(free)
        moved = F.col("moving") & (F.col("draw") < F.col("share"))
        now = written(
            asked.join(F.broadcast(quota), "wish", "left")
            .select("doc_id", F.when(moved, F.col("wish")).otherwise(F.col("shard")).alias("shard")),
            "shards",
        )
        turn += 1


def assign(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Puts documents into shards whose row counts differ by one at most.

    Label propagation draws equal texts together, and copies that found no room join the label
    where most of their text is. The documents are then laid out by (label, text) and cut into
    even runs, so that a cut parts one text per boundary at most and only a text with more
    copies than a shard has room for fills several. Returns
    ``doc_id, size, text_crc32, shard, slot``: size is the text's UTF-8 bytes plus 16, slot
    counts from 0 without gaps. Null texts count as no bytes; repeated rows are rows of their
    own; rows without an id are laid out last; other columns are ignored; an empty table gives
    no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = written(
        docs.select(
            "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
        ),
        "sizes",
    )
    labels = propagate(sized, equal_text_links(sized), shards).withColumnRenamed("shard", "label")
    laid = written(sized.join(labels, "doc_id", "left"), "labels")
    most = laid.where("doc_id is not null").groupBy("text_key", "label").count().groupBy("text_key").agg(
        F.max_by("label", F.struct("count", "label")).alias("label"), F.count("*").alias("labels")
    )
    parted = most.where("labels > 1").select("text_key", F.col("label").alias("most"))
    laid = laid.join(parted, "text_key", "left").withColumns({"label": F.when(F.col("doc_id").isNotNull(), F.coalesce("most", "label")), "one": F.lit(1)})
    placed = running_total(laid, ["label", "text_key", "doc_id"], {"place": "one"})
    return cut_evenly(placed, sized.count(), shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def cut_evenly(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Cuts rows numbered by ``place`` into runs whose lengths differ by one at most."""
    small, larger = divmod(total, shards)
    head = larger * (small + 1)
    shard = F.when(F.col("place") < head, F.expr(f"place div {small + 1}")).otherwise(
        F.expr(f"{larger} + (place - {head}) div {max(small, 1)}")
    )
    first = F.col("shard") * small + F.least(F.col("shard"), F.lit(larger))
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("place") - first).cast("bigint"))


def with_shards(docs: DataFrame, shards: int = 40, order: tuple[str, ...] = ()) -> DataFrame:
    """The documents with all their columns and their ``shard`` and ``slot``.

    ``order`` names columns that together tell rows apart and in which order they are to be
    read: slots then follow it within each shard, and the result leaves these columns out. Rows
    that repeat a ``doc_id``, or have none, are told apart by a running number.
    """
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    placed = assign(docs, shards).select(F.col("doc_id").alias("_id"), "shard", "slot", number.alias("_number"))
    rest = [c for c in docs.columns if c not in ("shard", "slot", *order)]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_copy") == F.col("_number"))
    if not order:
        return docs.select(*rest, number.alias("_copy")).join(placed, same).select(*rest, "shard", "slot")
    keys = docs.select("doc_id", *order, number.alias("_copy")).join(placed, same).select(*order, "shard", F.lit(1).alias("one"))
    return docs.select(*rest, *order).join(running_total(keys, list(order), {"slot": "one"}, within=["shard"]), list(order)).select(*rest, "shard", "slot")
