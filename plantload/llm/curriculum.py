"""Mixing sources along a curriculum whose weights change during training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.llm.tables import running_total, written

#: Weight of a source at the start and at the end of training, dealt to the sources in
#: order and repeating; between the two it runs in a straight line. Averages: 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, schedules=SCHEDULES, epochs: float = 1.5, most: int = 2) -> DataFrame:
    """The words to take from each source: ``source, source_size, early, late, target``.

    The mix takes ``epochs`` times all words. Sources share them by weight, the integral of
    their schedule; none gives over ``most`` times its size, and what it can't give is shared
    anew among the others by weight. Null is a source of its own, the last in order.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    ranked = running_total(sources, ["source"], {"place": "one"})
    turn = F.col("place") % len(schedules) + 1
    early, late = (F.element_at(F.array(*[F.lit(s[i]) for s in schedules]), turn.cast("int")) for i in (0, 1))
    ranked = written(
        ranked.select("source", "source_size", early.alias("early"), late.alias("late"))
        .withColumn("weight", (F.col("early") + F.col("late")) / 2)
        .withColumn("cap", most * F.col("source_size")),
        "sources",
    )
    budget = epochs * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.col("cap") <= F.col("weight") * F.lit(0.0)
    while True:  # each pass closes at least one more source, or ends
        given, weight = ranked.agg(
            F.sum(F.when(full, F.col("cap")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight or (budget - given) / weight <= level:
            break
        level = (budget - given) / weight
        full = F.col("cap") <= F.col("weight") * F.lit(level)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level))
    return ranked.select("source", "source_size", "early", "late", target.alias("target"))


def position(share, early, late):
    """The time in training (0 to 1) by which a source has given ``share`` of its words.

    Inverts the integral of a weight that runs in a straight line from ``early`` to ``late``.
    """
    root = F.sqrt(early * early + (late * late - early * early) * share)
    return F.coalesce(F.try_divide(share * (early + late), early + root), F.lit(0.0))


def mix(docs: DataFrame, schedules=SCHEDULES, epochs: float = 1.5, most: int = 2, seed: int = 11) -> DataFrame:
    """How much of each document the mix takes, and when; sorted by training position.

    A source gives its documents whole, in an order drawn from their ids, pass after pass,
    until its target is met; only the document that crosses the target is cut there. Returns
    ``doc_id, size, source, source_size, target, taken, passes, position``: ``taken`` counts
    words with repeats, ``passes`` how often the document is begun, ``position`` when for
    the first time (null if never); ``before, early, late`` place later passes. Null and empty texts have size 0 and are never begun. Other columns are
    ignored; an empty table gives no rows; reruns agree.
    """
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    )
    ordered = written(running_total(sizes, ["draw", "doc_id"], {"before": "size"}, within=["source"]), "ordered")
    targets = source_targets(ordered, schedules, epochs, most)
    joined = ordered.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, ordered.source.eqNullSafe(targets.source)).drop(targets.source)
    whole = F.round("target").cast("bigint")
    rounds = F.coalesce(F.try_divide(whole, F.col("source_size")).cast("bigint"), F.lit(0))
    rest = F.greatest(F.lit(0), F.least(F.col("size"), whole - rounds * F.col("source_size") - F.col("before")))
    begun = F.when(F.col("size") > 0, rounds + (rest > 0).cast("bigint")).otherwise(0)
    share = (F.col("before") / F.greatest("target", F.lit(1.0))).cast("double")
    return joined.select(
        "doc_id", "size", "source", "source_size", "target",
        (rounds * F.col("size") + rest).alias("taken"), begun.alias("passes"),
        F.when(begun > 0, position(share, F.col("early"), F.col("late"))).alias("position"), "before", "early", "late",
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order in which a training run reads them, with all their columns.

    Each is there as often as :func:`mix` begins it, so some repeat and some are left out. Rows
    that share an id, or have none, are read one after another, as often as the first of them.
    """
    begun = F.min(F.struct("before", "passes", "source_size", "target", "early", "late")).alias("first")
    mixed = mix(docs, **options).where("passes > 0").groupBy("doc_id").agg(begun).select(F.col("doc_id").alias("_id"), "first.*")
    share = (F.col("pass") * F.col("source_size") + F.col("before")) / F.greatest("target", F.lit(1.0))
    turns = mixed.select("*", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("pass"))
    turns = turns.select("_id", position(share.cast("double"), F.col("early"), F.col("late")).alias("_position"))
    return docs.join(turns, docs.doc_id.eqNullSafe(turns["_id"])).orderBy("_position", "doc_id").select(docs.columns)
