"""Benchmark decontamination by winnowed word fingerprints.

Of every ``WINDOW - GRAM + 1`` neighbouring word k-grams the one with the least hash is a
fingerprint. Two texts that share ``WINDOW`` words in a row hold the same k-grams there, so
they share a fingerprint: joining these finds every shared span of that length, with a
fraction of the rows that all k-grams would take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantload.llm.tables import lower_ascii, written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW, GRAM = 10, 5
#: Rows of the benchmark side up to which a join sends it to all executors.
SMALL = 200_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def starts(items: str, length: int) -> Column:
    """Indexes from 0 at which ``length`` elements of the array column begin."""
    last = F.size(items) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def grams(length: int) -> Column:
    return F.transform(starts("words", length), lambda i: F.xxhash64(F.slice("words", i + 1, length)))


def fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """``key, print`` of texts with an array of ``words``; texts under ``WINDOW`` words have none."""
    hashed = texts.select(key, grams(GRAM).alias("grams"))
    span = WINDOW - GRAM + 1
    picked = F.transform(starts("grams", span), lambda i: F.array_min(F.slice("grams", i + 1, span)))
    return hashed.select(key, F.explode(F.array_distinct(picked)).alias("print"))


def sized(df: DataFrame) -> DataFrame:
    """Marks a join side for broadcast if it is counted to be small."""
    return F.broadcast(df) if df.count() <= SMALL else df


def spans(texts: DataFrame, key: str, length: int) -> DataFrame:
    """Every run of ``length`` words: ``key, start, length, span``."""
    runs = F.transform(starts("words", length), lambda i: F.struct(i.alias("start"), F.array_join(F.slice("words", i + 1, length), " ").alias("span")))
    return texts.select(key, F.explode(runs).alias("run")).select(key, "run.start", F.lit(length).alias("length"), "run.span")


def hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every place where a document holds a window of an item: ``doc_id, start, length, item_id``.

    A window is ``WINDOW`` words in a row, or a whole item that is shorter. Items too short for
    a fingerprint are found by the hashes of all runs of their length. Candidates are then
    compared as text, so that no hash decides.
    """
    items = written(items.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0").distinct(), "items")
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    long_items = items.where(F.size("words") >= WINDOW)
    found = fingerprints(texts, "doc_id").join(sized(fingerprints(long_items, "item_id").select("print").distinct()), "print", "left_semi")
    lengths = [r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]
    windows = spans(long_items, "item_id", WINDOW)
    for length in lengths:  # nine at most
        short = items.where(F.size("words") == length)
        runs = texts.select("doc_id", F.explode(F.array_distinct(grams(length))).alias("print"))
        found = found.select("doc_id", "print").unionByName(
            runs.join(sized(short.select(F.explode(grams(length)).alias("print")).distinct()), "print", "left_semi").select("doc_id", "print")
        )
        windows = windows.unionByName(spans(short, "item_id", length))
    candidates = written(found.select("doc_id").distinct(), "candidates")
    suspects = docs.join(candidates, "doc_id", "left_semi").select("doc_id", words(F.col("text")).alias("words"))
    windows = sized(written(windows.select("item_id", "span").distinct(), "windows"))
    held = None
    for length in [WINDOW, *lengths]:
        some = spans(suspects, "doc_id", length)
        held = some if held is None else held.unionByName(some)
    return held.join(windows, "span").select("doc_id", "start", "length", "item_id")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What of each document occurs in the benchmark: ``doc_id, n_words, n_hit, item_ids``.

    ``n_hit`` counts words inside any occurrence, each once; ``item_ids`` are sorted strings.
    Documents without hits have 0 and an empty list; null and empty texts have no words.
    ``doc_id`` names a document; repeated rows give repeated results. Other columns are
    ignored; with an empty benchmark nothing is hit.
    """
    found = written(hits(docs, items), "hits")
    inside = found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    counted = inside.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    named = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    counted = counted.join(named, "doc_id")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_words.alias("n_words")).join(counted, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    return docs.join(hits(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
