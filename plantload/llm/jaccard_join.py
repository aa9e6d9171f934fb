"""Exact similarity join of word n-gram sets, on prefixes of tokens and token pairs.

Every text's distinct n-grams are sorted, rare ones first. Two similar sets must share some of
their first tokens, so only these are indexed. A rare token is indexed alone. Where a text has
too few rare tokens, the prefix goes on into frequent ones, which are indexed as pairs of
neighbours: a missing token breaks two pairs and an added one breaks one, so a prefix that is
longer by that much still holds a common pair. What shares an index entry is then compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantload.llm.components import components
from plantload.llm.tables import written
from plantload.llm.words import UP, mixed, shingle_sets

#: Texts that may share a token before it counts as frequent.
RARE = 8
#: Bands of least tokens by which texts of larger groups first find partners, and tokens in each.
BANDS, DEPTH = 16, 3
#: Size of the map of frequent tokens, as a power of two of bits. Tokens that fall on the same
#: bit are frequent together, which costs time but no links.
MAP_BITS = 26
#: 64-bit numbers in the sketch of a token set; each bit says if an odd number of tokens falls on it.
SKETCH = [f"bits{i}" for i in range(16)]


def frequent_tokens(docs: DataFrame, words: int, rare: int = RARE) -> np.ndarray:
    """A map of bits, set where a token begins like one that over ``rare`` texts hold.

    Counts all tokens of all texts. A task sorts its tokens and deals them out by ranges, as
    packed numbers; each range is counted on its own.
    """
    ranges = 1 << min(16, max(4, math.ceil(math.log2(docs.count() / 4096 + 1))))
    width = 32 - int(math.log2(ranges))

    def deal(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            tokens = np.sort(np.concatenate(found) >> np.uint64(32)).astype(np.uint32) if found else np.zeros(0, np.uint32)
            cuts = np.searchsorted(tokens, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(width))
            # byte by byte, so that the sorted high bytes shrink when compressed
            packed = [tokens[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch({"part": pa.array(range(ranges), pa.int32()), "tokens": pa.array(packed, pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(t.as_py(), np.uint8).reshape(4, -1).T.reshape(-1).copy().view(np.uint32) for t in table.column("tokens")]
        tokens = np.sort(np.concatenate(packed))
        often = tokens[rare:][tokens[rare:] == tokens[: len(tokens) - rare]]
        part = table.column("part")[0].as_py()
        bits = np.zeros(1 << (MAP_BITS - int(math.log2(ranges))), bool)
        bits[(often >> np.uint32(32 - MAP_BITS)) - np.uint32(part * len(bits))] = True
        return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    dealt = docs.select("text").mapInArrow(deal, "part int, tokens binary")
    counted = dealt.groupBy("part").applyInArrow(count, "part int, bits binary").collect()
    size = (1 << MAP_BITS) // 8 // ranges
    return np.frombuffer(b"".join(b for _, b in sorted((r.part, bytes(r.bits)) for r in counted)) or bytes(size * ranges), np.uint8)


def signatures(tokens: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """The index entries of a sorted token set, and whether they are rare tokens only."""
    top = (tokens >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    often = (common[top >> 3] >> (7 - (top & 7)).astype(np.uint8)) & 1 == 1
    rare, missing = tokens[~often], (100 - percent) * len(tokens) // 100
    if len(rare) > missing:
        return rare[: missing + 1], True
    rest = tokens[often][: 2 * ((100 - percent) * len(tokens) - 100 * len(rare)) // 100 + 2]
    return np.concatenate((rare, mixed(rest[:-1] * np.uint64(3) + rest[1:]))), False


def index(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document with ``doc_id, size, node``, and one per index entry with ``entry, rank``.

    ``node`` names the token set, so copies share it; a task indexes each set once. ``rank`` is
    the entry's place in a prefix of rare tokens only, else -1.
    """
    common = frequent_tokens(docs, words)

    def read(batches):
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, entries, of, ranks = [], [], [], [], []
            for i, tokens in enumerate(shingle_sets(batch.column("text"), words)):
                node = int(mixed(tokens + np.uint64(7)).sum(dtype=np.uint64).astype(np.int64)) if len(tokens) else None
                nodes.append(node)
                sizes.append(len(tokens))
                if node is None or node in seen:
                    continue
                seen.add(node)
                found, alone = signatures(tokens, common, percent)
                entries.append(found)
                of.append(np.full(len(found), i))
                ranks.append(np.arange(len(found)) if alone else np.full(len(found), -1))
            node, size = pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32())
            none = pa.nulls(len(nodes), pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "node": node, "size": size, "entry": none, "rank": none.cast(pa.int32())})
            if entries:
                at = pa.array(np.concatenate(of))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(at), "node": node.take(at), "size": size.take(at),
                    "entry": np.concatenate(entries).view(np.int64), "rank": np.concatenate(ranks).astype(np.int32),
                })

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, node bigint, size int, entry bigint, rank int")


def plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that can still be similar, given the entries they share: ``a, b, shared``.

    Of two prefixes of rare tokens, the one that ends first lies within the other's reach. All
    its tokens that the other lacks are missing there, and so are the other's up to the last
    common one; together they must not exceed what similar sets may differ in.
    """
    found = pairs.groupBy("a", "b").agg(
        F.count_distinct("entry").alias("shared"), *[F.max(c).alias(c) for c in ("size_a", "size_b", "rank_a", "rank_b")],
        F.min(F.least("rank_a", "rank_b")).alias("alone"),
    )
    slack = 100 - percent

    def fits(x: str, y: str):
        lost = F.floor(F.col(f"size_{x}") * slack / 100) + 1 - F.col("shared")
        extra = F.greatest(F.col(f"rank_{y}") + 1 - F.col("shared"), F.lit(0))
        return 100 * F.greatest(lost, F.lit(0)) + percent * extra <= slack * F.col(f"size_{x}")

    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return found.where(sizes & ((F.col("alone") < 0) | fits("a", "b") | fits("b", "a"))).select("a", "b", "shared")


def token_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The packed token set, its sketch and its bands, for one document per node of ``nodes`` (``node, doc_id``).

    Two sketches can't differ in more bits than the sets do in tokens. A band is a hash of the
    least tokens of some parts that all tokens are dealt to, so similar sets often agree in one.
    """

    def read(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            width = 64 * len(SKETCH)
            odd = [np.bincount((t % np.uint64(width)).astype(np.int64), minlength=width).astype(np.uint8) & 1 for t in found]
            bits = np.packbits(np.array(odd, np.uint8).reshape(-1, width), axis=1).view(np.int64)
            least = np.full((len(found), BANDS * DEPTH), 2**64 - 1, np.uint64)
            for row, t in zip(least, found):
                np.minimum.at(row, (t % np.uint64(BANDS * DEPTH)).astype(np.int64), t)
            bands = mixed((least.reshape(-1, BANDS, DEPTH) * UP[1 : DEPTH + 1]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            held = {
                "node": batch.column("node"), "tokens": pa.array([t.tobytes() for t in found], pa.binary()),
                "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            }
            yield pa.record_batch(held | {name: pa.array(bits[:, i].copy()) for i, name in enumerate(SKETCH)})

    schema = "node bigint, tokens binary, bands array<bigint>, " + ", ".join(f"{name} bigint" for name in SKETCH)
    return docs.select("doc_id", "text").join(nodes, "doc_id").select("node", "text").mapInArrow(read, schema)


def close(x: str, y: str, percent: int) -> Column:
    """Whether two sets of joined rows may be similar, by their sketches and sizes."""
    differ = sum((F.bit_count(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))) for name in SKETCH), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def banded(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b``: each set with two of those that agree with it in a band, for each band."""
    rows = sets.withColumn("size", F.length("tokens") / 8).drop("tokens")
    dealt = rows.select("node", F.explode("bands").alias("band"))
    drawn = dealt.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    met = dealt.join(drawn, "band").select("node", F.explode(F.array("a", "b")).alias("with")).where("node <> with").distinct()
    rows = rows.drop("bands")
    found = met.join(rows.alias("x"), "node").join(rows.alias("y"), F.col("with") == F.col("y.node")).where(close("x", "y", percent))
    return found.select(F.least("x.node", "with").alias("a"), F.greatest("x.node", "with").alias("b"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole token sets reach the similarity."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep, pa.bool_()))

    sets = sets.select("node", "tokens")
    full = pairs.select("a", "b").join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return full.mapInArrow(compare, "a bigint, b bigint")


def clusters(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked by similarity: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of distinct ``words``-grams have a Jaccard similarity of
    ``percent`` or more. Words lie between ASCII blanks, without regard to the case of A to Z;
    fewer words than ``words`` are one n-gram. ``component_id`` is the least ``doc_id`` that
    links lead to. Null, empty and blank texts have no n-grams and link with nothing. Repeated
    rows are copies. Other columns are ignored; an empty table gives no rows.

    No entry of the index gives all its pairs: up to ``RARE`` texts are compared with each
    other, of more each with those that agree with it in a band; only texts that end up in different
    components though they share an entry are then compared one by one, where sketches of their
    sets leave it open.
    """
    docs = docs.select("doc_id", "text")
    indexed = written(index(docs, words, percent), "index")
    named = indexed.where("entry is null").select("doc_id", "size", "node")
    entries = indexed.where("entry is not null").select("entry", "node", "size", "rank")
    held = entries.groupBy("entry").agg(F.min("node").alias("least"), F.max("node").alias("last"), F.count("*").alias("n")).where("least <> last")
    shared = written(entries.join(held.select("entry", "n"), "entry").distinct(), "shared")
    few, many = shared.where(F.col("n") <= RARE), shared.where(F.col("n") > RARE)
    sides = [few.select("entry", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "rank")]) for s in "ab"]
    near = plausible(sides[0].join(sides[1], "entry").where("node_a < node_b").withColumnsRenamed({"node_a": "a", "node_b": "b"}), percent)
    near = written(near.select("a", "b"), "pairs")

    large = many.select("node").distinct()
    wanted = near.select(F.col("a").alias("node")).union(near.select("b")).union(large).distinct()
    nodes = named.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(wanted, "node", "left_semi")
    sets = written(token_sets(docs, nodes, words), "sets")
    pairs = near.unionByName(banded(sets.join(large, "node", "left_semi"), percent)).distinct()
    links = written(similar(pairs, sets, percent), "links")
    grouped = components(links)

    many = many.select("entry", "node", "size").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    many = written(many, "many")
    sizes = many.groupBy("entry", "component").count()
    main = sizes.groupBy("entry").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    unsettled = many.join(main, "entry")
    lowest = unsettled.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("entry")), 1, 8).alias("lowest"))
    marked = unsettled.join(lowest, "node").join(sets.drop("tokens", "bands"), "node")
    # texts that share many entries meet at the lowest ones only
    met = F.coalesce(F.array_min(F.array_intersect("x.lowest", "y.lowest")), F.col("x.entry")) < F.col("x.entry")
    x, y = marked.where("component <> main").alias("x"), marked.alias("y")
    rest = x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.component") != F.col("y.component")) & close("x", "y", percent) & ~met)
    rest = written(rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "rest")
    if not rest.isEmpty():
        grouped = components(grouped.toDF("a", "b").unionByName(similar(rest, sets, percent)))  # stars need fewer steps than links

    placed = written(named.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies, with all their columns: the least id of each group stays.

    Rows without an id can't be told apart, so all of them stay.
    """
    kept = clusters(docs, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).unionByName(unnamed)
