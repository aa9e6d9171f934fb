"""Ranked word search: every document scored against stated queries through K2-treaps.

The queries' terms and the documents make a grid whose points hold how much a term adds to a
document's score. Each range of documents gets a quadtree over its part of the grid: a cell is
split into four until single points are left, empty cells are left out, and each cell stores the
greatest value inside it. A query follows the paths of all its terms down the tree together. For
a range of documents, the sum over its terms' cells bounds every score inside, so the most
promising ranges are split first and those that can't reach the best results are never opened.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.llm.tables import lower_ascii, written
from plantload.llm.words import texts, word_hashes

#: Bytes of words: ASCII letters and digits, and all of every letter beyond ASCII.
SPACED = np.where(
    np.array([b >= 128 or chr(b).isalnum() for b in range(256)]), np.arange(256), 32
).astype(np.uint8)
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Different terms that one pass over the grid serves; more queries are dealt to more passes.
TERMS = 200_000
#: Cells of terms that a search looks at together.
CELLS = 1 << 16
#: Documents, as a power of two, in the ranges in which each term has a cell of its own.
RANGE_BITS = 8


@dataclass
class Treap:
    """A quadtree over terms and documents, level by level from the root.

    ``top[d]`` is the greatest value of each cell of level ``d``; its first entry stands for
    empty cells. ``below[d]`` has for each cell the numbers of its four quarters in the next
    level. ``splits[d]`` says how a cell becomes four: into so many parts by document, after
    which the bits of its terms and of its documents that are still undecided.
    """

    splits: list[tuple[int, int, int]]
    top: list[np.ndarray]
    below: list[np.ndarray]


def split_plan(term_bits: int, document_bits: int) -> list[tuple[int, int, int]]:
    """How cells are split, level by level.

    Cells are halved both ways. Before that, as many are quartered by term as it takes to tell
    terms apart while ranges still hold ``RANGE_BITS`` of documents; the rest is quartered by document.
    """
    plan = []
    while term_bits or document_bits:
        if term_bits > max(0, document_bits - RANGE_BITS):
            parts, term_bits = 1, max(0, term_bits - 2)
        elif term_bits or document_bits == 1:
            parts, term_bits, document_bits = 2, max(0, term_bits - 1), document_bits - 1
        else:
            parts, document_bits = 4, document_bits - 2
        plan.append((parts, term_bits, document_bits))
    return plan


def quarter(parts: int, term, column):
    """Which quarter of its cell a point is in, by the last bits of its term and document."""
    return term & 3 if parts == 1 else column & 3 if parts == 4 else (term & 1) * 2 + (column & 1)


def build(term: np.ndarray, column: np.ndarray, value: np.ndarray, splits: list[tuple[int, int, int]]) -> Treap:
    """The tree over the points of a grid."""
    code = np.zeros(len(term), np.int64)
    for parts, term_bits, document_bits in splits:
        code = code << 2 | quarter(parts, term >> term_bits, column >> document_bits)
    order = np.argsort(code)
    code, value = code[order], value[order]
    top, below = [np.concatenate(([0], value))], []
    for _ in splits:
        parent = code >> 2
        new = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
        quarters = np.zeros((len(new) + 1, 4), np.int32)
        quarters[np.repeat(np.arange(1, len(new) + 1), np.diff(np.concatenate((new, [len(code)])))), code & 3] = np.arange(1, len(code) + 1)
        value, code = np.maximum.reduceat(value, new), parent[new]
        top.append(np.concatenate(([0], value)))
        below.append(quarters)
    return Treap(splits, top[::-1], below[::-1])


class Best:
    """The highest scores of each query so far, ties to the least document."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.found = [np.zeros((0, 2), np.int64) for _ in range(queries)]
        self.least = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        order = np.argsort(query, kind="stable")
        query, pairs = query[order], np.stack((-score[order], doc[order]), axis=1)
        cuts = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1])))
        for q, new in zip(query[cuts].tolist(), np.split(pairs, cuts[1:])):
            held = np.concatenate((self.found[q], new))
            self.found[q] = held[np.lexsort((held[:, 1], held[:, 0]))[: self.most]]
            if len(self.found[q]) == self.most:
                self.least[q] = -self.found[q][-1, 0]


def search(treap: Treap, queries: np.ndarray, terms: np.ndarray, docs: np.ndarray, best: Best) -> None:
    """Adds the best documents of one tree for some queries.

    ``terms`` has a row for each of ``queries``, filled up with -1. The ranges that promise most
    are split first; equal promises are opened too, as ties go to the least document.
    """
    who = np.arange(len(queries))
    cells = np.where(terms >= 0, 1, 0).astype(np.int32)
    waiting = [(np.zeros(len(who), np.int64), who, np.zeros(len(who), np.int64), cells, treap.top[0][cells].sum(axis=1))]
    width = max(1, CELLS // terms.shape[1])
    while waiting:
        level, who, column, cells, bound = (np.concatenate(part) for part in zip(*waiting))
        open_ = np.flatnonzero(bound >= best.least[queries[who]])
        if len(open_) > width:
            promise = bound[open_] / np.maximum(best.least[queries[who[open_]]], 1)
            chosen = np.zeros(len(open_), bool)
            # deeper ranges first among equals, so that few ranges wait
            chosen[np.lexsort((-level[open_], -promise))[:width]] = True
            rest, open_ = open_[~chosen], open_[chosen]
            waiting = [(level[rest], who[rest], column[rest], cells[rest], bound[rest])]
        else:
            waiting = []
        for depth in np.unique(level[open_]).tolist():
            at = open_[level[open_] == depth]
            parts, term_bits, _ = treap.splits[depth]
            row = terms[who[at]] >> term_bits
            for part in range(parts):
                inner = treap.below[depth][cells[at], quarter(parts, row, part)]
                reach = treap.top[depth + 1][inner].sum(axis=1)
                good = np.flatnonzero((reach > 0) & (reach >= best.least[queries[who[at]]]))
                place = column[at][good] * parts + part
                if depth + 1 < len(treap.splits):
                    waiting.append((np.full(len(good), depth + 1), who[at][good], place, inner[good], reach[good]))
                elif len(good):
                    best.add(queries[who[at][good]], reach[good], docs[place])


def query_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item: ``item_id, term``. Rows that share an id are one item."""
    found = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(TERM), F.lit(0))
    return items.select("item_id", F.explode(F.array_distinct(found)).alias("term")).distinct()


def grid(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """For each document its word count and its points in the grid: ``doc_id, n, terms, counts``.

    ``hashes`` are those of the terms, sorted; a term is named by its place among them.
    """

    def read(batches):
        for batch in batches:
            sizes, terms, counts, cuts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
            for text in texts(batch.column("text")):
                words = word_hashes(SPACED[text])[0]
                place = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                term, count = np.unique(place[hashes[place] == words], return_counts=True)
                sizes.append(len(words))
                terms.append(term)
                counts.append(count)
                cuts.append(cuts[-1] + len(term))
            cuts = pa.array(cuts, pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(terms).astype(np.int32))),
                "counts": pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(counts).astype(np.int64))),
            })

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def best_of_ranges(points: DataFrame, weights: np.ndarray, rows: np.ndarray, queries: list[np.ndarray], total: int, words: int, most: int) -> DataFrame:
    """For each task's documents, the best of each query: ``query, doc_id, score``.

    ``rows`` gives each term its row in the grid, ``queries`` the rows of each query.
    """
    groups, group, size = [], [], 0
    for q in sorted(range(len(queries)), key=lambda q: len(queries[q])):
        if group and (len(group) + 1) * len(queries[q]) > CELLS // 8:
            groups.append(group)
            group = []
        group.append(q)
    groups.append(group)

    def padded(group: list[int]) -> np.ndarray:
        out = np.full((len(group), max(len(queries[q]) for q in group)), -1, np.int64)
        for i, q in enumerate(group):
            out[i, : len(queries[q])] = queries[q]
        return out

    def find(batches):
        best, sets = Best(len(queries), most), [(np.array(g), padded(g)) for g in groups]
        for batch in batches:
            held = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            column = np.repeat(np.arange(len(batch)), held)
            term = batch.column("terms").flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy()
            length = 50 + 50 * batch.column("n").to_numpy() * total // words
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[column]))
            some = value > 0
            if some.any():
                # documents with the same rarest term lie side by side
                rarest = np.full(len(batch), len(weights))
                np.minimum.at(rarest, column, rows[term])
                order = np.argsort(rarest, kind="stable")
                column = np.argsort(order)[column]
                splits = split_plan(int(len(weights) - 1).bit_length(), max(int(len(batch) - 1).bit_length(), 1))
                treap = build(rows[term[some]], column[some], value[some], splits)
                for group, terms in sets:
                    search(treap, group, terms, batch.column("doc_id").to_numpy()[order], best)
        found = [np.column_stack((np.full(len(f), q), f)) for q, f in enumerate(best.found)]
        query, score, doc = np.concatenate(found).T
        yield pa.record_batch({"query": query.copy(), "doc_id": doc.copy(), "score": -score})

    return points.mapInArrow(find, "query bigint, doc_id bigint, score bigint")


def rank(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id, rank, doc_id, score``.

    A term counts by its rarity among the documents, by how often a document holds it, and less
    in long documents. Terms are words in which only A to Z are lower-cased. Equal scores are
    ranked by document id; documents that share no telling term with an item aren't listed.
    Items that share an id are one item; null and empty texts have no terms; rows without a
    document id are left out, as nothing could name them; other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL")
    asked = written(query_terms(items), "query-terms")
    passes = max(1, -(-asked.count() // TERMS))
    found = None
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn)
        ranked = rank_some(docs, part, most)
        if ranked is not None:
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    return found


def rank_some(docs: DataFrame, asked: DataFrame, most: int) -> DataFrame | None:
    """Ranks documents for the items of one pass; None if these have no terms."""
    spark, item_type = docs.sparkSession, asked.schema["item_id"].dataType
    by_item: dict = {}
    for item, term in asked.collect():
        by_item.setdefault(item, []).append(term)
    if not by_item:
        return None
    names = sorted({t for terms in by_item.values() for t in terms})
    hashed = np.array([int(word_hashes(np.frombuffer(t.encode(), np.uint8))[0][0]) for t in names], np.uint64)
    hashes = np.unique(hashed)
    place = dict(zip(names, np.searchsorted(hashes, hashed).tolist()))
    points = written(grid(docs, hashes), "grid")
    total, words = points.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not words:
        return None
    weigh = F.floor(1000 * F.ln((2 * F.lit(total) + 2) / (2 * F.count("*") + 1))).cast("bigint")
    weights = np.zeros(len(hashes), np.int64)
    for term, weight in points.select(F.explode("terms").alias("term")).groupBy("term").agg(weigh).collect():
        weights[term] = weight
    # terms of like weight lie side by side, so that a cell's greatest value says much about all of it
    rows = np.empty(len(hashes), np.int64)
    rows[np.argsort(-weights, kind="stable")] = np.arange(len(hashes))
    order = list(by_item)
    queries = [rows[[place[t] for t in by_item[item]]] for item in order]
    best = best_of_ranges(points, weights, rows, queries, total, words, most)
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= most)
    ids = spark.createDataFrame(list(enumerate(order)), f"query bigint, item_id {item_type.simpleString()}")
    return best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
