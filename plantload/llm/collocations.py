"""Phrases whose words keep company more often than chance: SETM mining of frequent phrases.

The occurrences of all frequent phrases of one length form a relation, written once and sorted
by piece of text and position; a row holds those of one document. To lengthen the phrases, the
relation is merge-joined with itself: where one phrase begins right after another in the same
piece, the two overlap and make a phrase of one word more. Spark counts the groups, and only
occurrences of frequent groups stay in the relation for the next length.

Nearly all pairs of words are rare, so pairs are first counted by the upper part of a hash, as Park,
Chen and Yu do: a pair whose place in that table is not frequent can't be frequent itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.llm.leakage import sized
from plantload.llm.tables import written
from plantload.llm.words import BLANK, LOWER, PRIME, hashed_words, mixed, texts, word_hashes

#: Bytes that end a piece of text; a phrase never reaches over one.
ENDS = np.zeros(256, dtype=bool)
ENDS[list(b".,;:!?\n\v\f\r")] = True
SPLIT = np.where(ENDS, 10, np.arange(256)).astype(np.uint8)
BREAK = np.array([10], np.uint8)
#: Size of the map of frequent phrases, as a power of two of bits. Rare phrases that fall on the
#: bit of a frequent one stay in the relation, which costs time but changes no count.
MAP_BITS = 26
#: Occurrences that the table of hashed pairs has room for at each place, and its largest size as a
#: power of two. A fuller table lets more rare pairs through, which costs time but changes no count.
LOAD, MOST_BITS = 8, 29
#: Words that a task works on at once, so that its memory doesn't follow the size of a batch.
PORTION = 1 << 19


def portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``PORTION`` words, a longer row alone.

    Words are counted by the column's entries; of a text, every sixth byte counts as one.
    """
    for batch in batches:
        if pa.types.is_list(batch.schema.field(column).type):
            sizes = pc.list_value_length(batch.column(column))
        else:
            sizes = pc.divide(pc.binary_length(batch.column(column)), 6)
        part = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // PORTION
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def occurrences(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the words of neighbouring texts: hashes, positions, texts and first bytes; then the joined bytes.

    Positions follow each other within a piece and leave a gap between pieces.
    """
    data = SPLIT[np.concatenate([x for text in held for x in (text, BREAK)])]
    hashes, first = word_hashes(data)
    piece = np.cumsum(ENDS[data])[first]
    at = np.arange(len(first)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    return hashes, at, np.searchsorted(np.cumsum([len(text) + 1 for text in held]), first, side="right"), first, data


def words_at(data: np.ndarray, first: np.ndarray) -> pa.Array:
    """The lower-cased words that begin at these bytes."""
    blanks = np.flatnonzero(BLANK[data])
    ends = np.concatenate(([0], np.cumsum(blanks[np.searchsorted(blanks, first)] - first)))
    held = LOWER[data[np.repeat(first - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(held)]).cast(pa.string())


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """How often each language uses its frequent words: ``lang, word, n``; the others count under null."""

    def count(batches):
        for batch in portions(batches, "text"):
            held, langs = list(texts(batch.column("text"))), batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                hashes, _, _, first, data = occurrences([t for t, name in zip(held, langs) if name == lang])
                _, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), "word": words_at(data, first[at]), "n": n})

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counted.groupBy("lang", F.when(F.col("n") >= least, F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def word_ids(words: DataFrame) -> DataFrame:
    """Adds the ``id`` that :func:`occurrences` gives a word of its language."""

    def name(batches):
        for batch in batches:
            found = [np.zeros(0, np.uint64), *[hashes for hashes, _ in hashed_words(batch.column("word"))]]
            ids = mixed(np.concatenate(found) + batch.column("seed").to_numpy().view(np.uint64))
            yield pa.record_batch([pa.array(ids.view(np.int64)), *batch.columns], ["id", *batch.schema.names])

    seeded = words.select("lang", F.xxhash64("lang").alias("seed"), "word", "n")
    return seeded.mapInArrow(name, "id bigint, lang string, seed bigint, word string, n bigint").drop("seed")


def marked(frequent: DataFrame) -> np.ndarray:
    """A map of fixed size with a bit for the upper part of each frequent phrase's id."""
    place = F.shiftrightunsigned("id", 64 - MAP_BITS) + 1
    bits = frequent.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for bucket, part in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
    return out


def within(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which ids have their bit set in a map of any size that is a power of two."""
    place = ids >> np.uint64(62 - len(bits).bit_length())
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def rows_of(at: np.ndarray, ids: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    """Occurrences, sorted by row and position, as one record for each row that has any.

    Positions are kept as steps from the one before, which are mostly 1 and take little room.
    """
    new = np.concatenate(([True], row[1:] != row[:-1]))[: len(row)]
    cuts = pa.array(np.append(np.flatnonzero(new), len(row)).astype(np.int32))
    steps = np.where(new, 0, np.diff(at, prepend=0)).astype(np.int32)
    return pa.record_batch({
        "steps": pa.ListArray.from_arrays(cuts, pa.array(steps)), "ids": pa.ListArray.from_arrays(cuts, pa.array(ids.view(np.int64))),
    })


RELATION = "steps array<int>, ids array<bigint>"


def word_relation(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The occurrences of frequent words."""

    def keep(batches):
        for batch in portions(batches, "text"):
            hashes, at, row, _, _ = occurrences(list(texts(batch.column("text"))))
            ids = mixed(hashes + batch.column("seed").to_numpy().view(np.uint64)[row])
            often = within(ids, bits)
            yield rows_of(at[often], ids[often], row[often])

    return docs.mapInArrow(keep, RELATION)


def adjacent(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The merge join: position, both ids and row of each occurrence that another follows directly."""
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False))
    steps = batch.column("steps").flatten().to_numpy()
    ids = batch.column("ids").flatten().to_numpy().view(np.uint64)
    meets = np.flatnonzero((steps[1:] == 1) & (row[1:] == row[:-1]))
    return np.cumsum(steps)[meets], ids[meets], ids[meets + 1], row[meets]


def longer(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The id of the phrase that two overlapping phrases make."""
    return mixed(first * np.uint64(PRIME) + second)


def busy_places(relation: DataFrame, least: int, size: int) -> np.ndarray:
    """A map of ``2**size`` places with a bit where the pairs that fall on it occur ``least`` times in all.

    Tasks send two bytes for each occurrence, in stretches of 65536 places.
    """

    def place(batches):
        for batch in portions(batches, "ids"):
            _, first, second, _ = adjacent(batch)
            places = np.sort((longer(first, second) >> np.uint64(64 - size)).astype(np.uint32))
            stretches = np.arange(1 << (size - 16))
            cuts = np.append(np.searchsorted(places, (stretches << 16).astype(np.uint32)), len(places))
            data = pa.py_buffer(places.astype(np.uint16))
            held = pa.Array.from_buffers(pa.binary(), len(stretches), [None, pa.py_buffer((2 * cuts).astype(np.int32)), data])
            yield pa.record_batch({"stretch": stretches, "places": held}).filter(pa.array(cuts[1:] > cuts[:-1]))

    def count(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for stretch, places in zip(batch.column("stretch").to_pylist(), batch.column("places")):
                found = np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=1 << 16)
                counts[stretch] = counts[stretch] + found if stretch in counts else found
        busy = [np.packbits(n >= least, bitorder="little").tobytes() for n in counts.values()]
        yield pa.record_batch({"stretch": pa.array(list(counts), pa.int64()), "bits": pa.array(busy, pa.binary())})

    out = np.zeros(1 << (size - 3), np.uint8)
    placed = relation.mapInArrow(place, "stretch bigint, places binary").repartition("stretch")
    for stretch, bits in placed.mapInArrow(count, "stretch bigint, bits binary").collect():
        out[stretch * 8192 : (stretch + 1) * 8192] = np.frombuffer(bits, np.uint8)
    return out


def pair_counts(relation: DataFrame, least: int, size: int) -> DataFrame:
    """Pairs of phrases that follow each other ``least`` times or more: ``id, first, second, n``."""
    busy = busy_places(relation, least, size)

    def count(batches):
        for batch in portions(batches, "ids"):
            _, first, second, _ = adjacent(batch)
            ids = longer(first, second)
            often = within(ids, busy)
            first, second = first[often], second[often]
            _, at, n = np.unique(ids[often], return_index=True, return_counts=True)
            yield pa.record_batch({"first": first[at].view(np.int64), "second": second[at].view(np.int64), "n": n})

    def name(batches):
        for batch in batches:
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
            yield pa.record_batch([pa.array(longer(first, second).view(np.int64)), *batch.columns], ["id", *batch.schema.names])

    pairs = relation.mapInArrow(count, "first bigint, second bigint, n bigint").groupBy("first", "second")
    return pairs.agg(F.sum("n").alias("n")).where(F.col("n") >= least).mapInArrow(name, "id bigint, first bigint, second bigint, n bigint")


def extended(relation: DataFrame, bits: np.ndarray) -> DataFrame:
    """The occurrences of the frequent phrases of one word more."""

    def keep(batches):
        for batch in portions(batches, "ids"):
            at, first, second, row = adjacent(batch)
            ids = longer(first, second)
            often = within(ids, bits)
            yield rows_of(at[often], ids[often], row[often])

    return relation.mapInArrow(keep, RELATION)


def described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Adds to each phrase its words and how often its beginnings and endings occur.

    ``heads[k]`` counts the first ``k + 1`` words, ``tails[k]`` what follows them.
    """
    first, second = shorter.alias("a"), shorter.alias("b")
    return pairs.alias("p").join(first, F.col("p.first") == F.col("a.id")).join(second, F.col("p.second") == F.col("b.id")).select(
        "p.id", "a.lang", F.concat("a.words", F.slice("b.words", -1, 1)).alias("words"), "p.n",
        F.concat("a.heads", F.array("a.n")).alias("heads"), F.concat(F.array("b.n"), "b.tails").alias("tails"), "first", "second",
    )


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """The word total of each language, and the frequent phrases of 1, 2, ... words."""
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    words = written(word_counts(docs, least), "word-counts")
    none = F.array().cast("array<bigint>")
    single = written(word_ids(words.where("word IS NOT NULL")).select(
        "id", "lang", F.array("word").alias("words"), "n", none.alias("heads"), none.alias("tails")
    ), "phrases-1")
    levels, bits = [single], marked(single)
    relation = written(word_relation(docs, bits), "occurrences-1")
    size = min(max((words.agg(F.sum("n")).first()[0] or 0) // LOAD, 1 << 16).bit_length(), MOST_BITS)
    for length in range(2, longest + 1):
        found = described(pair_counts(relation, least, size), levels[-1].drop("first", "second"))
        levels.append(written(found, f"phrases-{length}"))
        bits = marked(levels[-1])
        if length == longest or not bits.any():
            break
        relation = written(extended(relation, bits), f"occurrences-{length}")
    return words.groupBy("lang").agg(F.sum("n").alias("total")), levels


SCORED = """array_min(transform(sequence(1, size(heads)), k -> struct(
    (1000 * CAST(n AS DECIMAL(16, 0)) * CAST(total AS DECIMAL(16, 0)))
      div (CAST(heads[k - 1] AS DECIMAL(16, 0)) * CAST(tails[k - 1] AS DECIMAL(16, 0))) AS score,
    k AS cut, heads[k - 1] AS l, tails[k - 1] AS r)))"""


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The phrases of each language that occur far more often than their parts would by chance.

    Candidates have 2 to ``longest`` words and occur ``least`` times or more. A candidate is cut in
    two where that explains it best; ``score`` is 1000 times how much more often than by chance
    the two parts meet. Phrases that only occur inside one longer candidate are left out. Returns
    the first ``most`` of each language as ``lang, rank, phrase, a, l, r, n, score``: the
    occurrences of the phrase, of both parts, and of all words of the language.

    Only A to Z are lower-cased. Rows without a language count as ``und``; null and empty texts
    have no words; repeated rows count each time; other columns are ignored. Without frequent
    phrases there are no rows.
    """
    totals, levels = frequent_phrases(docs, least, longest)
    whole = None
    for found, above in zip(levels[1:], [*levels[2:], None]):
        if above is not None:
            inner = above.where(F.element_at("heads", -1) == F.col("n")).select(F.col("first").alias("id"))
            inner = inner.unionByName(above.where(F.col("tails")[0] == F.col("n")).select(F.col("second").alias("id")))
            found = found.join(inner, "id", "left_anti")
        whole = found if whole is None else whole.unionByName(found)
    scored = whole.join(sized(totals), "lang").withColumn("best", F.expr(SCORED)).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "best.l", "best.r", F.col("total").alias("n"), "best.score",
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the best of each part first, so that no task ranks all phrases of a language
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts)).alias("part")
    first = scored.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
