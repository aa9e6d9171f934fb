"""Finding passages that documents repeat, by MinHash over sliding stretches of paragraphs.

A paragraph is any ``PARAGRAPH`` words in a row; two are similar by the sets of their word
5-grams. Similar ones differ in one place at most, so they share half a paragraph word by word.
The least hash of the phrases in every half paragraph is therefore equal for both, and mostly
stays the same as the half slides on, so that a text has few distinct ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.llm.components import components
from plantload.llm.tables import written
from plantload.llm.words import hashed_words, mixed, shingles

PARAGRAPH, GRAM = 50, 5
#: Words of half a paragraph, and of the phrases in it that are hashed.
HALF, PHRASE = 25, 17
#: Words that a run repeats at most: a phrase that comes again later than that is in another half.
PERIOD = HALF - PHRASE
SIMILARITY = 0.8
#: Places of a phrase up to which all its texts are compared with each other.
RARE = 8
#: Of a paragraph's 46 5-grams, as many are in any similar one that repeats none: 41 if it repeats
#: none itself, and never under 37, as repeats make its own set smaller.
LEAST_KNOWN = 37
#: Paragraphs of a text that are compared at once, so that memory does not follow its length.
BLOCK = 4096


def least_phrases(phrases: np.ndarray) -> np.ndarray:
    """Where the least phrase of each sliding half paragraph lies, each place once."""
    span, place = HALF - PHRASE + 1, np.uint64((1 << 28) - 1)
    low = (mixed(phrases + np.uint64(1)) & ~place) | np.arange(len(phrases), dtype=np.uint64)
    width = 1
    while width < span:  # the minimum over a range joins the minima of two shorter ones
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return (low[np.concatenate(([True], low[1:] != low[:-1]))] & place).astype(np.int64)


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches of a phrase or more that repeat up to ``PERIOD`` words over and over: first word, end, period."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, PERIOD + 1):
        breaks = np.concatenate(([-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]))
        for i in np.flatnonzero(np.diff(breaks) > PHRASE - period):
            first, end = int(breaks[i]) + 1, int(breaks[i + 1]) + period
            if not any(a <= first and end <= b for a, b, _ in found):  # else a multiple of its period
                found.append((first, end, period))
    return found


def of_runs(words: np.ndarray, phrases: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replaces phrases within runs of a few repeated words: which of ``at`` stay, new entries, their places.

    Such a phrase says little, as all runs of these words hold it, at many places. Paragraphs that
    are similar around a run also share the word before or after it, so the run is indexed with
    each of these. Only a run that fills most of a paragraph is indexed by its words alone, once
    per paragraph.
    """
    stay, entries, places = np.ones(len(at), bool), [np.zeros(0, np.uint64)], []
    for first, end, period in runs(words):
        stay[np.searchsorted(at, first) : np.searchsorted(at, end - PHRASE, "right")] = False
        if first:
            entries.append(mixed(phrases[first : first + 1] * np.uint64(3) + words[first - 1]))
            places.append(first)
        if end < len(words):
            entries.append(mixed(phrases[end - PHRASE : end - PHRASE + 1] * np.uint64(5) + words[end]))
            places.append(end - PHRASE)
        if end - first >= PARAGRAPH - GRAM:
            for start in [*range(first, end - PARAGRAPH, PARAGRAPH), max(first, end - PARAGRAPH)]:
                least = start + int(phrases[start : start + period].argmin())  # the same words whatever the run begins with
                entries.append(mixed(phrases[least : least + 1] * np.uint64(7)))
                places.append(least)
    return stay, np.concatenate(entries), np.array(places, np.int64)


def anchors(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, node, n_words``; per least phrase ``node, n_words, entry, at``.

    ``node`` names the text's words, so that copies share it; a task reads each text once.
    """

    def read(batches):
        for batch in batches:
            seen: set[int] = set()
            nodes, sizes, found, i = [], [], [], -1
            for words, cuts in hashed_words(batch.column("text")):
                for a, b in zip(cuts[:-1], cuts[1:]):
                    i += 1
                    own = words[a:b]
                    node = int(mixed(own + np.arange(len(own), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).astype(np.int64))
                    nodes.append(node)
                    sizes.append(len(own))
                    if len(own) < PARAGRAPH or node in seen:
                        continue
                    seen.add(node)
                    phrases = shingles(own, PHRASE)
                    at = least_phrases(phrases)
                    stay, entries, places = of_runs(own, phrases, at)
                    entries, at = np.concatenate((phrases[at[stay]], entries)), np.concatenate((at[stay], places))
                    found.append((np.full(len(at), i), entries, at))
            node, size = pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32())
            none = pa.nulls(len(nodes), pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "node": node, "n_words": size, "entry": none, "at": none.cast(pa.int32())})
            if found:
                of, entry, at = (np.concatenate(x) for x in zip(*found))
                of = pa.array(of)
                yield pa.record_batch({
                    "doc_id": pa.nulls(len(of), pa.int64()), "node": node.take(of), "n_words": size.take(of),
                    "entry": entry.view(np.int64), "at": at.astype(np.int32),
                })

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, node bigint, n_words int, entry bigint, at int")


def shared(places: DataFrame) -> DataFrame:
    """The places ``entry, node, at`` of phrases that several texts hold."""
    held = places.groupBy("entry").agg(F.min("node").alias("least"), F.max("node").alias("last")).where("least <> last")
    return places.join(held.select("entry"), "entry").select("entry", "node", "at").distinct()


def hosts(places: DataFrame, turn: int) -> DataFrame:
    """The places ``entry, host, host_at`` that all others of their phrase are compared with.

    One per phrase at first, and up to four times as many in each turn.
    """
    drawn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4**turn))
    least = places.groupBy("entry", drawn.alias("draw")).agg(F.min(F.struct("node", "at")).alias("host"))
    return least.select("entry", F.col("host.node").alias("host"), F.col("host.at").alias("host_at"))


def meetings(met: DataFrame) -> DataFrame:
    """Stretches in which two texts may agree: ``a, b, shift, start, stop, start_a, stop_a, phrases``.

    ``met`` has a row per common phrase, at ``at`` in ``node`` and ``host_at`` in ``host``.
    Words ``start`` to ``stop`` of ``b`` lie about ``shift`` after ``start_a`` to ``stop_a`` of ``a``.
    """
    swap = F.col("host") > F.col("node")
    at, at_a = F.when(swap, F.col("host_at")).otherwise(F.col("at")), F.when(swap, F.col("at")).otherwise(F.col("host_at"))
    met = met.select(F.least("node", "host").alias("a"), F.greatest("node", "host").alias("b"), at.alias("at"), (at - at_a).alias("shift"))
    met = met.groupBy("a", "b", "shift").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("phrases"))
    start, stop = F.col("first") - PARAGRAPH, F.col("last") + PHRASE + PARAGRAPH
    return met.select(
        "a", "b", "shift", F.greatest(start, F.lit(0)).alias("start"), stop.alias("stop"),
        F.greatest(start - F.col("shift"), F.lit(0)).alias("start_a"), (stop - F.col("shift")).alias("stop_a"), "phrases",
    )


def first_meetings(places: DataFrame) -> DataFrame:
    """Meetings of all texts of a phrase that few hold, and of each other text with its closest one.

    That is the one it shares most phrases with, of those that come first for their phrase.
    """
    rare = places.join(places.groupBy("entry").agg(F.count("*").alias("n")).where(F.col("n") <= RARE).select("entry"), "entry")
    every = rare.join(rare.toDF("entry", "host", "host_at"), "entry").where("node > host").select("node", "at", "host", "host_at")
    every = meetings(every).withColumn("rare", F.lit(True))
    met = meetings(meeting(places, hosts(places, 0)))
    shares = met.groupBy("a", "b").agg(F.sum("phrases").alias("n")).groupBy("b").agg(F.max(F.struct("n", "a")).alias("best"))
    met = met.join(shares.select(F.col("best.a").alias("a"), "b"), ["a", "b"]).withColumn("rare", F.lit(False))
    ends = [F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("start_a").alias("start_a"), F.max("stop_a").alias("stop_a")]
    return every.unionByName(met).groupBy("a", "b", "shift").agg(*ends, F.max("phrases").alias("phrases"))


def fresh(met: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Meetings without the stretches that two texts were compared in before."""
    if earlier is None:
        return met
    same = [F.col(f"m.{c}") == F.col(f"e.{c}") for c in ("a", "b", "shift")]
    within = [F.col("m.start") >= F.col("e.start"), F.col("m.stop") <= F.col("e.stop")]
    return met.alias("m").join(earlier.alias("e"), same + within, "left_anti")


def apart(places: DataFrame, found: DataFrame) -> DataFrame:
    """Common phrases of texts that no chain of matches joins: ``node, at, host, host_at``.

    Of the texts that hold a phrase, those outside its largest cluster meet all of other clusters.
    """
    named = places.join(components(found.select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("entry", "component").count()
    main = sizes.groupBy("entry").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1")
    left = written(named.join(main.drop("n"), "entry"), "apart")
    others = left.select("entry", F.col("node").alias("host"), F.col("at").alias("host_at"), F.col("component").alias("other"), F.col("main").alias("of"))
    # two clusters that are both not the largest one meet once
    once = (F.col("other") == F.col("of")) | (F.col("component") < F.col("other"))
    return left.where("component <> main").join(others, "entry").where((F.col("component") != F.col("other")) & once).select("node", "at", "host", "host_at")


def pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, start, stop, words``: packed word hashes of stretches, asked for by ``doc_id, node, start, stop``."""
    asked = wanted.groupBy("doc_id", "node").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def read(batches):
        for batch in batches:
            rows, i = [], 0
            ranges = batch.column("ranges")
            for words, cuts in hashed_words(batch.column("text")):
                for a, b in zip(cuts[:-1], cuts[1:]):
                    rows += [(batch.column("node")[i].as_py(), r["start"], r["stop"], words[a:b][r["start"] : r["stop"]].tobytes()) for r in ranges[i].as_py()]
                    i += 1
            node, start, stop, held = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch({"node": pa.array(node, pa.int64()), "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32()), "words": pa.array(held, pa.binary())})

    texts = docs.select("doc_id", "text").join(asked, "doc_id").select("node", "ranges", "text")
    return texts.mapInArrow(read, "node bigint, start int, stop int, words binary")


def first_in(grams: np.ndarray) -> np.ndarray:
    """For each place the last earlier one with the same 5-gram, or -1."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    out = np.full(len(grams), -1)
    out[order[1:][same]] = order[:-1][same]
    return out


def in_step(x: np.ndarray, y: np.ndarray, lead: int) -> np.ndarray | None:
    """Starts of the paragraphs of ``y`` that are similar to the one ``lead`` words later in ``x``.

    Compares word by word, and so settles most stretches at little cost. None if not even half a
    paragraph is equal, as then no paragraph here is similar to any.
    """
    first, span, half = max(0, -lead), PARAGRAPH - GRAM + 1, HALF - GRAM + 1
    n = min(len(y), len(x) - lead) - first
    if n < HALF:
        return None
    same = np.zeros(n + 1, np.int32)
    np.cumsum(x[first + lead : first + lead + n] == y[first : first + n], out=same[1:])
    grams = np.zeros(n - GRAM + 2, np.int32)
    np.cumsum(same[GRAM:] - same[:-GRAM] == GRAM, out=grams[1:])
    if (grams[half:] - grams[:-half]).max() < half:
        return None
    # of two sets of ``span`` 5-grams with ``common`` in both, the similarity is common / (2 * span - common)
    common = grams[span:] - grams[:-span]
    return np.flatnonzero((1 + SIMILARITY) * common >= SIMILARITY * 2 * span) + first


def ranges(good: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words that the paragraphs with these starts cover."""
    cuts = np.flatnonzero(np.diff(good) > PARAGRAPH)
    return [(int(a), int(b) + PARAGRAPH) for a, b in zip(good[np.concatenate(([0], cuts + 1))], good[np.concatenate((cuts, [len(good) - 1]))])]


def agreed(x: np.ndarray, y: np.ndarray, lead: int = 0) -> list[tuple[int, int]]:
    """Ranges of words of ``y`` whose paragraphs are similar to one of ``x``.

    Similarity is that of the sets of 5-grams. A paragraph of ``y`` is compared with the one
    that starts ``lead`` words later in ``x``, then with those that lie alike around its middle
    5-grams: the half that similar paragraphs share holds one of the two.
    """
    if min(len(x), len(y)) < PARAGRAPH:
        return []
    equal = in_step(x, y, lead)
    if equal is None:
        return []
    if len(equal):  # paragraphs that go on out of step meet by their other half
        return ranges(equal)
    span = PARAGRAPH - GRAM + 1
    of_x, of_y = shingles(x, GRAM), shingles(y, GRAM)
    known = np.sort(of_x)
    if (known[1:] != known[:-1]).all():  # each 5-gram once in x: most of a similar paragraph's must be known
        have = np.concatenate(([0], np.cumsum(known[np.minimum(np.searchsorted(known, of_y), len(known) - 1)] == of_y)))
        if (have[span:] - have[:-span]).max() < LEAST_KNOWN:
            return []
    names, of_x = np.unique(of_x, return_inverse=True)
    found = np.minimum(np.searchsorted(names, of_y), len(names) - 1)
    held = names[found] == of_y
    if not held.any():
        return []
    width, windows = len(of_x) + 1, np.lib.stride_tricks.sliding_window_view
    keys = np.append(np.sort(of_x * width + np.arange(len(of_x))), np.iinfo(np.int64).max)
    alone = keys[:-1] % width if len(names) == len(of_x) else None
    before_x, before_y = first_in(of_x), first_in(of_y)
    starts_x = np.arange(len(of_x) - span + 1)
    size_x = np.concatenate([(windows(before_x, span)[i : i + BLOCK] < starts_x[i : i + BLOCK, None]).sum(1) for i in range(0, len(starts_x), BLOCK)])
    good = []
    for at in range(0, len(of_y) - span + 1, BLOCK):
        first = windows(before_y, span)[at : at + BLOCK]
        left = np.arange(at, at + len(first))
        first = first < left[:, None]
        size_y, both = first.sum(1), first & windows(held, span)[at : at + BLOCK]
        keep = (1 + SIMILARITY) * both.sum(1) >= SIMILARITY * (size_y + size_x.min())
        left, size_y, both = left[keep], size_y[keep], both[keep]
        for middle in (None, PARAGRAPH - HALF, HALF - GRAM):
            if not len(left):
                break
            i = left + lead
            if middle is not None:
                near = found[left + middle] * width
                next_one = np.searchsorted(keys, near + np.clip(i + middle - GRAM, 0, width - 1))
                next_one -= keys[next_one] - near >= width  # none follows: the one before
                i = np.where(held[left + middle], keys[next_one] - near - middle, -1)
            inside = np.flatnonzero((i >= 0) & (i < len(size_x)))
            if not len(inside):
                continue
            i, codes = i[inside], windows(found, span)[left[inside]]
            low = i[:, None]
            next_in_x = alone[codes] if alone is not None else keys[np.searchsorted(keys, codes * width + low)] - codes * width
            common = (both[inside] & (next_in_x >= low) & (next_in_x < low + span)).sum(1)
            similar = inside[common >= SIMILARITY * (size_x[i] + size_y[inside] - common)]
            good.append(left[similar])
            left, size_y, both = (np.delete(v, similar, axis=0) for v in (left, size_y, both))
    good = np.sort(np.concatenate(good)) if good else np.zeros(0, int)
    return ranges(good) if len(good) else []


def compared(docs: DataFrame, ids: DataFrame, met: DataFrame) -> DataFrame:
    """The passages ``a, b, start, stop`` of ``b`` that ``a`` holds too, in stretches of :func:`meetings`."""
    asked = met.select(F.col("b").alias("node"), "start", "stop").union(met.select("a", "start_a", "stop_a")).distinct()
    held = written(pieces(docs, asked.join(ids, "node")), "pieces")

    def compare(batches):
        for batch in batches:
            rows = []
            for i, (x, y, lead) in enumerate(zip(batch.column("of_a"), batch.column("of_b"), batch.column("lead"))):
                rows += [(i, *r) for r in agreed(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), lead.as_py())]
            i, start, stop = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ((), (), ())))
            base = batch.column("start").take(i).cast(pa.int64())
            yield pa.record_batch({"a": batch.column("a").take(i), "b": batch.column("b").take(i), "start": pc.add(base, start), "stop": pc.add(base, stop)})

    both = met.join(held.toDF("b", "start", "stop", "of_b"), ["b", "start", "stop"]).join(held.toDF("a", "start_a", "stop_a", "of_a"), ["a", "start_a", "stop_a"])
    both = both.select("a", "b", "start", (F.col("start") - F.col("shift") - F.col("start_a")).alias("lead"), "of_a", "of_b")
    return both.mapInArrow(compare, "a bigint, b bigint, start bigint, stop bigint")


def matches(docs: DataFrame, ids: DataFrame, places: DataFrame) -> DataFrame:
    """The passages ``a, b, start, stop`` that texts with a common phrase share.

    Texts with a rare common phrase all meet. Each text also meets the one it has most phrases in
    common with, which settles large groups of copies with edits at once. Then the texts of a phrase meet one of them, and those that do not match it
    meet again among themselves, until each has matched or has met all that were left. A text
    that matched may still be like one that did not, so texts with a common phrase that no chain
    of matches joins are compared in the end.
    """
    held = places = written(shared(places), "places")

    def settled(met: DataFrame) -> DataFrame:
        return written(compared(docs, ids, met), "matches")

    met = written(first_meetings(places), "meetings")
    found = new = settled(met)
    places, turn = written(shared(unmatched(places, new)), "places"), 0
    while not places.isEmpty():
        chosen = written(hosts(places, turn), "hosts")
        again = written(fresh(meetings(meeting(places, chosen)), met), "meetings")
        new = settled(again)
        found, met = found.unionByName(new), met.unionByName(again)
        rest = places.join(chosen.toDF("entry", "node", "host_at").select("entry", "node").distinct(), ["entry", "node"], "left_anti")
        places, turn = written(shared(unmatched(rest, new)), "places"), turn + 1
    return found.unionByName(settled(written(fresh(meetings(apart(held, found)), met), "meetings")))


def meeting(places: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each place with the hosts of its phrase in other texts."""
    return places.join(chosen, "entry").where("node <> host")


def unmatched(places: DataFrame, found: DataFrame) -> DataFrame:
    """The places outside the passages found in their text."""
    inside = (F.col("node") == F.col("b")) & (F.col("at") >= F.col("start")) & (F.col("at") < F.col("stop"))
    return places.join(found.drop("a"), inside, "left_anti")


def repeated(docs: DataFrame) -> DataFrame:
    """The passages to remove so that each stays in one document only.

    Returns a row per passage and document that keeps it: ``doc_id, start, stop`` (words, from 0, the last excluded),
    ``kept_id`` (a document that holds it too, and keeps it or leads on to one that does) and ``cluster_id`` (the least document of
    all that share passages with each other, directly or over others). Of copies the least
    ``doc_id`` stays and the others repeat it whole. Documents without repeated passages have
    no row; nor have null, empty and short texts, since a passage has ``PARAGRAPH`` words at
    least. Repeated rows of a document count once; other columns are ignored.
    """
    found = written(anchors(docs), "anchors")
    named = found.where("entry is null").select("doc_id", "node", "n_words").distinct()
    reps = written(named.groupBy("node", "n_words").agg(F.min("doc_id").alias("rep")), "texts")
    ids = reps.select("node", F.col("rep").alias("doc_id"))
    spans = matches(docs, ids, found.where("entry is not null").select("entry", "node", "at"))
    spans = spans.join(ids.toDF("a", "kept_id"), "a").join(ids.toDF("b", "doc_id"), "b").select("doc_id", "start", "stop", "kept_id")
    copies = named.where(F.col("n_words") >= PARAGRAPH).join(reps, ["node", "n_words"]).where("doc_id <> rep")
    spans = written(
        merged(spans).unionByName(copies.select("doc_id", F.lit(0).cast("bigint").alias("start"), F.col("n_words").cast("bigint").alias("stop"), F.col("rep").alias("kept_id"))),
        "spans",
    )
    named = components(spans.select(F.col("doc_id").alias("a"), F.col("kept_id").alias("b")))
    return spans.join(named.toDF("doc_id", "cluster_id"), "doc_id")


def merged(spans: DataFrame) -> DataFrame:
    """Joins overlapping and touching spans that a document shares with the same other one."""
    order = Window.partitionBy("doc_id", "kept_id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("new", (F.coalesce(reach, F.lit(-1)) < F.col("start")).cast("int"))
    return fresh.withColumn("part", F.sum("new").over(order)).groupBy("doc_id", "kept_id", "part").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).select("doc_id", "start", "stop", "kept_id")
