"""Toxicity by a weighted finite-state grammar over clauses.

Two transducers are composed. The first, an Aho-Corasick automaton, reads letters and writes
word classes: insults with a weight, threats, targets, negation and reported speech. The
second reads the classes of one clause and writes the pattern that its insult or threat stands
in. Weights of insults come from general words and from stems that labelled texts teach;
weights of patterns are fitted to the labels.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.llm.labelled import sample

#: Word classes that hold without any labelled text.
INSULTS = "idiot moron stupid loser trash scum pathetic worthless disgusting clown".split()
THREATS = "kill hurt destroy beat shoot stab burn hang".split()
TARGETS = "you your yours he him she her they them their".split()
NEGATIONS = "not no never isn't aren't wasn't don't nobody".split()
REPORTS = "said says called calls wrote claims claimed quoted allegedly".split()
#: Patterns over the classes of a clause (I insult, K threat, T target, N negation, R report, a
#: dot for any other word), tried in this order at each insult or threat.
PATTERNS = {
    "reported": re.compile(r"R[^I]{0,8}$"),
    "negated": re.compile(r"N[^I]{0,3}$"),
    "aimed": re.compile(r"T[^I]{0,4}$"),
    "plain": re.compile(r"$"),
}
#: Patterns in which the writer denies or only reports what is said.
DISOWNED = ("reported", "negated")
FEATURES = [*PATTERNS, "threat", "most"]
CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
SAMPLE = 10_000
#: Probability from which a document counts as toxic.
LEAST = 0.7
#: Stems learned at most, their lengths, and the least number of toxic texts' words behind one.
STEMS, LENGTHS, SUPPORT = 2000, (4, 9), 5
#: Summed weight beyond which a pattern adds no more.
MOST = 20.0


def learn_stems(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that toxic texts favour, with their log-odds; ``STEMS`` at most.

    ``texts`` is a labelled sample: ``text, label``.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = texts.select("label", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    shortest, longest = LENGTHS
    lengths = F.sequence(F.lit(shortest), F.greatest(F.lit(shortest), F.least(F.lit(longest), F.length("word"))))
    stems = (
        counts.where(F.length("word") >= shortest).select("toxic", "clean", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}
    odds = F.log(((F.col("toxic") + 0.1) / total[0]) / ((F.col("clean") + 0.2) / total[1]))
    best = stems.where(F.col("toxic") >= SUPPORT).withColumn("odds", odds).where("odds > 2").orderBy(F.desc(F.col("toxic") * F.col("odds")), "stem")
    return {r.stem: min(r.odds, 8.0) for r in best.limit(STEMS).collect()}


class Grammar:
    """The composed transducers; small enough to go to every task."""

    def __init__(self, stems: dict[str, float]):
        self.classes = {w: c for c, ws in (("K", THREATS), ("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) for w in ws}
        self.stems = ahocorasick.Automaton()
        for stem, weight in {**dict.fromkeys(INSULTS, 6.0), **stems}.items():
            self.stems.add_word(stem, (len(stem), "I", weight))
        for word in THREATS:
            self.stems.add_word(word, (len(word), "K", 1.0))
        self.stems.make_automaton()

    def features(self, text: str) -> list[float]:
        """For each pattern the summed weights of what stands in it, and the heaviest insult
        that the writer means.

        A threat counts if it has a target on either side and is neither denied nor reported.
        """
        low, sums = text.lower(), dict.fromkeys(FEATURES, 0.0)
        found: dict[int, tuple[str, float]] = {}
        for end, (length, kind, weight) in self.stems.iter(low):
            start = end - length + 1
            if start and low[start - 1].isalpha():
                continue
            if kind == "K" and low[end + 1 : end + 2].isalpha():
                continue
            if weight > found.get(start, ("", 0.0))[1]:
                found[start] = (kind, weight)
        if not found:
            return [0.0] * len(FEATURES)
        at = sorted(found)
        for clause in CLAUSE.finditer(low):
            first, last = bisect_right(at, clause.start() - 1), bisect_right(at, clause.end() - 1)
            if first == last:
                continue
            classes, threats = "", []
            for word in WORD.finditer(low, clause.start(), clause.end()):
                kind, weight = found.get(word.start(), ("", 0.0))
                if kind == "I":
                    pattern = next(name for name, p in PATTERNS.items() if p.search(classes[-12:]))
                    sums[pattern] += weight
                    if pattern not in DISOWNED:
                        sums["most"] = max(sums["most"], weight)
                elif kind == "K":
                    threats.append((len(classes), weight))
                classes += kind or self.classes.get(word.group(), ".")
            for at_word, weight in threats:
                before, after = classes[max(at_word - 12, 0) : at_word], classes[at_word + 1 : at_word + 5]
                disowned = any(PATTERNS[name].search(before) for name in DISOWNED)
                if not disowned and ("T" in before[-6:] or "T" in after):
                    sums["threat"] += weight
        return [sums[name] for name in FEATURES]


@dataclass
class Model:
    grammar: Grammar
    weights: list[float]
    bias: float


def parsed(texts: DataFrame, grammar: Grammar, key: str) -> DataFrame:
    """``key, found``: the grammar's output for every whole text; null is empty."""
    kind = texts.schema[key].dataType.simpleString()

    def read(batches):
        for batch in batches:
            found = [grammar.features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({key: batch.column(key), "found": pa.array(found, pa.list_(pa.float64()))})

    return texts.select(key, "text").mapInArrow(read, f"{key} {kind}, found array<double>")


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE, share: float = 0.1) -> Model:
    """Learns stems and pattern weights from at most ``most`` labelled texts of each label.

    ``share`` is the part of toxic texts to expect; it corrects for the even sample. Weights
    can't be negative: no pattern makes a text less toxic than silence.
    """
    texts = sample(docs, labels, label, most)
    grammar = Grammar(learn_stems(texts))
    rows = parsed(texts, grammar, "label").toLocalIterator()
    got = [(r.label, r.found) for r in rows]
    x = np.minimum(np.array([f for _, f in got], float).reshape(-1, len(FEATURES)), MOST) / MOST
    y = np.array([v for v, _ in got], float)
    n = max(len(y), 1)
    prior = np.where(y == 1, share * n / max(y.sum(), 1), (1 - share) * n / max(n - y.sum(), 1))
    weights, bias = np.full(len(FEATURES), 5.0), -3.0
    for _ in range(5000):
        error = prior * (1 / (1 + np.exp(-(x @ weights + bias))) - y)
        weights = np.maximum(weights - 5 * (error @ x / n + 1e-5 * (weights - 5)), 0.0)
        bias -= 0.5 * error.sum() / n
    return Model(grammar, weights.tolist(), float(bias))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, found`` of every document, from 0 to 1 and higher for toxic texts.

    Null and empty texts get the score of a text in which nothing is found. Repeated rows are
    rows of their own; other columns are ignored.
    """
    found = parsed(docs, model.grammar, "doc_id")
    odds = F.lit(model.bias)
    for i, weight in enumerate(model.weights):
        odds = odds + F.least(F.col("found")[i], F.lit(MOST)) * (weight / MOST)
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"), "found")
