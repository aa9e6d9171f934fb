"""Language identification in two steps: the language family, then the language within it.

Every decision is made by linear support vector machines, one for each pair of families and
one for each pair of languages of the same family, so close relatives are told apart by a
model that has seen nothing else. They read hashed pieces of words and learn from a bounded
sample of documents whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantload.llm.words import CHUNK, LOWER, texts, word_hashes

#: Families by language code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "bg"),
}
BITS = 14
GRAMS = (2, 3, 4)
#: Documents of each language that the models learn from, at most.
SAMPLE = 500
UNKNOWN = "und"


@dataclass
class Choice:
    """Support vector machines that choose one of ``names``, one column for each pair of them."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the place of the name that wins most pairs, and its least margin.

        Ties go to the greater sum of margins.
        """
        margins = rows @ self.weights
        wins, total = np.zeros((2, len(rows), len(self.names)))
        least = np.full((len(rows), len(self.names)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, name] += margin > 0
                total[:, name] += margin
                least[:, name] = np.minimum(least[:, name], margin)
        best = np.argmax(wins + np.tanh(total) / 4, axis=1)
        return best, least[np.arange(len(rows)), best]


@dataclass
class Model:
    """The choice of a family, and for each family the choice of its language."""

    families: Choice
    languages: list[Choice]


def pieces(text: np.ndarray) -> Iterator[np.ndarray]:
    """Table places of a text's words and of all runs of 2 to 4 bytes, part by part."""
    for at in range(0, len(text), CHUNK):
        part = LOWER[text[at : at + CHUNK + max(GRAMS) - 1]].astype(np.uint32)
        for n in GRAMS:
            count = min(len(part) - n + 1, CHUNK)
            if count > 0:
                packed = np.full(count, n, np.uint32)
                for i in range(n):
                    packed = packed * np.uint32(0x01000193) ^ part[i : i + count]
                yield (packed * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    yield (word_hashes(text)[0] >> np.uint64(64 - BITS)).astype(np.uint32)


def vector(text: np.ndarray) -> np.ndarray:
    """How often each table place occurs in a whole text, scaled to length 1; zeros for no text."""
    found, count = [], np.zeros(1 << BITS, np.int64)
    for part in pieces(text):
        found.append(part)
        if len(part) == CHUNK:
            count += np.bincount(np.concatenate(found), minlength=1 << BITS)
            found = []
    if found:
        count += np.bincount(np.concatenate(found), minlength=1 << BITS)
    count = np.sqrt(count.astype(np.float32))
    return count / max(float(np.sqrt(count @ count)), 1.0)


def separate(rows: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, passes: int = 10, loss: float = 1e-4) -> np.ndarray:
    """A support vector machine between rows of side 1 and -1, by stochastic subgradient steps.

    A row holds its places and their values. The two sides weigh alike, however many rows they have.
    """
    weights, scale, step = np.zeros(1 << BITS, np.float32), 1.0, 0
    weigh = {side: len(sides) / (2 * max(int((sides == side).sum()), 1)) for side in (1, -1)}
    rng = np.random.default_rng(1)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            step += 1
            rate = 1 / (loss * (step + 1 / loss))
            (at, value), side = rows[i], sides[i]
            wrong = side * scale * float(weights[at] @ value) < 1
            scale *= 1 - rate * loss
            if wrong:
                weights[at] += np.float32(rate * side * weigh[side] / scale) * value
    return weights * np.float32(scale)


def choice(rows: list, names: list[str], known: dict[str, list[int]]) -> Choice:
    """Learns to choose between ``names``; ``known`` lists the rows of each."""
    pairs = list(combinations(range(len(names)), 2))
    columns = []
    for a, b in pairs:
        own, other = known[names[a]], known[names[b]]
        sides = np.array([1] * len(own) + [-1] * len(other))
        columns.append(separate([rows[i] for i in [*own, *other]], sides))
    return Choice(names, pairs, np.stack(columns, axis=1) if columns else np.zeros((1 << BITS, 0), np.float32))


def fit(docs: DataFrame, families: dict[str, tuple[str, ...]] = FAMILIES, most: int = SAMPLE) -> Model:
    """Learns from ``doc_id, text, lang``, at most ``most`` documents of each language.

    Which ones is drawn from the ids. Rows without a language, an id or text are left out.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw")
    ids = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang", draw).distinct()
    # a lot drawn ahead leaves a few times as many as needed, so no task ranks a whole language
    share = F.broadcast(ids.groupBy("lang").agg((F.lit(4.0 * most) / F.count("*")).alias("share")))
    ids = ids.join(share, "lang").where(F.col("draw") < F.col("share") * (1 << 30))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("doc_id", "lang")

    def counted(batches):
        for batch in batches:
            found = [vector(text) for text in texts(batch.column("text"))]
            places = [np.flatnonzero(v).astype(np.int32) for v in found]
            yield pa.record_batch({
                "lang": batch.column("lang"), "at": pa.array([p.tobytes() for p in places], pa.binary()),
                "value": pa.array([v[p].tobytes() for v, p in zip(found, places)], pa.binary()),
            })

    sample = docs.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"])
    rows, known = [], {}
    learned = sample.select("lang", "text").mapInArrow(counted, "lang string, at binary, value binary").collect()
    for row in sorted(learned):  # the same order each time, so the same model
        if row.at:
            known.setdefault(row.lang, []).append(len(rows))
            rows.append((np.frombuffer(row.at, np.int32), np.frombuffer(row.value, np.float32)))
    family = {lang: name for name, langs in families.items() for lang in langs}
    members: dict[str, list[str]] = {}
    for lang in sorted(known):
        members.setdefault(family.get(lang, lang), []).append(lang)
    names = sorted(members)
    whole = {name: [i for lang in members[name] for i in known[lang]] for name in names}
    return Model(choice(rows, names, whole), [choice(rows, members[name], known) for name in names])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, read as a whole.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if the
    model has learned from none. ``score`` says how clearly the family and the language won.
    Repeated rows are rows of their own; other columns are ignored.
    """

    def identified(batches):
        for batch in batches:
            names, scores = [], []
            for text, has_letter in zip(texts(batch.column("text")), batch.column("has_letter").to_pylist()):
                if not has_letter or not model.families.names:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                row = vector(text)[None]
                family, sure = model.families.choose(row)
                languages = model.languages[family[0]]
                language, surer = languages.choose(row)
                names.append(languages.names[language[0]])
                scores.append(float(1 / (1 + np.exp(-4 * sure[0])) / (1 + np.exp(-4 * surer[0]))))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", letters).mapInArrow(identified, "doc_id bigint, lang_pred string, score double")
