"""Language identification, phrases and ranked search against plain Python on small tables."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from plantload.llm import collocations, language, lexical_search
from plantload.llm.labelled import held_out
from plantload.llm.words import word_hashes

# word stocks made up for the test; the first two and the last two share many words
STOCKS = {
    "en": "the river runs past old mills and quiet towns where boats lie still".split(),
    "de": "der fluss runs past alte mühlen und quiet dörfer wo boote still liegen".split(),
    "fr": "la rivière passe devant les moulins anciens et des villages calmes".split(),
    "es": "la ribera pasa delante de los molinos antiguos y des villages calmas".split(),
}


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_languages_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(STOCKS[lang], k=rng.randint(4, 40))), lang) for i, lang in enumerate(list(STOCKS) * 60)]
    odd = [(900, None, "en"), (901, "", "fr"), (902, "12 + 3 = 15", None), (903, "the old river " * 40000, None), (904, "la rivière", None), (904, "la rivière", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id bigint, text string, lang string").withColumn("score", F.lit("x"))
    apart = held_out(F.col("doc_id"), 5, 0)
    model = language.fit(docs.where(~apart), most=30)
    assert [choice.names for choice in model.languages] == [["de", "en"], ["es", "fr"]]
    found = language.identify(docs, model)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "en", "fr"]
    tested = docs.where(apart & F.col("lang").isNotNull() & (F.col("doc_id") < 900)).collect()
    assert len(tested) > 30 and sum(got[r.doc_id].lang_pred == r.lang for r in tested) / len(tested) > 0.95
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_long_words_are_one_word():
    of = lambda text: word_hashes(np.frombuffer(text, np.uint8))[0].tolist()
    long = b"Ab" * 2_500_000
    first, word, last, again = of(b"x " + long + b" x " + long.lower())
    assert first == last and word == again == of(long)[0]


def plain_collocations(rows, least, longest, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q in often for k in range(2, len(q)) for i in range(len(q) - k + 1) if found[q[i : i + k]] == often[q]}
        ranked = []
        for p in often.keys() - inner:
            cuts = [(1000 * often[p] * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -often[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for place, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, place, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(8)
    words = ["Ä", "b", "c,", "D", "e", "f.", "g\t", "é\n", "h"]
    rows = [(rng.choice(["x", "y", None, "und"]), " ".join(rng.choices(words, weights=range(9, 0, -1), k=rng.randint(0, 60)))) for _ in range(150)]
    rows += [("x", None), ("y", ""), ("z", "one time only"), ("x", "b e b e " * 30000), *[("y", "always the same words here; again")] * 30]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(0))
    for least, longest, most in ((5, 5, 40), (30, 3, 2000)):
        got = sorted(map(tuple, collocations.collocations(docs, least, longest, most).collect()))
        assert got == plain_collocations(rows, least, longest, most)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_rare_pairs_are_left_out_before_they_are_grouped(spark):
    ids = [[1, 2, 3 * i + 5, 3 * i + 6] for i in range(2000)]  # only the first pair is repeated
    relation = spark.createDataFrame([([0, 1, 1, 1], row) for row in ids], collocations.RELATION)
    busy = collocations.busy_places(relation, 100, 20)
    pair = collocations.longer(np.array([1], np.uint64), np.array([2], np.uint64))
    assert collocations.within(pair, busy).all() and np.unpackbits(busy).sum() == 1
    assert [tuple(r) for r in collocations.pair_counts(relation, 100, 20).select("first", "second", "n").collect()] == [(1, 2, 2000)]


def plain_ranking(docs, items, most):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
    terms = {doc: Counter(split(text)) for doc, text in docs}
    n = sum(1 for c in terms.values() if c)
    words, spread = sum(sum(c.values()) for c in terms.values()), Counter(t for c in terms.values() for t in c)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(split(text))
    for item, wanted in asked.items():
        scores = []
        for doc, own in terms.items():
            size = 50 + 50 * sum(own.values()) * n // words
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * size)) for t in wanted if own[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=repr)


def test_ranking_equals_a_plain_search(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Été", "x-y", "Z"]
    text = lambda most: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(700)] + [(i, "w3 w50 same") for i in range(700, 760)] + [(800, None), (801, ""), (802, "w7 " * 50000)]
    items = [(i, text(12)) for i in range(25)] + [(3, "w3 w50"), (30, None), (31, "nowhere"), (None, "w9 w9 same"), (32, " ".join(words * 2))]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("rank", F.lit(1)).repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    for most in (7, 50):
        got = sorted(map(tuple, lexical_search.rank(table, asked, most).collect()), key=repr)
        assert got == plain_ranking(docs, items, most)
    assert lexical_search.rank(table.limit(0), asked).count() == lexical_search.rank(table, asked.limit(0)).count() == 0
