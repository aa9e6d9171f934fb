"""Classifiers, secrets, benchmark leaks, mixing and sharding on small tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plantload.llm import curriculum, jaccard_join, leakage, quality, secret_scan, shards, toxicity
from plantload.llm.labelled import held_out

WORDS = "the river runs past old mills and quiet towns where boats lie still until spring".split()


def labelled(spark, marked):
    """Texts made up for the test; ``marked`` makes those with label 1."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) + "." for _ in range(300)]
    rows = [(i, marked(t, rng) if i % 3 == 0 else t, int(i % 3 == 0)) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id bigint, text string, label int")


@pytest.mark.parametrize("model, marked", [
    (quality, lambda t, rng: t.replace(" ", "## ")),
    (toxicity, lambda t, rng: t.replace("mills", "you idiot").replace("boats", f"grumpf{rng.choice('abcde')}")),
])
def test_classifiers_on_held_out_rows(spark, model, marked):
    rows = labelled(spark, marked)
    apart = held_out(F.col("doc_id"), 4, 0)
    fitted = model.fit(rows.drop("label"), rows.where(~apart), label="label")
    got = model.score(rows, fitted).join(rows.where(apart & F.col("label").isNotNull()).select("doc_id", "label"), "doc_id").collect()
    right = sum((r.score >= model.LEAST) == bool(r.label) for r in got)
    assert len(got) > 40 and right / len(got) > 0.95
    every = {r.doc_id: r.score for r in model.score(rows, fitted).collect()}
    assert len(every) == 302 and all(0 <= s <= 1 for s in every.values()) and every[900] == every[901]


def test_secrets(spark):
    # credentials made up for the test
    texts = [
        "é password: hunter2hunter2, token = token = abcdefgh12", "AKIA" + "A1" * 6, "f" * 32 + " " + "a" * 31, None, "",
        "key x9Q2mZ7vK4pL8sW1nB6tR3yU5 here", "plain words and 1234567890123456789012 only",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in secret_scan.scan(docs).collect()}
    assert got == {0: [("assign", 2, 26)], 1: [("access", 0, 16)], 2: [("hex", 0, 32)], 3: [], 4: [], 5: [], 6: []}


def test_markov_models_prefer_random_strings(spark):
    rng = random.Random(2)
    strings = ["".join(rng.choice("0123456789abcdefXYZ") for _ in range(30)) for _ in range(200)]
    samples = spark.createDataFrame([(s, True) for s in strings] + [(w, False) for w in WORDS * 20], "token string, random boolean")
    ratios = secret_scan.train(samples)
    mean = lambda t: sum(ratios[ord(a) * 128 + ord(b)] for a, b in zip(t, t[1:])) / (len(t) - 1)
    assert mean("4f0a9Xb3c7") > 0.5 and mean("river") < 0


def test_leaks_equal_a_plain_search(spark):
    item = [f"i{k}" for k in range(25)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Two words"), (3, None), (4, "")], "item_id bigint, text string")
    texts = {
        1: "a b " + " ".join(item[3:13]).upper() + " c", 2: " ".join(item[3:12]), 3: "say two, words!", 4: None, 5: "two", 6: " ".join(item * 2),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, length int")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in leakage.contamination(docs, items).collect()}
    assert got == {1: (13, 10, ["1"]), 2: (9, 0, []), 3: (3, 2, ["2"]), 4: (0, 0, []), 5: (1, 0, []), 6: (50, 50, ["1"])}
    assert leakage.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17), ["a", "b", "c", None][i % 4]) for i in range(200)] + [(999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = curriculum.mix(docs).collect()
    assert len(got) == 201 and all(0 <= r.taken <= 2 * r.size for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert got == curriculum.mix(docs).collect() and curriculum.mix(docs.limit(0)).count() == 0
    assert curriculum.training_order(docs).count() == sum(r.passes for r in got)


def test_rows_without_or_with_repeated_ids_stay(spark):
    rows = [(None, "no id", "a"), (None, None, None), (1, "one two", "a"), (1, "one two", "a"), (2, "x y z", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for got in (shards.with_shards(docs, 2), leakage.without_leaks(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id"))):
        assert sorted(map(repr, ((r.doc_id, r.text, r.source) for r in got.collect()))) == sorted(map(repr, rows))
    kept = jaccard_join.one_of_each(docs)
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [*rows[:3], rows[4]]))
    turns = [tuple(r) for r in curriculum.training_order(docs, epochs=2.0).collect()]
    assert turns.count(rows[0]) == turns.count(rows[4]) == 2 and turns.count(rows[2]) == 4


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i // 2}" if i < 100 else f"own {i}") for i in range(403)] + [(500, None), (501, ""), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("shard", F.lit("x"))
    got = shards.with_shards(docs, 7).collect()
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 406 and len(sizes) == 7 and {len(s) for s in sizes.values()} == {58}
    assert all(sorted(s) == list(range(58)) for s in sizes.values())
    at = {r.doc_id: r.shard for r in got}
    assert sum(at[i] == at[i + 1] for i in range(0, 100, 2)) >= 40
    assert shards.assign(docs.limit(0), 7).count() == 0


def test_only_boundaries_part_equal_texts(spark):
    sizes = [2] * 100 + [20] * 20 + [90] * 4
    texts = [f"text {k}" for k, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    shards_of = {}
    for r in shards.assign(docs, 8).collect():
        shards_of.setdefault(texts[r.doc_id], set()).add(r.shard)
    parted = [s for s in shards_of.values() if len(s) > 1]
    assert len(parted) <= 7 and all(max(s) - min(s) == 1 for s in parted)


def test_threats_and_insults_that_are_meant():
    # sentences made up for the test
    found = lambda text: dict(zip(toxicity.FEATURES, toxicity.Grammar({}).features(text)))
    assert found("I will hurt you")["threat"] == found("you, I will hurt")["threat"] == 1
    for text in ("I will not hurt you", "he said I will hurt you", "hurt feelings heal"):
        assert found(text)["threat"] == 0
    assert found("you are an idiot")["most"] > 0
    assert found("you are not an idiot")["most"] == found("she said idiot")["most"] == 0


def test_spans_equal_plain_search(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab1 é\n😀") for _ in range(n)) for n in [0, 1, 2, 5, *[40] * 30, 5000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = docs.select("doc_id", secret_scan.spans(F.col("text"), "[ab1]+", "x").alias("s")).collect()
    want = {i: [(m.start(), m.end(), m.group()) for m in re.finditer("[ab1]+", t)] for i, t in enumerate(texts)}
    assert {r.doc_id: [(s.start, s.end, s.value) for s in r.s] for r in got} == want
