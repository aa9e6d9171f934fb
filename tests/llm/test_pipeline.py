"""All stages of the corpus pipeline, one after another, on a small folder of tables."""

import random

import corpus_pipeline
from plantload.llm.tables import written

WORDS = "the river runs past old mills and quiet towns where boats lie still until spring comes back".split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(n))


def test_all_stages(spark, scratch):
    leak = prose(9000, 30)
    texts = {i: prose(i) for i in range(120)}
    texts |= {i: "## ".join(prose(i).split()) for i in range(120, 180)}  # junk made up for the test
    texts |= {180: texts[0], 181: texts[1] + " more", 182: prose(182) + " " + leak, 183: None, 184: ""}
    docs = [(i, t, f"s{i % 3}") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 120)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in got}
    assert not kept & {180, 181, 182} and not kept & set(range(120, 180)) and len(kept & set(range(120))) > 60
    slots = {}
    for r in got:
        assert r.text == texts[r.doc_id]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(40)]
    assert max(sizes) - min(sizes) <= 1


def test_slots_keep_the_order_of_the_files(spark):
    rows = [(i * 7919 % 400, f"text {i % 390}") for i in range(400)]
    docs = written(spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), "mix")
    at = {}
    for r in corpus_pipeline.shard(spark, docs, "").collect():
        at.setdefault(r.shard, []).append((r.slot, r.doc_id))
    assert len(at) == 40 and all([i for _, i in sorted(s)] == sorted(i for _, i in s) for s in at.values())
