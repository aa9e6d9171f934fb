"""Exact copies, near copies, repeated passages and boilerplate lines, against plain Python."""

import os
import random

from pyspark.sql import functions as F

from plantload.llm import components, exact_dedup, jaccard_join, line_spread, passages

SCHEMA = "doc_id bigint, text string, source string, size string, node string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", "x", "y") for i, t in texts], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def saved(df, scratch):
    df.write.parquet(f"{scratch}/documents.parquet")
    return f"{scratch}/documents.parquet"


def test_equal_texts_keep_the_largest_id(spark, scratch):
    texts = [(1, "Abc"), (2, "aBC"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "abc ")]
    got = exact_dedup.deduplicate(spark, saved(table(spark, texts), scratch)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True),
    }


def test_texts_that_share_a_digest_are_told_apart(spark, scratch):
    path = saved(table(spark, [(1, "aa"), (2, "ab"), (3, "AA")]), scratch)
    first_letter = lambda text: F.substring(text, 1, 1)
    got = exact_dedup.deduplicate(spark, path, digest=first_letter).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {1: (3, 2), 2: (2, 1), 3: (3, 2)}


def test_state_takes_in_new_files(spark, scratch):
    path = saved(table(spark, [(1, "a"), (2, "b")]), scratch)
    exact_dedup.extend_state(spark, path, f"{scratch}/state").count()
    table(spark, [(3, "a")]).write.mode("append").parquet(path)
    got = exact_dedup.extend_state(spark, path, f"{scratch}/state").collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(3, 2), (2, 1)}


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(path, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def near_copies():
    base = prose(1, 120)
    texts = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE "), (5, " ".join(base))]
    for i in range(6, 40):  # more variants than one index entry compares in full
        own = list(base)
        for k in random.Random(i).sample(range(120), i % 5):
            own[k] = f"x{i}"
        texts.append((i, " ".join(own)))
    return texts + [(40 + i, " ".join(base[:30] + prose(i, 60))) for i in range(12)]


def brute(texts, n, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_equal_all_pairs(spark):
    texts = near_copies()
    for n, percent in ((4, 85), (5, 80)):
        got = jaccard_join.clusters(table(spark, texts), n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(texts, n, percent)


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [(1, "a b c"), (2, "a b c"), (2, "a b c"), (3, None), (4, None)])
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_repeated_passages(spark):
    shared = prose(9, 60)
    texts = [(i, " ".join(prose(100 + i, 20 * i) + shared + prose(200 + i, 30))) for i in range(1, 5)]
    texts += [(5, " ".join(prose(5, 90))), (6, None), (7, "short"), (8, "short"), (9, texts[0][1])]
    got = passages.repeated(table(spark, texts)).collect()
    named = {r.doc_id for r in got} | {r.kept_id for r in got}
    assert named == {1, 2, 3, 4, 9} and len({r.cluster_id for r in got}) == 1
    assert all(r.start <= 20 * r.doc_id + 1 and r.stop >= 20 * r.doc_id + 59 for r in got if r.doc_id < 5)


def test_lines_of_many_sites(spark):
    rows = [(i, f"own {i}\n\nAll  rights\nmine", f"site{i % 4}") for i in range(8)] + [(9, None, None), (10, "", "site0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(docs, sites=4).collect()}
    assert got[0].text == "own 0\n" and got[0].removed == [2, 3] and got[9].text is None and got[10].text == ""
    assert all(not r.removed for r in line_spread.remove_boilerplate(docs, sites=5).collect())


def test_empty_tables(spark, scratch):
    docs = table(spark, [])
    for result in (jaccard_join.clusters(docs), passages.repeated(docs), line_spread.remove_boilerplate(docs)):
        assert result.count() == 0
    assert exact_dedup.deduplicate(spark, saved(docs, scratch)).count() == 0


def test_passages_with_small_edits_are_found(spark):
    texts, pairs = [], 40
    for k in range(pairs):
        shared = prose(k, 55 + k % 20)
        edited = list(shared)
        if k % 2:
            edited.insert(len(edited) // 2, "added")
        else:
            edited[len(edited) // 2] = "changed"
        texts += [(2 * k, " ".join(prose(500 + k, 30) + shared + prose(600 + k, 40))), (2 * k + 1, " ".join(prose(700 + k, 60) + edited + prose(800 + k, 20)))]
    got = passages.repeated(table(spark, texts)).collect()
    assert {frozenset((r.doc_id, r.kept_id)) for r in got} == {frozenset((2 * k, 2 * k + 1)) for k in range(pairs)}


def test_a_common_phrase_does_not_hide_a_passage(spark):
    texts = []
    for k in range(10):
        phrase, more = prose(k, 43), prose(50 + k, 9)
        texts += [(100 * k + i, " ".join(prose(1000 * k + i + 99, 60) + phrase + (more if i < 2 else []) + prose(2000 * k + i + 77, 60))) for i in range(20)]
    got = passages.repeated(table(spark, texts)).collect()
    assert {frozenset((r.doc_id, r.kept_id)) for r in got} == {frozenset((100 * k, 100 * k + 1)) for k in range(10)}


def test_neighbouring_passages_keep_their_own_documents(spark):
    texts = []
    for k in range(12):  # in some of these the middle document repeats both others
        one, two = prose(k, 70), prose(100 + k, 70)
        texts += [(3 * k, " ".join(prose(200 + k, 30) + one)), (3 * k + 1, " ".join(one + two)), (3 * k + 2, " ".join(two + prose(300 + k, 30)))]
    got = passages.repeated(table(spark, texts)).collect()
    links = {frozenset((r.doc_id, r.kept_id)) for r in got}
    assert links == {frozenset((3 * k + 1, 3 * k + i)) for k in range(12) for i in (0, 2)}
    assert all(r.cluster_id == r.doc_id // 3 * 3 for r in got)


def test_state_takes_in_late_files_however_old(spark, scratch):
    path = saved(table(spark, [(1, "a"), (2, "b")]), scratch)
    exact_dedup.extend_state(spark, path, f"{scratch}/state").count()
    before = set(os.listdir(path))
    table(spark, [(9, "a")]).write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - before:
        os.utime(f"{path}/{name}", (10**9, 10**9))
    got = exact_dedup.extend_state(spark, path, f"{scratch}/state").collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(9, 2), (2, 1)}


def test_runs_of_one_word(spark):
    run, tail = ["la"] * 30, prose(3, 40)
    texts = {
        1: prose(11, 60) + run + tail, 2: prose(12, 60) + run + tail,  # a passage that begins with a run
        3: prose(13, 60) + run + prose(14, 60),  # the same run among other words
        4: ["da"] * 200, 5: prose(15, 60) + ["da"] * 120 + prose(16, 60),
    }
    got = passages.repeated(table(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()
    assert {frozenset((r.doc_id, r.kept_id)) for r in got} == {frozenset((1, 2)), frozenset((4, 5))}
    covered = {w for r in got if r.doc_id in (4, 5) for w in range(r.start, r.stop)}
    assert len(covered) >= 110


def test_unlike_passages_are_linked_over_a_third(spark):
    middle = prose(1, 50)
    first, last = list(middle), list(middle)
    first[2], last[47] = "one", "other"  # each is like the middle one, but not like the other
    kinds = (first, middle, last)
    texts = [(3 * k + i, " ".join(w if w in ("one", "other") else f"{w}k{k}" for w in words)) for k in range(30) for i, words in enumerate(kinds)]
    texts = [(i, f"{' '.join(prose(400 + i, 40))} {text} {' '.join(prose(600 + i, 40))}") for i, text in texts]
    got = passages.repeated(table(spark, texts)).collect()
    linked = {i: r.cluster_id for r in got for i in (r.doc_id, r.kept_id)}
    assert linked == {i: i // 3 * 3 for i in range(90)}


def test_runs_of_two_words_have_few_places(spark):
    texts = [(i, " ".join(prose(i, 60) + ["la", "li"] * 300 + prose(50 + i, 60))) for i in range(4)]
    docs = table(spark, texts)
    assert passages.anchors(docs).where("entry is not null").count() < 4 * 60
    got = passages.repeated(docs).collect()
    assert {r.doc_id for r in got} | {r.kept_id for r in got} == {0, 1, 2, 3} and {r.cluster_id for r in got} == {0}
    assert all(r.start <= 61 and r.stop >= 659 for r in got)
