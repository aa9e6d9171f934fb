"""Finding secrets: fixed patterns, and Markov models of characters.

Two first-order models say how likely one character follows another, one learned from
random strings, one from ordinary words and numbers. A token whose log-likelihood ratio per
character favours the random model is reported even where no pattern fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantload.llm.tables import written

#: Keyword, assignment sign and value; the value is group 2.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
CODES = 128
KINDS = ("assign", "access", "hex", "random")


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """``(start, end, kind, value)`` of every match, leftmost first, in code points.

    What lies between matches is what splitting by the pattern leaves; summed lengths give the
    positions. They are summed within blocks of matches, then over the blocks, so that texts
    with very many matches take little more time for each. ``keep`` filters matches after they
    have been found.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    last_end = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
    span = lambda start, hit: F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), F.lit(kind).alias("kind"), hit.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")

    def block(steps: Column) -> Column:
        return F.aggregate(steps, none, lambda done, s: F.concat(done, F.array(span(last_end(done) + s["gap"], s["hit"]))))

    def in_blocks(steps: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(steps))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(steps), length), lambda first: block(F.slice(steps, first, length)))

    def placed(blocks: Column) -> Column:
        bases = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + last_end(b))))
        moved = F.zip_with(blocks, F.slice(bases, 1, F.size(blocks)), lambda b, base: F.transform(b, lambda s: span(s["start"] + base, s["value"])))
        return F.flatten(moved)

    all_spans = F.when(F.size(found) > 0, let(let(steps, in_blocks), placed)).otherwise(none)
    return F.filter(all_spans, keep) if keep else all_spans


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios of all pairs of ASCII characters.

    ``samples`` has ``token`` and ``random`` (boolean). Every pair of neighbouring characters
    counts; other characters are left out. The result has 128 x 128 numbers, whatever the
    samples' size, at ``first * 128 + second``.
    """
    chars = F.transform(F.split("token", ""), F.ascii)
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.size(chars) - 1, F.lit(0))), lambda a, b: a * CODES + b)
    counts = (
        samples.where("length(token) > 1").select("random", F.explode(pairs).alias("pair"))
        .where(f"pair between 0 and {CODES * CODES - 1}").groupBy("random", "pair").count().collect()
    )
    models = []
    for kind in (True, False):
        seen = {r["pair"]: r["count"] for r in counts if r["random"] == kind}
        totals = [0.0] * CODES
        for pair, n in seen.items():
            totals[pair // CODES] += n
        models.append([math.log((seen.get(p, 0) + smoothing) / (totals[p // CODES] + smoothing * 64)) for p in range(CODES * CODES)])
    return [a - b for a, b in zip(*models)]


def log_ratio(token: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per character of a token (above 0: rather random)."""
    chars = F.transform(F.split(token, ""), F.ascii)
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.size(chars) - 1, F.lit(0))), lambda a, b: F.get(ratios, a * CODES + b))
    return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0))) / F.greatest(F.length(token) - 1, F.lit(1))


def candidates(docs: DataFrame) -> DataFrame:
    """What one pass over the texts finds: ``doc_id, base, tokens``.

    ``base`` holds the spans of the patterns, leftmost and non-overlapping per kind, dropped
    only after they were found; ``tokens`` long tokens that mix letters and digits.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    return docs.select(
        "doc_id",
        F.concat(spans(text, ASSIGN, "assign", long_value), spans(text, ACCESS, "access"), spans(text, HEX, "hex")).alias("base"),
        spans(text, TOKEN, "random", mixed).alias("tokens"),
    )


def labelled_samples(found: DataFrame, docs: DataFrame, ordinary: int = 2000) -> DataFrame:
    """Training tokens ``token, random`` from a corpus.

    Values that the patterns found, of 16 characters or more, are random. The words and
    numbers of about ``ordinary`` documents, drawn by id, are ordinary where no pattern matches.
    """
    value = F.regexp_replace("hit.value", ASSIGN, "$2")
    hits = found.select(F.explode("base").alias("hit")).select(value.alias("token")).where("length(token) >= 16")
    share = max(1, round(1_000_000 * min(1.0, ordinary / max(docs.count(), 1))))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    drawn = drawn.where(~F.col("text").rlike(ASSIGN) & ~F.col("text").rlike(HEX))
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9_]{4,}"), F.lit(0))).alias("token"))
    return hits.withColumn("random", F.lit(True)).unionByName(words.withColumn("random", F.lit(False)))


def scan(docs: DataFrame, least: float = 0.5, ordinary: int = 2000) -> DataFrame:
    """All secrets of every document: ``doc_id, base, found``.

    ``base`` are the spans of the patterns; ``found`` adds, as kind ``random``, tokens that no
    pattern touches and whose mean log-likelihood ratio is ``least`` or more. Spans are
    ``kind, start, end`` in code points, end exclusive, sorted by start, then kind. Null and
    empty texts have none, repeated rows are rows of their own, and other columns are ignored.
    """
    hits = written(candidates(docs), "secrets")
    ratios = train(labelled_samples(hits, docs, ordinary))
    model = F.from_json(F.lit("[" + ",".join(f"{x:.5f}" for x in ratios) + "]"), "array<double>")
    clear = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    more = F.filter("tokens", lambda t: clear(t) & (log_ratio(t["value"], model) >= least))
    return hits.select("doc_id", in_order(F.col("base")).alias("base"), in_order(F.concat("base", more)).alias("found"))


def in_order(found: Column) -> Column:
    """Sorts spans by start, then by kind in the order of ``KINDS``."""
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
