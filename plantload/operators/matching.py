"""The five-level fallback match of articles against production history.

Level 0: runs whose ``articles`` text contains the article number.
Level 1: runs of the same client and prototype flag with the same three
dimensions (compared crossed by default, see ``PlanConfig.dims``).
Level 2: same client and flag, same thickness.  Level 3: same client and flag.
Level 4: the line's fixed default rate.  The lowest level with a match wins,
else level -1.  A level's rate is the plain mean of its runs' rates, rounded
to 2 places, and null if any of those runs has a null rate.

Containment ("the text contains the key") has no equality key, so a direct
join would compare every pair.  Instead every distinct text is cut into its
substrings of exactly the lengths that keys have, and substrings are
equi-joined to keys.  The result is a bridge of ``(key, text)`` pairs that is
exact and holds only real matches.  History is aggregated by its match
columns before it meets the keys, so a client or article behind a large share
of all runs is summed map-side and never gathers in one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.functions import r2
from plantload.functions.numbers import SUM_TYPE
from plantload.session import expect_long_rows, kept, reused

# Characters an integer's decimal text can hold: a material number can only
# occur inside a run of them.
NUMBER_RUN = r"([-0-9]+)"

# Columns a key table carries besides its key columns.
KEY_FIELDS = ("article_text", "client", "is_proto", "routing", "length", "width", "thickness")

# Run ids of one group that a task puts out, in copies for its keys.
IDS_PER_TASK = 1 << 25

RESULT_SCHEMA = "level int, rate_tph double, note string"


def containment_bridge(keys: DataFrame, texts: DataFrame, piece_pattern: str | None = None) -> DataFrame:
    """Pairs ``(k, t)`` where text ``t`` contains key ``k`` literally.

    ``keys`` has a string column ``k`` and ``texts`` a string column ``t``;
    null and empty keys never match.  With ``piece_pattern`` only the runs of
    the text matching it are searched, which is exact when every key consists
    of such characters.  The distinct key lengths are collected: they are
    bounded by the longest key, not by the number of rows.
    """
    keys = keys.select("k").where(F.col("k").isNotNull() & (F.length("k") > 0)).distinct()
    lengths = sorted(r[0] for r in keys.select(F.length("k")).distinct().collect())
    spark = keys.sparkSession
    if not lengths:
        return spark.createDataFrame([], "k string, t string")
    texts = texts.select("t").where(F.col("t").isNotNull()).distinct()
    if piece_pattern:
        pieces = texts.select("t", F.explode(F.regexp_extract_all("t", F.lit(piece_pattern), 1)).alias("p"))
    else:
        pieces = texts.select("t", F.col("t").alias("p"))
    lens = F.array(*[F.lit(n) for n in lengths])
    sized = pieces.select("t", "p", F.explode(F.filter(lens, lambda n: n <= F.length("p"))).alias("n"))
    subs = sized.select(
        "t",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length("p") - F.col("n") + 1),
                lambda i: F.substring(F.col("p"), i, F.col("n")),
            )
        ).alias("k"),
    )
    return subs.join(keys, "k").select("k", "t").distinct()


def _stats(df: DataFrame, *group: str | Column, run_ids: bool = False) -> DataFrame:
    """Statistics of each group, kept; with ``run_ids`` also its runs as ``ids``, and written."""
    stats = [
        F.count("*").alias("n"),
        F.count("rate_tph").alias("n_rate"),
        F.sum(F.col("rate_tph").cast(SUM_TYPE)).alias("s"),
    ]
    if run_ids:
        return reused(df.groupBy(*group).agg(*stats, F.collect_list("run_id").alias("ids")))
    return kept(df.groupBy(*group).agg(*stats))


def _sum_stats(df: DataFrame, *group: str | Column) -> DataFrame:
    return df.groupBy(*group).agg(
        F.sum("n").alias("n"), F.sum("n_rate").alias("n_rate"), F.sum("s").alias("s")
    )


def mean_rate(prefix: str = "") -> Column:
    """r2 of the plain mean; null if any matched run has a null rate."""
    n, n_rate, s = F.col(prefix + "n"), F.col(prefix + "n_rate"), F.col(prefix + "s")
    return F.when(n_rate == n, r2(s.cast("double") / n))


def proto_key(is_proto: Column) -> Column:
    return F.when(is_proto, F.lit(1)).when(~is_proto, F.lit(0))


class MatchInputs:
    """Keys and history prepared once and shared by every level.

    The bridges and per-text statistics are built on first use, so a report
    that needs one level builds only that level's inputs.  With ``run_ids``
    the statistics come with their run ids, so that one pass over the history
    serves both the rates and the lists of runs.
    """

    def __init__(self, key_cols, keys: DataFrame, runs: DataFrame, defaults: DataFrame, cfg: PlanConfig, run_ids: bool = False):
        self.key_cols = tuple(key_cols)
        self.keys = keys
        self.runs = runs
        self.defaults = defaults
        self.cfg = cfg
        self.run_ids = run_ids

    def by_article(self, run_ids: bool) -> DataFrame:
        return _stats(self.runs.where(F.col("articles").isNotNull()), "articles", run_ids=run_ids)

    def by_client(self, run_ids: bool) -> DataFrame:
        client_runs = self.runs.where(F.col("clients").isNotNull() & F.col("proto").isNotNull())
        dims = [r2("thickness").alias("t2"), r2("width").alias("w2"), r2("length").alias("l2")]
        return _stats(client_runs, "clients", "proto", *dims, run_ids=run_ids)

    @cached_property
    def article_stats(self) -> DataFrame:
        return self.by_article(self.run_ids)

    @cached_property
    def article_bridge(self) -> DataFrame:
        return kept(
            containment_bridge(
                self.keys.select(F.col("article_text").alias("k")),
                self.article_stats.select(F.col("articles").alias("t")),
                NUMBER_RUN,
            )
        )

    @cached_property
    def run_stats(self) -> DataFrame:
        return self.by_client(self.run_ids)

    @cached_property
    def article_runs(self) -> DataFrame:
        return self.article_stats if self.run_ids else self.by_article(True)

    @cached_property
    def client_runs(self) -> DataFrame:
        return self.run_stats if self.run_ids else self.by_client(True)

    @cached_property
    def client_bridge(self) -> DataFrame:
        return kept(
            containment_bridge(self.keys.select(F.col("client").alias("k")), self.run_stats.select(F.col("clients").alias("t")))
        )

    @cached_property
    def client_stats(self) -> DataFrame:
        bridge, stats = self.client_bridge, self.run_stats
        return kept(
            _sum_stats(
                bridge.join(stats, bridge["t"] == stats["clients"]),
                F.col("k").alias("client"),
                "proto",
                "t2",
                "w2",
                "l2",
            )
        )


def prepare(
    keys: DataFrame, runs: DataFrame, defaults: DataFrame, cfg: PlanConfig, key_cols=("material",), run_ids: bool = False
) -> MatchInputs:
    """Shared inputs of the cascade.

    ``keys``: one row per match key with ``KEY_FIELDS``.  ``runs``: history
    with ``run_id, articles, clients, proto, thickness, width, length,
    rate_tph`` (NaN rates already null, invalid ``proto`` null).
    ``defaults``: ``routing, default_line, proto_rate, serie_rate``.
    ``run_ids``: whether the runs behind the matches will be asked for.
    """
    key_cols = tuple(key_cols)
    keys = reused(
        keys.select(*key_cols, *KEY_FIELDS).withColumn("client", F.when(F.length("client") > 0, F.col("client")))
    )
    return MatchInputs(key_cols, keys, runs, defaults, cfg, run_ids)


def _dims_on(mi: MatchInputs) -> list[tuple[str, str]]:
    """Key dimension -> run dimension compared at level 1."""
    if mi.cfg.dims == "crossed":
        return [("length", "t2"), ("width", "w2"), ("thickness", "l2")]
    return [("thickness", "t2"), ("width", "w2"), ("length", "l2")]


def _client_keys(mi: MatchInputs) -> DataFrame:
    return mi.keys.select(
        *mi.key_cols,
        "client",
        proto_key(F.col("is_proto")).alias("proto"),
        r2("thickness").alias("k_thickness"),
        r2("width").alias("k_width"),
        r2("length").alias("k_length"),
    ).where(F.col("client").isNotNull() & F.col("proto").isNotNull())


def level_article(mi: MatchInputs) -> DataFrame:
    """Level 0 statistics per key: runs whose article text holds the number."""
    # summed per article first: an article can be the key of several lines
    by_article = _sum_stats(mi.article_bridge.join(mi.article_stats, F.col("t") == F.col("articles")), "k")
    return mi.keys.select(*mi.key_cols, F.col("article_text").alias("k")).join(by_article, "k").drop("k")


def level_client_dims(mi: MatchInputs) -> DataFrame:
    """Level 1 statistics per key: client, flag and three dimensions."""
    keys = _client_keys(mi)
    cond = [keys["client"] == mi.client_stats["client"], keys["proto"] == mi.client_stats["proto"]]
    cond += [keys["k_" + kd] == mi.client_stats[rd] for kd, rd in _dims_on(mi)]
    return _sum_stats(keys.join(mi.client_stats, cond), *[keys[c] for c in mi.key_cols])


def level_client_thickness(mi: MatchInputs) -> DataFrame:
    """Level 2 statistics per key: client, flag and thickness."""
    keys = _client_keys(mi)
    by_t = _sum_stats(mi.client_stats, "client", "proto", "t2")
    cond = [keys["client"] == by_t["client"], keys["proto"] == by_t["proto"], keys["k_thickness"] == by_t["t2"]]
    return _sum_stats(keys.join(by_t, cond), *[keys[c] for c in mi.key_cols])


def level_client(mi: MatchInputs) -> DataFrame:
    """Level 3 statistics per key: client and flag."""
    keys = _client_keys(mi)
    by_c = _sum_stats(mi.client_stats, "client", "proto")
    cond = [keys["client"] == by_c["client"], keys["proto"] == by_c["proto"]]
    return _sum_stats(keys.join(by_c, cond), *[keys[c] for c in mi.key_cols])


def level_line_default(mi: MatchInputs) -> DataFrame:
    """Level 4 per key: the default rate of the routing's line for the flag."""
    d = F.broadcast(mi.defaults)
    joined = mi.keys.select(*mi.key_cols, "routing", "is_proto").join(d, "routing")
    kind = F.when(F.col("is_proto"), F.lit("proto")).otherwise(F.lit("serie"))
    return joined.select(
        *mi.key_cols,
        r2(F.when(F.col("is_proto"), F.col("proto_rate")).otherwise(F.col("serie_rate"))).alias("rate_tph"),
        F.concat(F.lit("Average of line "), F.col("routing"), F.lit(" for "), kind, F.lit(" articles in abaque")).alias("note"),
        "default_line",
    )


def cascade(mi: MatchInputs) -> DataFrame:
    """Per key: ``level``, ``rate_tph`` and ``note`` of the first level that matches."""
    out = mi.keys.select(*mi.key_cols)
    for i, stats in enumerate((level_article, level_client_dims, level_client_thickness, level_client)):
        s = stats(mi)
        out = out.join(s.select(*mi.key_cols, *[F.col(c).alias(f"{c}{i}") for c in ("n", "n_rate", "s")]), list(mi.key_cols), "left")
    out = out.join(level_line_default(mi).withColumnRenamed("rate_tph", "rate4"), list(mi.key_cols), "left")
    found = [F.coalesce(F.col(f"n{i}"), F.lit(0)) > 0 for i in range(4)]
    level = (
        F.when(found[0], 0).when(found[1], 1).when(found[2], 2).when(found[3], 3)
        .when(F.col("rate4").isNotNull(), 4).otherwise(-1)
    )
    rate = (
        F.when(found[0], F.when(F.col("n_rate0") == F.col("n0"), r2(F.col("s0").cast("double") / F.col("n0"))))
        .when(found[1], F.when(F.col("n_rate1") == F.col("n1"), r2(F.col("s1").cast("double") / F.col("n1"))))
        .when(found[2], F.when(F.col("n_rate2") == F.col("n2"), r2(F.col("s2").cast("double") / F.col("n2"))))
        .when(found[3], F.when(F.col("n_rate3") == F.col("n3"), r2(F.col("s3").cast("double") / F.col("n3"))))
        .otherwise(F.col("rate4"))
    )
    note = F.when(level == 4, F.col("note"))
    return out.select(
        *mi.key_cols,
        level.cast("int").alias("level"),
        rate.cast("double").alias("rate_tph"),
        note.alias("note"),
        F.when(level == 4, F.col("default_line")).alias("default_line"),
    )


def _grouped(mi: MatchInputs, result: DataFrame) -> DataFrame:
    """``result`` with the ``group`` of runs behind each key's winning level.

    Keys that ask for the same runs have the same group: the level, the article or client, and
    the flag and dimensions that the level compares.
    """
    level, of = F.col("level"), {run_dim: r2(key_dim) for key_dim, run_dim in _dims_on(mi)}
    group = F.struct(
        level.cast("int").alias("level"),
        F.when(level == 0, F.col("article_text")).otherwise(F.col("client")).alias("k"),
        F.when(level > 0, proto_key(F.col("is_proto"))).alias("proto"),
        F.when(level == 1, of["t2"]).when(level == 2, r2("thickness")).alias("t2"),
        F.when(level == 1, of["w2"]).alias("w2"),
        F.when(level == 1, of["l2"]).alias("l2"),
    )
    fields = mi.keys.select(*mi.key_cols, "article_text", "client", "is_proto", "length", "width", "thickness")
    return result.join(fields, list(mi.key_cols), "left").select(*result.columns, group.alias("group"))


def _group_runs(mi: MatchInputs, groups: DataFrame, levels=(0, 1, 2, 3)) -> DataFrame:
    """The columns of ``groups`` with lists ``ids`` that together hold every run of the group.

    Each level is its own equi-join, so a group meets only the runs that pass that level's test.
    Runs come in one list per text and dimensions, gathered once for all levels: a list takes far
    less room in a shuffle than a row for each run.
    """
    asked = groups.select("*", "group.*")
    out = None
    for level in levels:
        bridge, text, runs = (mi.client_bridge, "clients", mi.client_runs) if level else (mi.article_bridge, "articles", mi.article_runs)
        compared = {0: (), 1: ("proto", "t2", "w2", "l2"), 2: ("proto", "t2"), 3: ("proto",)}[level]
        lists = runs.select(text, *[F.col(c).alias("r_" + c) for c in compared], "ids")
        same = [F.col("t") == F.col(text), *[F.col(c) == F.col("r_" + c) for c in compared]]
        found = asked.where(F.col("level") == level).join(bridge, "k").join(lists, same).select(*groups.columns, "ids")
        out = found if out is None else out.unionByName(found)
    return out


def level_runs(mi: MatchInputs, result: DataFrame) -> DataFrame:
    """The runs behind each key's winning level: ``key_cols, run_id``.

    Only levels 0-3 have runs.
    """
    keyed = reused(_grouped(mi, result.select(*mi.key_cols, "level").where(F.col("level").between(0, 3))))
    runs = _group_runs(mi, keyed.select("group").distinct()).select("group", F.explode("ids").alias("run_id")).distinct()
    return keyed.join(runs, "group").select(*mi.key_cols, "run_id")


def with_run_ids(mi: MatchInputs, result: DataFrame, levels=(0, 1, 2, 3)) -> DataFrame:
    """The cascade result with ``run_ids``: distinct run ids ascending.

    The list is the output format of a match; the weekly totals never need
    it, so only reports that show matches build it.  Each list is built once
    for all keys of its group.  The keys of a large group are dealt over
    several tasks, each with a copy of the list, so that no task puts out
    more than about ``IDS_PER_TASK`` ids of one group.
    """
    expect_long_rows(result.sparkSession)
    keyed = reused(_grouped(mi, result))  # every level asks for its groups: the match behind them runs once
    wanted = keyed.where(F.col("level").isin(*levels)).groupBy("group").agg(F.count("*").alias("keys"))
    lists = _group_runs(mi, wanted, levels).groupBy("group").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("run_ids"),
        F.greatest(F.ceil(F.max("keys") * F.sum(F.size("ids")) / IDS_PER_TASK), F.lit(1)).cast("int").alias("parts"),
    )
    lists = reused(lists)
    dealt = keyed.join(lists.select("group", "parts"), "group", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64(*mi.key_cols), "parts"), F.lit(0)).cast("int")
    ).drop("parts")
    copies = lists.select("group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "run_ids")
    return dealt.join(copies, ["group", "part"], "left").select(
        *result.columns, F.coalesce("run_ids", F.array().cast("array<bigint>")).alias("run_ids")
    )


def level_with_ids(mi: MatchInputs, stats: DataFrame, level: int) -> DataFrame:
    """One level on its own: keys with a match, its rate and run ids."""
    found = stats.where(F.col("n") > 0).select(*mi.key_cols, mean_rate().alias("rate_tph"), F.lit(level).alias("level"))
    return with_run_ids(mi, found, (level,)).drop("level")
