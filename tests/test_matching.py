import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plantload.config import PlanConfig
from plantload.operators import history, matching, rating
from plantload.session import reused

CFG = PlanConfig()

RUNS = [
    (0, "8000001, 8000002", "ACME SAS", 0, 2.0, 1000.0, 3000.0, 10.0),
    (1, "18000001", "BETA", 0, 1.5, 1250.0, 2500.0, 12.0),
    (2, "8000009", "ACME SAS", 0, 3.0, 1000.0, 3000.0, 20.0),
    (3, "8000009", "GAMMA", 0, 3000.0, 1000.0, 2.0, 7.0),
]
RUN_SCHEMA = "run_id bigint, articles string, clients string, proto int, thickness double, width double, length double, rate_tph double"

DEMAND = [
    (0, 8000001, "ZETA", False, 2.0, "R1"),
    (1, 8000003, "GAMMA", False, 2.0, "R1"),
    (2, 8000004, "ACME", False, 2.0, "R1"),
    (3, 8000005, "ACME", False, 9.0, "R1"),
    (4, 8000006, "ACME", True, 2.0, "R10"),
    (5, 8000007, "ZETA", False, 2.0, "ZZ"),
    (6, 8000007, "ACME", False, 2.0, "R1"),
]


def demand_df(spark):
    rows = [(r, m, s, p, t, 1000.0, 3000.0, ro) for r, m, s, p, t, ro in DEMAND]
    return spark.createDataFrame(
        rows,
        "row_id bigint, material bigint, sold_to string, is_proto boolean, thickness double, width double, length double, routing string",
    )


def cascade_rows(spark, cfg=CFG):
    runs = spark.createDataFrame(RUNS, RUN_SCHEMA)
    out = rating.match_cascade(demand_df(spark), runs, cfg)
    return {r.material: (r.level, r.rate_tph, list(r.run_ids), r.note) for r in out.collect()}


def test_cascade_levels(spark):
    got = cascade_rows(spark)
    assert got[8000001][:3] == (0, 11.0, [0, 1])
    assert got[8000003][:3] == (1, 7.0, [3])
    assert got[8000004][:3] == (2, 10.0, [0])
    assert got[8000005][:3] == (3, 15.0, [0, 2])
    assert got[8000006] == (4, 8.21, [], "Average of line R10 for proto articles in abaque")
    assert got[8000007] == (-1, None, [], None)
    assert len(got) == 6


def test_aligned_dimensions_skip_level_one(spark):
    got = cascade_rows(spark, PlanConfig(dims="aligned"))
    assert got[8000003][0] != 1


def test_null_rate_wins_its_level(spark):
    runs = spark.createDataFrame(
        [(0, "8000001", "X", 0, 1.0, 1.0, 1.0, 10.0), (1, "8000001", "X", 0, 1.0, 1.0, 1.0, None)], RUN_SCHEMA
    )
    out = rating.match_cascade(demand_df(spark).where("row_id = 0"), runs, CFG).first()
    assert (out.level, out.rate_tph, list(out.run_ids)) == (0, None, [0, 1])


def test_containment_bridge_equals_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "AB12 -"
    keys = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4))) for _ in range(40)})
    texts = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(60)})
    kdf = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    tdf = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {(r.k, r.t) for r in matching.containment_bridge(kdf, tdf).collect()}
    want = {(k, t) for k in keys for t in texts if k and k in t}
    assert got == want
    digits = [k for k in keys if k and set(k) <= set("12-")]
    kd = spark.createDataFrame([(k,) for k in digits], "k string")
    got = {(r.k, r.t) for r in matching.containment_bridge(kd, tdf, matching.NUMBER_RUN).collect()}
    assert got == {(k, t) for k in digits for t in texts if k in t}


def test_exact_quantile_on_sketch_path(spark):
    rng = np.random.default_rng(3)
    groups = {"A": rng.integers(0, 500, 5000) / 4.0, "B": rng.normal(10, 3, 3000).round(2), "C": np.array([1.0]),
              "D": np.arange(1, 11, dtype=float)}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("A", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for accuracy in (50, 10000):
        got = {r.g: r.threshold for r in history.exact_quantile(df, "g", "v", 0.9, accuracy).collect()}
        for g, vs in groups.items():
            assert abs(got[g] - float(np.quantile(vs, 0.9))) < 1e-9, (g, accuracy)
    assert got["D"] == 9.1


def test_trim_keeps_laser_null_and_cap(spark):
    rows = [(i, "R1", float(i)) for i in range(1, 11)] + [(11, "LAS1", 0.75), (12, "LAS1", 0.76), (13, "LAS1", None),
                                                          (14, None, 99.0), (15, "R1", None)]
    df = spark.createDataFrame(rows, "run_id bigint, station string, rate_tph double")
    kept = {r.run_id for r in history.trim_percentile(df, CFG).collect()}
    assert kept == set(range(1, 10)) | {11, 13, 14, 15}


def test_articles_with_the_same_runs_share_one_list(spark, monkeypatch):
    built = []
    monkeypatch.setattr(matching, "reused", lambda df: built.append(reused(df)) or built[-1])
    monkeypatch.setattr(matching, "IDS_PER_TASK", 50)
    keys = spark.range(40).selectExpr(
        "id AS material", "'none' AS article_text", "'ACME' AS client", "false AS is_proto", "'R1' AS routing",
        "1.0D AS length", "2.0D AS width", "3.0D AS thickness",
    )
    runs = spark.range(30).selectExpr(
        "id AS run_id", "'7' AS articles", "'ACME SA' AS clients", "0 AS proto", "9.0D AS thickness", "9.0D AS width",
        "9.0D AS length", "2.0D AS rate_tph",
    )
    defaults = spark.createDataFrame([], "routing string, default_line string, proto_rate double, serie_rate double")
    mi = matching.prepare(keys, runs, defaults, PlanConfig())
    got = matching.level_with_ids(mi, matching.level_client(mi), 3).collect()
    assert sorted((r.material, r.rate_tph, r.run_ids) for r in got) == [(m, 2.0, list(range(30))) for m in range(40)]
    lists = built[-1].collect()
    assert [(r.run_ids, r.parts) for r in lists] == [(list(range(30)), 24)]
    groups = built[-1].select("group")
    assert [sorted(r.ids) for r in matching._group_runs(mi, groups, (3,)).collect()] == [list(range(30))]


def test_two_passes_over_the_history_give_rates_and_run_ids(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    runs = spark.createDataFrame(RUNS, RUN_SCHEMA).mapInArrow(counted, RUN_SCHEMA)
    out = {r.material: list(r.run_ids) for r in rating.match_cascade(demand_df(spark), runs, CFG).collect()}
    assert out[8000001] == [0, 1] and out[8000005] == [0, 2]
    assert read.value == 2 * len(RUNS)  # once by article, once by client


def test_quantile_sketches_the_groups_once(spark):
    values = spark.range(5000).select((F.col("id") % 3).alias("station"), (F.col("id") / 7).alias("rate_tph"))
    thresholds = history.exact_quantile(values, "station", "rate_tph", 0.9)
    assert thresholds.count() == 3
    assert "percentile_approx" not in thresholds._jdf.queryExecution().optimizedPlan().toString()
