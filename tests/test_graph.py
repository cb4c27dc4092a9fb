"""Artist scores against a plain power iteration over the same edges."""

import numpy as np

from encore.operators import components
from encore.plans import graph
from encore.session import read_table


def test_artist_rank_matches_power_iteration(spark, sf001):
    listens = spark.read.parquet(f"{sf001}/listens.parquet")
    got = {r["artist"]: r["score"] for r in graph.run_artist_rank(spark, sf001).collect()}
    nodes = sorted(r[0] for r in graph.artists_in_plays(listens).collect())
    edges = graph.transition_edges(listens).collect()
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e["src"]], idx[e["dst"]]] += e["weight"]
    out = m.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (s[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        s = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - s[i]) < 1e-9


def test_scores_of_a_small_graph(spark):
    # A made-up three-node graph: a -> b, b -> a, c has no out-edges.
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "artist string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0)], "src string, dst string, weight double")
    got = {r["artist"]: r["score"] for r in graph.random_walk_scores(nodes, edges).collect()}
    # c only receives teleport and dangling mass; a and b are symmetric.
    assert abs(got["a"] - got["b"]) < 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-12
    assert abs(got["c"] - (0.15 / 3 + 0.85 * got["c"] / 3)) < 1e-12


def test_consecutive_pairs_split_by_piece_equal_one_walk(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from encore.operators.relational import consecutive_pairs

    # Made-up sequences: two keys, ties on the order column, pieces of width 3.
    rows = [("k", t, v) for t, v in [(1, "a"), (2, "b"), (2, "a"), (3, "c"), (7, "c"), (9, "d"), (10, "a")]]
    rows += [("j", 4, "x"), ("j", 5, "y")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    split = consecutive_pairs(df, ["k"], ["t"], "v", F.floor(F.col("t") / 3))
    w = Window.partitionBy("k").orderBy("t", "v")
    whole = df.select("k", "v", F.lead("v").over(w).alias("next_v")).where(F.col("next_v").isNotNull())
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_artist_rank_reads_events_once(spark, sf0001, monkeypatch):
    listens = read_table(spark, sf0001, "listens")
    given = []
    monkeypatch.setattr(graph, "random_walk_scores", lambda nodes, edges: given.extend((nodes, edges)))
    graph.artist_rank(listens)
    assert [set(df.inputFiles()) & set(listens.inputFiles()) for df in given] == [set(), set()]


def test_a_step_towards_components_reads_each_shuffle_once(spark, tmp_path):
    spark.range(1, 50).selectExpr("id as u", "id - 1 as v").write.parquet(str(tmp_path / "edges"))
    step = components._small_star(components._large_star(spark.read.parquet(str(tmp_path / "edges"))))
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join ") <= 3
    assert plan.count("Exchange ") <= 7
