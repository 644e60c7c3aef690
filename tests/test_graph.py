"""Graph jobs against brute-force solutions built from the same current records."""

import numpy as np
import pytest

from encore.operators import graph
from encore.operators.catalog import current_records
from encore.operators.components import connected_components
from encore.plans import graph as jobs
from encore.sources.tables import read_source


def _graph(spark, source):
    cur = current_records(read_source(spark, source, "track_catalog"))
    lists = [sorted({a.id for a in (r.artists or []) if a is not None and a.id is not None})
             for r in cur.select("artists").collect()]
    verts = sorted({a for lst in lists for a in lst})
    edges = {(a, b) for lst in lists for a in lst for b in lst if a < b}
    return verts, edges


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_bfs(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    verts, edges = _graph(spark, source)
    nbr = {v: set() for v in verts}
    for a, b in edges:
        nbr[a].add(b)
        nbr[b].add(a)
    want, seen = {}, set()
    for v in verts:
        if v in seen:
            continue
        comp, stack = set(), [v]
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(nbr[x] - comp)
        seen |= comp
        for x in comp:
            want[x] = (min(comp), len(comp))
    got = {r.artist_id: (r.component_id, r.component_size)
           for r in jobs.artist_collaboration_components(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rank_matches_linear_solve(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    verts, edges = _graph(spark, source)
    idx = {v: i for i, v in enumerate(verts)}
    n, d = len(verts), 0.85
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[a], idx[b]] = adj[idx[b], idx[a]] = 1.0
    deg = adj.sum(axis=1)
    walk = np.zeros((n, n))
    for u in range(n):
        if deg[u] > 0:
            walk[:, u] = adj[:, u] / deg[u]
        else:
            walk[:, u] = 1.0 / n
    exact = np.linalg.solve(np.eye(n) - d * walk, np.full(n, (1 - d) / n))
    got = {r.artist_id: r.score for r in jobs.artist_rank(spark, source).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert abs(got[v] - exact[idx[v]]) <= 1e-6 * exact[idx[v]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_rank_handles_isolated_artists(spark):
    verts = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "artist_id string")
    e = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")], "src string, dst string")
    got = {r.artist_id: r.score for r in graph.random_walk_rank(verts, e).collect()}
    n, d = 4, 0.85
    walk = np.array([[0, .5, 0, .25], [1, 0, 1, .25], [0, .5, 0, .25], [0, 0, 0, .25]])
    exact = np.linalg.solve(np.eye(n) - d * walk, np.full(n, (1 - d) / n))
    for i, v in enumerate("abcz"):
        assert abs(got[v] - exact[i]) <= 1e-6 * exact[i]


def test_genre_propagation_spreads_to_unlabelled(spark):
    # Made-up co-credit graph: x has genres, y is linked to x, w is linked to y only.
    genres = spark.createDataFrame([("x", "rock"), ("x", "jazz"), ("v", "pop")], "artist_id string, genre string")
    e = spark.createDataFrame(
        [("x", "y", 2.0), ("y", "x", 2.0), ("v", "y", 1.0), ("y", "v", 1.0), ("y", "w", 1.0), ("w", "y", 1.0)],
        "src string, dst string, weight double")
    got = {(r.artist_id, r.genre): (r.round, r.score) for r in graph.propagate_genres(genres, e).collect()}
    assert got[("y", "rock")] == (1, 1.0) and got[("y", "jazz")] == (1, 1.0)
    assert got[("y", "pop")] == (1, 0.5)
    assert got[("w", "rock")][0] == 2
    assert ("x", "rock") not in got


def test_long_chain_is_one_component(spark):
    ids = np.random.default_rng(5).permutation(5000).tolist()
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = connected_components(links).collect()
    assert len(got) == 5000 and {r.component for r in got} == {0}


def test_genre_reaches_an_artist_ten_links_away(spark):
    names = [f"a{i:02d}" for i in range(11)]
    pairs = [(a, b, 1.0) for a, b in zip(names, names[1:])]
    e = spark.createDataFrame(pairs + [(b, a, w) for a, b, w in pairs], "src string, dst string, weight double")
    genres = spark.createDataFrame([("a00", "rock")], "artist_id string, genre string")
    assert {r.artist_id for r in graph.propagate_genres(genres, e).collect()} == set(names[1:])


def test_rank_rounds_broadcast_no_scores(spark, monkeypatch):
    plans, cut = [], graph._cut

    def recorded(df):
        if "score" in df.columns:
            df.collect()  # joins are settled while the plan runs
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(graph, "_cut", recorded)
    pairs = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")]
    ranks = graph.random_walk_rank(spark.createDataFrame([(x,) for x in "abcd"], "artist_id string"),
                                   spark.createDataFrame(pairs, "src string, dst string"))
    assert abs(sum(r.score for r in ranks.collect()) - 1) < 1e-6
    assert len(plans) > 1 and not any("BroadcastHashJoin" in p for p in plans)
