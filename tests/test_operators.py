"""Operators against brute-force versions on small inputs built here,
including a hot group that holds most rows, ties and NULLs."""

import datetime as dt
import math
import random

import numpy as np

from hubtide.operators.graph import bipartite_components, bipartite_pagerank, chain_roots
from hubtide.operators.sample import stratified_sample
from hubtide.operators.sessions import assign_sessions
from hubtide.operators.topk import top_k_with_ties


def test_top_k_with_ties_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", i, rnd.randint(0, 30)) for i in range(3000)]
    rows += [(g, i, rnd.randint(0, 5)) for g in ("a", "b") for i in range(40)]
    rows += [("c", 1, 7)]
    df = spark.createDataFrame(rows, "g string, item int, score int")
    got = {(r.g, r.item): r.rank for r in
           top_k_with_ties(df, ["g"], "score", 3, salt_of=["item"], buckets=16).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        grp = [r for r in rows if r[0] == g]
        for r in grp:
            rank = 1 + sum(1 for o in grp if o[2] > r[2])
            if rank <= 3:
                want[(g, r[1])] = rank
    assert got == want
    glob = {r.item for r in top_k_with_ties(df.where("g = 'hot'"), [], "score", 5,
                                            salt_of=["item"], buckets=8).collect()}
    hot = [r for r in rows if r[0] == "hot"]
    assert glob == {r[1] for r in hot if 1 + sum(o[2] > r[2] for o in hot) <= 5}


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    rows, i = [], 0
    for actor in range(6):
        t = base
        for _ in range(rnd.randint(1, 200)):
            t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 5000, 20000]))
            rows.append((actor, f"e{i}", t))
            i += 1
    df = spark.createDataFrame(rows, "actor int, id string, ts timestamp")
    got = {r.id: r.session_no for r in
           assign_sessions(df, "actor", "ts", 1800, "id", chunk_seconds=900).collect()}
    want = {}
    for actor in range(6):
        evs = sorted((r for r in rows if r[0] == actor), key=lambda r: (r[2], r[1]))
        n, prev = 0, None
        for r in evs:
            if prev is None or (r[2] - prev).total_seconds() > 1800:
                n += 1
            want[r[1]] = n
            prev = r[2]
    assert got == want


def test_stratified_sample_sizes_and_seed(spark):
    rows = [(f"{t}-{i}", t) for t, n in (("A", 2500), ("B", 101), (None, 7), ("C", 1))
            for i in range(n)]
    df = spark.createDataFrame(rows, "id string, type string")
    s1 = stratified_sample(df, "type", "id", 0.01, seed=9)
    counts = {r.type: r["count"] for r in s1.groupBy("type").count().collect()}
    assert counts == {"A": 25, "B": 2, None: 1, "C": 1}
    s2 = stratified_sample(df, "type", "id", 0.01, seed=9)
    assert sorted(r.id for r in s1.collect()) == sorted(r.id for r in s2.collect())


def test_components_and_pagerank_small_graph(spark):
    edges = [(1, 100), (1, 101), (2, 101), (3, 200), (4, 300), (4, 301), (5, 301)]
    df = spark.createDataFrame(edges, "actor long, repo long")
    a, r = bipartite_components(df)
    labels = {("a", x.node): x.label for x in a.collect()}
    labels.update({("r", x.node): x.label for x in r.collect()})
    assert labels[("a", 2)] == 100 and labels[("r", 101)] == 100
    assert labels[("a", 3)] == 200 and labels[("a", 5)] == 300
    a_rank, r_rank = bipartite_pagerank(df)
    nodes = [("a", x) for x in sorted({e[0] for e in edges})] + \
            [("r", x) for x in sorted({e[1] for e in edges})]
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for x, y in edges:
        m[idx[("r", y)], idx[("a", x)]] = 1
        m[idx[("a", x)], idx[("r", y)]] = 1
    m = m / m.sum(axis=0)
    v = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        v = 0.15 / len(nodes) + 0.85 * m @ v
    got = {("r", x.node): x.rank for x in r_rank.collect()}
    got.update({("a", x.node): x.rank for x in a_rank.collect()})
    for n, i in idx.items():
        assert math.isclose(got[n], v[i], rel_tol=1e-4)


def test_long_chains_settle_in_few_rounds(spark):
    order = np.random.default_rng(2).permutation(600).tolist()  # repositories in a row, each linked to the next
    edges = spark.createDataFrame([(k, order[j]) for k in range(599) for j in (k, k + 1)], "actor long, repo long")
    actors, repos = bipartite_components(edges, max_rounds=12)
    assert {r.label for r in actors.union(repos).collect()} == {0} and repos.count() == 600


def test_chain_roots_with_cycle(spark):
    links = [(2, 1), (3, 2), (4, 3), (10, 11), (11, 10), (12, 10), (20, 5)]
    df = spark.createDataFrame(links, "child long, parent long")
    got = {r.child: (r.root, r.depth) for r in chain_roots(df).collect()}
    assert got[2] == (1, 1) and got[3] == (1, 2) and got[4] == (1, 3)
    assert got[20] == (5, 1)
    assert got[10] == (None, None) and got[11] == (None, None) and got[12] == (None, None)


def test_pagerank_sends_no_scores_through_the_driver(spark):
    _, repos = bipartite_pagerank(spark.createDataFrame([(1, 10), (2, 10), (2, 11)], "actor long, repo long"))
    repos.collect()
    assert "Broadcast" not in repos._jdf.queryExecution().executedPlan().toString()
