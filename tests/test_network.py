import random
from itertools import combinations

import numpy as np
import pytest

from amity.operators import network
from amity.operators.network import core_numbers, influence, triangle_counts

HUB = 7


def graph(seed):
    """Random directed edges with a hub, a ring, an isolated pair and users who list nobody."""
    rng = random.Random(seed)
    edges = {(rng.randrange(60), rng.randrange(70)) for _ in range(400)} | {(u, HUB) for u in range(60)}
    edges |= {(100 + i, 100 + (i + 1) % 5) for i in range(5)} | {(200, 100), (300, 301), (301, 300)}
    return sorted((a, b) for a, b in edges if a != b)


def neighbours(edges):
    around = {}
    for a, b in edges:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    return around


def table(spark, edges):
    return spark.createDataFrame(edges, "user_id bigint, friend_id bigint")


@pytest.mark.parametrize("seed", [1, 2])
def test_triangles_match_brute_force(spark, seed):
    around = neighbours(graph(seed))
    got = {r.user_id: (r.n_connections, r.n_triangles, r.clustering) for r in triangle_counts(table(spark, graph(seed) * 2)).collect()}
    for user, friends in around.items():
        closed = sum(b in around[a] for a, b in combinations(friends, 2))
        n = len(friends)
        assert got[user] == (n, closed, pytest.approx(closed / (n * (n - 1) / 2)) if n > 1 else None)
    assert len(got) == len(around)


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_match_peeling(spark, seed):
    around, want, k = neighbours(graph(seed)), {}, 0
    left = {u: set(f) for u, f in around.items()}
    while left:
        k = max(k, min(map(len, left.values())))
        user = next(u for u, f in left.items() if len(f) <= k)
        want[user] = k
        for other in left.pop(user):
            left[other].discard(user)
    got = {r.user_id: (r.n_connections, r.core) for r in core_numbers(table(spark, graph(seed))).collect()}
    assert got == {u: (len(around[u]), core) for u, core in want.items()}
    assert got[100][1] == 2 and got[200][1] == 1 and got[300][1] == 1


def test_connections_stay_in_their_tasks_while_cores_settle(spark, monkeypatch):
    plans, cut = [], network.cut_lineage
    monkeypatch.setattr(network, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        core_numbers(table(spark, graph(1)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [[line for line in p.splitlines() if "Exchange hashpartitioning(other_id" in line and "ENSURE_REQUIREMENTS" in line] for p in plans if "SortMergeJoin" in p]
    assert dealt and all(len(lines) == 1 for lines in dealt)


def test_influence_solves_its_equations(spark):
    edges = graph(3)
    users = sorted({u for e in edges for u in e})
    at = {u: i for i, u in enumerate(users)}
    passed = np.zeros((len(users), len(users)))
    for a, b in edges:
        passed[at[b], at[a]] = 1
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / len(users))
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * passed, np.full(len(users), 0.15 / len(users)))
    got = {r.user_id: r for r in influence(table(spark, edges)).collect()}
    assert np.allclose([got[u].influence for u in users], want, rtol=1e-4)
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
    assert got[HUB].n_listed_by == sum(b == HUB for _, b in edges)


def test_small_and_empty_graphs(spark):
    pair = influence(table(spark, [(1, 2), (2, 1)])).collect()
    assert [r.influence for r in pair] == [pytest.approx(0.5)] * 2
    for measure in (triangle_counts, core_numbers, influence):
        assert measure(table(spark, [])).collect() == []
