"""Groups, distances and changes of friendships against plain Python on random graphs."""

import random
from collections import defaultdict

from helpers import table

from amity.operators import graph, paths
from amity.operators.paths import pair_distances


def random_edges(seed):
    rng = random.Random(seed)
    edges = {(rng.randrange(90), rng.randrange(90)) for _ in range(110)}
    edges |= {(i, i + 1) for i in range(200, 212)} | {(300, 301), (7, 200)} | {(7, x) for x in range(20, 50)}
    return sorted((a, b) for a, b in edges if a != b)


def plain_distance(edges, a, b):
    near = defaultdict(set)
    for x, y in edges:
        near[x].add(y)
        near[y].add(x)
    seen, ring, n = {a}, {a}, 0
    while ring:
        if b in ring:
            return n
        ring = {y for x in ring for y in near[x]} - seen
        seen |= ring
        n += 1
    return None


def test_rings_do_not_grow_through_hubs(spark, monkeypatch):
    monkeypatch.setattr(paths, "HUB", 30)
    grown, grow = [], paths._next_ring
    monkeypatch.setattr(paths, "_next_ring", lambda *a: grown.append(grow(*a)) or grown[-1])
    edges = [(i, 0) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 60)] + [(400, 401), (401, 402), (402, 403), (299, 500)]
    pairs = [(i, i + d) for i in range(1, 40) for d in (1, 2, 5)] + [(0, 9), (9, 0), (0, 500), (500, 3), (400, 403), (400, 1), (500, 299)]
    requests = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    got = pair_distances(spark.createDataFrame(edges, "user_id bigint, friend_id bigint"), table(spark, "pair_requests", requests)).collect()
    assert {r.request_id: r.steps for r in got} == {i: plain_distance(edges, a, b) for i, a, b in requests}
    assert max(ring.count() for ring in grown) < 310


def test_pair_distances(spark):
    edges = random_edges(1)
    rng = random.Random(2)
    pairs = [(rng.randrange(95), rng.randrange(95)) for _ in range(60)] + [(200, 212), (212, 30), (300, 1), (301, 300), (5, None), (999, 999), (999, 1)]
    requests = [(i, a, b) for i, (a, b) in enumerate(pairs + pairs[:5])]
    got = pair_distances(spark.createDataFrame(edges, "user_id bigint, friend_id bigint"), table(spark, "pair_requests", requests)).collect()
    assert {r.request_id: r.steps for r in got} == {i: 0 if a == b else plain_distance(edges, a, b) for i, a, b in requests}


def test_friend_groups(spark):
    edges = random_edges(3)
    got = {r.user_id: (r.group_id, r.n_users) for r in graph.friend_groups(spark.createDataFrame(edges, "user_id bigint, friend_id bigint")).collect()}
    users = {x for e in edges for x in e}
    group = {u: frozenset(v for v in users if plain_distance(edges, u, v) is not None) for u in users}
    assert got == {u: (min(group[u]), len(group[u])) for u in users}


def test_friend_changes(spark):
    rows = [(1, 1, "2,3"), (1, 1, "4, 1"), (1, 3, "3,n/a,5,5"), (1, 4, None), (1, 6, "3"), (2, 5, "9"), (3, 1, "4"), (3, 2, " 4,"), (1, 3, "3,n/a,5,5")]
    got = {tuple(r) for r in graph.friend_changes(table(spark, "friend_list_deliveries", rows)).collect()}
    assert got == {(1, 3, 1, 2, "removed"), (1, 3, 1, 4, "removed"), (1, 3, 1, 5, "added"), (1, 4, 3, 3, "removed"), (1, 4, 3, 5, "removed"), (1, 6, 4, 3, "added")}
