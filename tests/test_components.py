import random

from amity.operators.components import connected_components


def brute(edges):
    group = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_chains_hubs_and_random_graphs(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    hub = [(7, x) for x in range(300, 420)] + [(x, 7) for x in range(300, 320)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    edges = [e for e in chain[::-1] + hub + loose if e[0] != e[1]]
    df = spark.createDataFrame(edges + [(5, 5), (None, 9), (9, None)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(df, "a", "b").collect()} == brute(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").collect() == []
