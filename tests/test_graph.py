"""Friend-graph operators on a small hand-made graph, plus properties on the sample tables."""

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from amity.operators import graph
from amity.operators.relational import repeated_keys
from amity.plans import social
from amity.sources import tables
from helpers import friend_sets_from_lines, table

GRAPH = [
    "1\t2,3,4",
    "2\t1,3,9,10",
    "3\t1,2,9,10",
    "4\t1,5",
    "5\t4",
    "6\t7",
    "7\t6",
    "8\t",
    "9\t2,3",
    "10\t2,3",
    "no tab on this line",
]


def recs(spark, k=10):
    sets = friend_sets_from_lines(spark, GRAPH)
    return {r.user_id: list(r.recommendations) for r in graph.recommend_friends(sets, k).collect()}


def test_recommendations_small_graph(spark):
    got = recs(spark)
    assert got[1] == [10, 9, 5]
    assert got[2] == [4] and got[3] == [4]
    assert got[4] == [2, 3]
    assert got[5] == [1]
    assert got[6] == [] and got[7] == []
    assert 8 not in got
    assert got[9] == [1, 10]
    assert got[10] == [1, 9]


def test_edges_count(spark):
    sets = friend_sets_from_lines(spark, GRAPH)
    assert graph.friend_edges(sets).count() == 20


def test_mutual_friend_lists_small(spark):
    edges = graph.friend_edges(friend_sets_from_lines(spark, GRAPH))
    pairs = table(spark, "pair_requests", [(1, 2, 3), (2, 1, 9), (3, 1, 6), (4, 3, 2), (5, 2, 2), (6, 2, None)])
    got = {r.request_id: list(r.mutual) for r in graph.mutual_friend_lists(edges, pairs).collect()}
    assert got == {1: [1, 9, 10], 2: [2, 3], 3: [], 4: [1, 9, 10], 5: [], 6: []}


def test_parse_friend_lists_dirty(spark):
    # deliberately dirty friend fields, made up for the test
    raw = table(spark, "friend_lists", [
        (1, " 2, 3,x123,, n/a,1,3,"), (1, "4"), (1, "4"), (2, None), (3, ""), (4, "n/a"), (5, "99999999999999999999"),
    ])
    got = {r.user_id: list(r.friends) for r in tables.parse_friend_lists(raw).collect()}
    assert got == {1: [2, 3, 4]}
    report = tables.friend_list_report(raw).first()
    assert (report.n_lines, report.n_null, report.n_empty_or_junk) == (7, 1, 3)


def brute_pairs(sets):
    out = Counter()
    for v, fs in sets.items():
        for a, b in itertools.permutations(fs, 2):
            out[(v, a, b)] += 1
    return out


def test_blocked_pairs_match_brute_force(spark):
    # a hub whose list is much longer than the block size, next to ordinary lists
    rows = [(1, ",".join(str(i) for i in range(2, 60))), (2, "1,3,4"), (3, "2"), (4, "1,2,3")]
    sets = tables.parse_friend_lists(table(spark, "friend_lists", rows))
    got = Counter((r.via_id, r.user_id, r.candidate_id) for r in graph.neighbor_pairs(sets, block=7).collect())
    local = {r.user_id: list(r.friends) for r in sets.collect()}
    assert got == brute_pairs(local)


def test_recommendation_properties(spark, data_root):
    base = f"{data_root}/sf0.001"
    sets = social.read_friend_lists(spark, base)
    r = social.friend_recommendations(spark, base)
    friends = {x.user_id: set(x.friends) for x in sets.collect()}
    for row in r.collect():
        assert row.user_id not in row.recommendations
        assert not (set(row.recommendations) & friends.get(row.user_id, set()))
        assert len(row.recommendations) <= 10


def test_mutual_counts_symmetric(spark, data_root):
    counts = social.mutual_friend_counts(spark, f"{data_root}/sf0.001")
    a = {(r.user_id, r.candidate_id, r.n_mutual) for r in counts.collect()}
    assert a == {(c, u, n) for u, c, n in a}


def test_recommendations_shuffle_lists_instead_of_pairs(spark, monkeypatch):
    sets = friend_sets_from_lines(spark, GRAPH)
    plan = graph.recommend_friends(sets)._jdf.queryExecution().toString()
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+L?, candidate_id", plan)
    want = recs(spark)
    monkeypatch.setattr(graph, "TASK_PAIRS", 3)  # many tasks
    assert recs(spark) == want


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = f"{data_root}/sf0.001"
    raw = tables.load(spark, base, "friend_lists")
    one = graph.recommend_friends(tables.parse_friend_lists(raw.repartition(1))).collect()
    many = graph.recommend_friends(tables.parse_friend_lists(raw.repartition(7, F.rand(3)))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_recommendations_for_some_users_equal_full_result(spark, data_root):
    base = f"{data_root}/sf0.001"
    sets = social.read_friend_lists(spark, base)
    full = {r.user_id: r.recommendations for r in graph.recommend_friends(sets).collect()}
    some = sets.select("user_id").limit(40)
    part = {r.user_id: r.recommendations for r in graph.recommend_friends_for(sets, some).collect()}
    assert part and all(full[u] == v for u, v in part.items())


def test_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "k bigint, v string")
    assert [tuple(r) for r in repeated_keys(df, ["k", "v"]).collect()] == [(1, "a", 2)]


def brute_recommendations(lines, k=10):
    """Recommendations computed directly from the definition, in plain Python."""
    sets = {}
    for u, field in lines:
        if field is None:
            continue
        for tok in field.split(","):
            tok = tok.strip(" ")
            if tok.isdigit() and tok.isascii() and int(tok) != u:
                sets.setdefault(u, set()).add(int(tok))
    mutual = Counter()
    for v, fs in sets.items():
        for a, b in itertools.permutations(sorted(fs), 2):
            mutual[(a, b)] += 1
    users = set(sets) | {a for a, _ in mutual}
    out = {}
    for u in users:
        cands = [(n, str(c), c) for (a, c), n in mutual.items() if a == u and c not in sets.get(u, set())]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out[u] = [c for _, _, c in cands[:k]]
    return out


def test_recommendations_match_brute_force_on_random_graphs(spark):
    import random
    for seed in range(3):
        rnd = random.Random(seed)
        lines = []
        for u in range(1, 40):
            for _ in range(rnd.choice([1, 1, 2])):
                ids = [str(rnd.randint(1, 45)) for _ in range(rnd.randint(0, 9))]
                junk = rnd.choice(["", " n/a", "x1", " ", ",,"])  # made-up dirty tokens
                lines.append((u, ", ".join(ids) + ("," + junk if rnd.random() < 0.3 else "")))
        lines.append((41, None))
        sets = tables.parse_friend_lists(table(spark, "friend_lists", lines))
        want = brute_recommendations(lines, 4)
        got = {r.user_id: list(r.recommendations) for r in graph.recommend_friends(sets, 4).collect()}
        assert got == want
        # the same with every list longer than three ids cut into blocks of three
        blocked = {r.user_id: list(r.recommendations) for r in graph.recommend_friends(sets, 4, block=3).collect()}
        assert blocked == want


def test_tagged_connections_and_friends_of(spark):
    sets = friend_sets_from_lines(spark, GRAPH)
    tagged = graph.tagged_connections(sets)
    hops = Counter(r.hops for r in tagged.collect())
    assert hops[1] == graph.friend_edges(sets).count() == 20
    assert hops[2] == graph.neighbor_pairs(sets).count()
    edges = graph.friend_edges(sets)
    chosen = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    kept = sorted(tuple(r) for r in graph.friends_of(edges, chosen).collect())
    assert kept == [(1, 3), (1, 4), (2, 3), (2, 9), (2, 10)]
    every = sorted(tuple(r) for r in graph.friends_of(edges, chosen, exclude_selected=False).collect())
    assert every == [(1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (2, 9), (2, 10)]
