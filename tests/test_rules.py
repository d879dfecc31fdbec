import random
from itertools import chain, combinations

import pytest

from amity.operators.rules import favourite_rules
from helpers import table


def brute(baskets, least):
    """(antecedent, consequent): users, confidence and lift, by counting every set of every user."""
    subsets = lambda s: chain.from_iterable(combinations(sorted(s), n) for n in range(1, len(s) + 1))
    counts = {}
    for basket in baskets.values():
        for items in subsets(basket):
            counts[items] = counts.get(items, 0) + 1
    out = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= least:
            for c in items:
                rest = tuple(i for i in items if i != c)
                confidence = n / counts[rest]
                out[rest, c] = (n, pytest.approx(confidence), pytest.approx(confidence / (counts[c,] / len(baskets))))
    return out


@pytest.mark.parametrize("users", [150, 151])
def test_rules_match_brute_force(spark, users):
    rng = random.Random(users)
    rows = [(u, rng.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 20 + u]), rng.choice([5, 5, 5, 3]), rng.randrange(50)) for u in range(users) for _ in range(9)]
    rows += [(999, 1, 4, 0), (0, 2, None, 99)]
    current = {}
    for u, m, rating, time in rows:
        if rating:
            current[u, m] = max(current.get((u, m), (-1, 0)), (time, rating))
    baskets = {}
    for (u, m), (_, rating) in current.items():
        if rating == 5:
            baskets.setdefault(u, set()).add(m)
    got = favourite_rules(table(spark, "ratings", rows + rows[:50])).collect()
    want = brute(baskets, -(-len(baskets) * 2 // 100))
    assert {(tuple(r.antecedent), r.consequent): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_no_favourites(spark):
    assert favourite_rules(table(spark, "ratings", [(1, 1, 4, 0)])).collect() == []
