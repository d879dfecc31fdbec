import random
from itertools import combinations

from amity.operators.matching import same_person_profiles

SCHEMA = "user_id bigint, first_name string, last_name string, street string, zip string, dob string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute(rows, max_edits=2):
    best = {}
    for a, b in combinations(rows, 2):
        n = edits(*(f"{r[1]} {r[2]}".lower().strip(" ") for r in (a, b)))
        if a[0] != b[0] and n <= max_edits and sum(bool(x) and x == y for x, y in zip(a[3:], b[3:])) >= 2:
            pair = tuple(sorted((a[0], b[0])))
            best[pair] = min(n, best.get(pair, n))
    return best


def test_matches_brute_force_on_names_with_typing_errors(spark):
    """The names are made up: short ones over a few letters, so that many are within some edits."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aébC") for _ in range(rng.choice([0, 1, 2, 4, 5, 7])))
    names = [(word(), word()) for _ in range(60)]

    def typed(name):
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "x"])
        return "".join(letters)

    rows = [(i % 380, *map(typed, rng.choice(names)), rng.choice(["High St", "high st", ""]), rng.choice(["1", "2", ""]), rng.choice(["3", None])) for i in range(400)]
    got = same_person_profiles(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute(rows)
    assert {(r.user_a, r.user_b): r.edits for r in got} == want and len(got) == len(want) > 200


def test_only_ids_are_sent_to_where_candidates_meet(spark):
    """The profiles are made up."""
    rows = [(1, "Ann", "Lee", "High St", "1", "3"), (2, "Ann", "Le", "High St", "1", "")]
    plan = same_person_profiles(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    keyed = [line for line in plan.splitlines() if "xxhash64" in line]
    assert len(keyed) == 2 and not any(column in line for line in keyed for column in ("name", "street", "dob"))
