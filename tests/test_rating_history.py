import random
from collections import defaultdict

import pytest

from amity.operators import rating_history
from amity.operators.rating_history import movie_rating_percentiles, rating_sessions
from helpers import table

SHARES = [0.1, 0.25, 0.5, 0.75, 0.9]


def test_percentiles_are_within_one_percent_of_the_ranks(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(300), rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 2, 3, 4, 5, None]), 0) for _ in range(20_000)] + [(1, 99, 4, 0)]
    by_user, by_movie = defaultdict(list), defaultdict(list)
    for uid, _, rating, _ in rows:
        by_user[uid] += [rating] if rating else []
    for uid, mid, rating, _ in rows:
        if rating:
            by_movie[mid].append(rating - sum(by_user[uid]) / len(by_user[uid]))
    got = movie_rating_percentiles(table(spark, "ratings", rows)).collect()
    assert {r.mid: r.n_ratings for r in got} == {mid: len(v) for mid, v in by_movie.items()}
    for r in got:
        values, n = by_movie[r.mid], r.n_ratings
        assert list(r[2:]) == sorted(r[2:])
        for share, v in zip(SHARES, r[2:]):
            assert sum(x < v - 1e-6 for x in values) <= (share + 0.01) * n
            assert sum(x <= v + 1e-6 for x in values) >= (share - 0.01) * n


@pytest.mark.parametrize("step, sessions", [(3600, 1), (3601, 50)])
def test_a_session_can_last_for_days(spark, step, sessions):
    rows = [(1, m % 7, None, m * step) for m in range(50)]
    got = rating_sessions(table(spark, "ratings", rows + rows)).collect()
    assert len(got) == sessions and sum(r.n_ratings for r in got) == 50
    assert max(r.n_movies for r in got) == (7 if sessions == 1 else 1)


def test_more_ratings_make_more_tasks_and_runs_join_at_midnight_only(spark, monkeypatch):
    monkeypatch.setattr(rating_history, "TASK_ROWS", 20)
    midnight = 5 * rating_history.DAY
    rows = [(u, m, 3, midnight + t) for u in range(50) for m, t in [(1, -3600), (2, -1), (1, 3599), (4, 3600), (1, 20_000), (1, 20_001), (5, 20_001)]]
    got = rating_sessions(table(spark, "ratings", rows))
    assert got.rdd.getNumPartitions() == len(rows) // 20
    want = {(midnight - 3600, midnight + 3600, 4, 3), (midnight + 20_000, midnight + 20_001, 3, 2)}
    assert sorted(map(tuple, got.collect())) == sorted((u, *w) for u in range(50) for w in want)
