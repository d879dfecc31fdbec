import numpy as np
import pytest

from amity.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, anchor int"


def brute(rows, is_anchor):
    """Every anchor's positives and negatives, by comparing it with all rows."""
    whole = [(i, np.floor(np.array(v, np.float32).astype(float) * 256), lb) for i, v, lb in rows]
    out = []
    for i, v, lb in whole:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, lb == m) for j, w, m in whole if j != i)
        for ps, p in [(-s, j) for s, j, same in scored if same][:5]:
            fit = [(-s, j) for s, j, same in scored if not same and 50 * ps <= -100 * s <= 95 * ps][:3]
            out += [(i, p, rank, j, ps, s) for rank, (s, j) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["sphere", "lengths", "copies"])
def test_matches_brute_force(spark, monkeypatch, kind):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(400, 8))
    points /= np.linalg.norm(points, axis=1)[:, None]
    if kind == "lengths":
        points *= rng.lognormal(0, 2, 400)[:, None]
    if kind == "copies":
        points[100:300] = points[rng.integers(0, 5, 200)]
    rows = [(int(i), points[i].astype(np.float32).tolist(), int(rng.choice([0, 0, 1, 2, 9]))) for i in range(400)]
    bad = [(900, None, 1), (950, rows[0][1], None), (1000, [float("nan")] * 8, 1), (1001, [None] * 8, 1), (1002, [1e9] * 8, 1), (1003, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + bad], SCHEMA).repartition(3)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 15)
    got = hn.hard_negatives(table, table.filter("vec_id % 10 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, lambda i: i % 10 == 0)


def test_coordinate_ranges_never_lose_a_row_and_do_prune():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(2000, 4)) * 100)
    bucket = hn.Bucket(np.arange(2000), rows)
    anchors = np.floor(rng.normal(size=(20, 4)) * 100)
    least = np.quantile(rows @ anchors.T, 0.99, axis=0)
    seen = 0
    for anchor, bound, *limits in zip(anchors, least, *bucket.feasible(anchors, least)):
        found = bucket.candidates(*limits)
        assert set(np.flatnonzero(rows @ anchor >= bound)) <= set(found)
        seen += len(found)
    assert seen < 0.7 * 20 * 2000


def test_repeated_rows_one_label_and_empty_tables(spark):
    table = spark.createDataFrame([(10, [1.0, 0.0], 1, "", 0)] * 2 + [(11, [1.0, 0.0], 1, "", 0), (12, [0.8, 0.1], 2, "", 0), (12, [0.8, 0.1], 2, "", 0)], SCHEMA)
    got = sorted(tuple(r)[:4] for r in hn.hard_negatives(table, table.filter("vec_id = 10")).collect())
    assert got == [(10, 11, 1, 12), (10, 11, 2, 12)]
    one_label = table.filter("label = 1")
    assert hn.hard_negatives(one_label, one_label).collect() == []
    assert hn.hard_negatives(table, table.limit(0)).collect() == []
    assert hn.hard_negatives(table.limit(0), table).collect() == []
