import numpy as np
import pytest

from amity.llm.vector_codes import CellCache, encode_vectors, train_codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, vector int"


def brute(vectors, parts, entries, rounds):
    """Codebooks, codes and errors of (id, vector) pairs, by comparing every part with every entry."""
    points = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 4096).astype(np.int64)
    cut = points.reshape(len(points), parts, -1)
    books = cut[np.argsort([i for i, _ in vectors], kind="stable")[:entries]].swapaxes(0, 1).copy()

    def assign():
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = cut[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return books, *assign()


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_matches_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    good = [(int(i) * 3, rng.normal(0, spread, 12).astype(np.float32).tolist()) for i in rng.permutation(300)]
    good += [(2000, good[5][1]), (2001, good[5][1]), (5000, [0.0] * 12)]
    bad = [(-1, None), (-2, [None] + [0.0] * 11), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12), (3, [0.5] * 4), (-5, [1e9] * 12), (-6, [])]
    table = spark.createDataFrame([(i, v, 1, "x", 1) for i, v in good + bad], SCHEMA).repartition(4)
    books = train_codebooks(table, parts=4, entries=8, rounds=3)
    want_books, codes, errors = brute(good, 4, 8, 3)
    assert (books == want_books).all()
    got = {r.vec_id: (list(r.code), r.error) for r in encode_vectors(table, books).collect()}
    assert got == {i: (c.tolist(), int(e)) for (i, _), c, e in zip(good, codes, errors)}


def test_short_lists_leave_out_far_entries_only():
    entries = np.array([[0, 0], [100, 100], [100_000, 0], [0, 0]])
    cache = CellCache(entries)
    assert cache.short_list(np.array([[0, 0], [195, 0]])).tolist() == [[True, True, False, True], [False, False, True, False]]
    assert cache.nearest(np.array([[1, 1], [99_999, 0]]))[0].tolist() == [0, 2]


def test_few_rows_ties_nulls_and_empty_table(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 1.0])]
    table = spark.createDataFrame([(i, v, None, "", 0) for i, v in rows], SCHEMA)
    books = train_codebooks(table, parts=2)
    assert books.tolist() == [[[0], [0], [8192]], [[4096]] * 3]
    coded = encode_vectors(table, books, keep=("label",)).collect()
    assert sorted(r.code.hex() for r in coded) == ["0000", "0000", "0200"] and {r.error for r in coded} == {0}
    empty = table.limit(0)
    assert encode_vectors(empty, train_codebooks(empty)).collect() == []


def test_width_that_does_not_divide(spark):
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(spark.createDataFrame([(1, [1.0] * 9, 0, "", 0)], SCHEMA))
