"""Seeded k-means on eight hand-placed points, and invariants on the sample vectors."""

import numpy as np

from amity.operators import clustering as km
from amity.plans import clusters

POINTS = [(1, [2.0, 2.0]), (2, [3.0, 4.0]), (3, [4.0, 7.0]), (4, [5.0, 3.0]),
          (5, [6.0, 7.0]), (6, [8.0, 7.0]), (7, [8.0, 1.0]), (8, [9.0, 3.0])]
SEEDS = [km.Centroid(1, (2.0, 2.0)), km.Centroid(2, (3.0, 5.0))]


def points(spark):
    return spark.createDataFrame(POINTS, "mid bigint, features array<double>")


def test_lloyd_from_seeds(spark):
    result = km.kmeans_from_seeds(points(spark), SEEDS, max_iter=20, tol=1e-9)
    got = {c.cluster_id: tuple(round(x, 6) for x in c.features) for c in result.centroids}
    assert got == {1: (4.5, 2.5), 2: (6.75, 6.0)}
    assert result.iterations == 4
    first = [t for t in result.trace if t[0] == 1]
    assert [(t[1], t[2]) for t in first] == [(1, 2), (2, 6)]
    assert [round(x, 6) for x in first[1][3]] == [5.833333, 5.166667]
    costs = [sum(t[4] for t in result.trace if t[0] == i) for i in range(1, result.iterations + 1)]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    final = {r.mid: r.cluster_id for r in km.assign_nearest(points(spark), result.centroids).collect()}
    assert final == {1: 1, 2: 1, 4: 1, 7: 1, 3: 2, 5: 2, 6: 2, 8: 2}


def test_nearest_tie_goes_to_lowest_id(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0])], "mid bigint, features array<double>")
    seeds = [km.Centroid(5, (0.0, 0.0)), km.Centroid(3, (2.0, 0.0))]
    r = km.assign_nearest(df, seeds).first()
    assert r.cluster_id == 3 and r.distance == 1.0


def test_empty_cluster_keeps_centroid(spark):
    seeds = [km.Centroid(0, (2.0, 2.0)), km.Centroid(1, (100.0, 100.0))]
    step = km.update_centroids(points(spark), seeds)
    assert step[1] == (seeds[1], 0, 0.0)


def test_seeded_run_matches_numpy(spark, data_root):
    base = f"{data_root}/sf0.001"
    pts = clusters.read_item_vectors(spark, base).collect()
    seeds = clusters._seeds(spark, base)
    x = np.array([p.features for p in pts])
    c = np.array([s.features for s in seeds])
    for _ in range(20):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(len(c))])
        moved = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if moved <= 1e-9:
            break
    got = {r.mid: r.cluster_id for r in clusters.seeded_kmeans(spark, base).collect()}
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    want = {p.mid: seeds[j].cluster_id for p, j in zip(pts, d.argmin(1))}
    assert got == want


def test_library_kmeans_labels_every_point(spark, data_root):
    base = f"{data_root}/sf0.001"
    labels = clusters.kmeans_movie_clusters(spark, base).collect()
    pts = clusters.read_item_vectors(spark, base).collect()
    assert sorted(r.mid for r in labels) == sorted(p.mid for p in pts)
    assert len({r.cluster for r in labels}) <= 10
    report = clusters.movie_cluster_report(spark, base).collect()
    per = {}
    for r in report:
        per.setdefault(r.cluster, []).append(r.mid)
    assert all(len(v) <= 5 and v == sorted(v) for v in per.values())


def test_cluster_sizes_cover_all_seeds(spark, data_root):
    base = f"{data_root}/sf0.001"
    sizes = clusters.movie_vector_cluster_sizes(spark, base).collect()
    assert len(sizes) == 10
    assert sum(r.n_points for r in sizes) == clusters.read_item_vectors(spark, base).count()
    assert all(r.n_with_movie <= r.n_points for r in sizes)


def numpy_kmeans_cost(x, k, seed, iters=20):
    """Cost of a plain k-means++ start followed by Lloyd iterations."""
    rng = np.random.default_rng(seed)
    c = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1), 1)
        c.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(c)
    for _ in range(iters):
        a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        c = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
    a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    return ((x - c[a]) ** 2).sum()


def test_library_kmeans_cost_close_to_kmeans_plus_plus(spark, data_root):
    base = f"{data_root}/sf0.01"
    pts = {r.mid: np.array(r.features) for r in clusters.read_item_vectors(spark, base).collect()}
    labels = {r.mid: r.cluster for r in clusters.kmeans_movie_clusters(spark, base).collect()}
    x = np.array([pts[m] for m in labels])
    lab = np.array([labels[m] for m in labels])
    cost = sum(((x[lab == j] - x[lab == j].mean(0)) ** 2).sum() for j in set(lab))
    reference = min(numpy_kmeans_cost(x, 10, s) for s in range(3))
    assert cost <= 1.10 * reference
