"""k-means: library k-means, and Lloyd's algorithm from given seed centroids.

Points are ``(id, features array<double>)``.  Centroids are model state: at most
``MAX_CENTROIDS`` of them are held on the driver and shipped to tasks with the
expression, so assigning points needs no join and no shuffle of the points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.functions.vectors import literal_vector, sparse_vector, squared_distance
from amity.operators.factorize import MOVIES_PER_SUM, packed_by_user, run_starts
from amity.operators.relational import top_k_per_group

MAX_CENTROIDS = 10_000


@dataclass(frozen=True)
class Centroid:
    cluster_id: int
    features: tuple[float, ...]


def collect_centroids(centroids: DataFrame, id_col: str = "cluster_id", features_col: str = "features") -> list[Centroid]:
    """Bring a centroid table to the driver, refusing more than ``MAX_CENTROIDS`` rows."""
    rows = centroids.select(id_col, features_col).limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids; this is not a centroid table")
    return sorted((Centroid(int(r[0]), tuple(float(x) for x in r[1])) for r in rows), key=lambda c: c.cluster_id)


def _centroid_literal(centroids: list[Centroid]) -> Column:
    return F.array(*[
        F.struct(F.lit(c.cluster_id).cast("bigint").alias("cluster_id"), literal_vector(c.features).alias("c"))
        for c in centroids
    ])


def centroid_distances(points: DataFrame, centroids: list[Centroid], id_col: str = "mid") -> DataFrame:
    """(id, cluster_id, distance): Euclidean distance from every point to every centroid."""
    per = F.transform(
        _centroid_literal(centroids),
        lambda s: F.struct(s["cluster_id"].alias("cluster_id"),
                           F.sqrt(squared_distance(F.col("features"), s["c"])).alias("distance")),
    )
    return points.select(id_col, F.inline(per))


def _nearest(centroids: list[Centroid]) -> Column:
    """struct(d2, cluster_id) of the nearest centroid; the lowest id wins exact ties.

    Evaluated on Arrow batches with NumPy: one pass over the batch per centroid keeps
    the working memory at one batch of points, whatever the width.
    """
    ordered = sorted(centroids, key=lambda c: c.cluster_id)
    ids = np.array([c.cluster_id for c in ordered], dtype=np.int64)
    matrix = np.array([c.features for c in ordered], dtype=np.float64)

    # rows per NumPy slice, so the temporaries stay near 32 MB whatever the vector width
    step = max(256, (32 << 20) // (8 * max(1, matrix.shape[1])))

    @F.pandas_udf("d2 double, cluster_id bigint")
    def nearest(features: pd.Series) -> pd.DataFrame:
        n = len(features)
        best = np.full(n, np.inf)
        arg = np.zeros(n, dtype=np.int64)
        values = features.to_numpy()
        for lo in range(0, n, step):
            x = np.stack(values[lo:lo + step])
            part_best = best[lo:lo + step]
            part_arg = arg[lo:lo + step]
            for j in range(len(matrix)):
                d = ((x - matrix[j]) ** 2).sum(axis=1)
                closer = d < part_best
                part_best[closer] = d[closer]
                part_arg[closer] = j
        return pd.DataFrame({"d2": best, "cluster_id": ids[arg]})

    return nearest(F.col("features"))


def assign_nearest(points: DataFrame, centroids: list[Centroid], id_col: str = "mid") -> DataFrame:
    """(id, cluster_id, distance) of each point's nearest centroid."""
    near = points.select(id_col, _nearest(centroids).alias("_n"))
    return near.select(id_col, F.col("_n.cluster_id").alias("cluster_id"), F.sqrt("_n.d2").alias("distance"))


def _step_stats(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """(cluster_id, n, centroid, cost) of one Lloyd step, in one aggregation that combines map-side."""
    near = points.select("features", _nearest(centroids).alias("_n"))
    return near.groupBy(F.col("_n.cluster_id").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"),
        vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("centroid"),
        F.sum("_n.d2").alias("cost"),
    )


def update_centroids(points: DataFrame, centroids: list[Centroid]) -> list[tuple[Centroid, int, float]]:
    """One Lloyd step: (new centroid, n, cost) per centroid; an empty cluster keeps its centroid.

    Only the k aggregated rows reach the driver.
    """
    stats = {r["cluster_id"]: r for r in _step_stats(points, centroids).collect()}
    out = []
    for c in centroids:
        r = stats.get(c.cluster_id)
        if r is None:
            out.append((c, 0, 0.0))
        else:
            out.append((Centroid(c.cluster_id, tuple(float(x) for x in r["centroid"])), int(r["n"]), float(r["cost"])))
    return out


def update_step_frame(spark: SparkSession, points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """(cluster_id, n, centroid) after one Lloyd step from ``centroids``."""
    rows = [(c.cluster_id, n, list(c.features)) for c, n, _ in update_centroids(points, centroids)]
    return spark.createDataFrame(rows, "cluster_id bigint, n bigint, centroid array<double>")


@dataclass
class SeededKMeans:
    centroids: list[Centroid]
    trace: list[tuple[int, int, int, list[float], float]]
    iterations: int


def kmeans_from_seeds(points: DataFrame, seeds: list[Centroid], max_iter: int = 20, tol: float = 1e-9) -> SeededKMeans:
    """Lloyd's algorithm from ``seeds`` until no centroid moves more than ``tol``, or ``max_iter``.

    The points are persisted once; each iteration is one aggregation over them and
    returns only k rows.  The trace holds, per iteration and cluster, the size, the
    new centroid and the cost against the previous centroids.
    """
    pts = points.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    current = list(seeds)
    trace: list[tuple[int, int, int, list[float], float]] = []
    t = 0
    try:
        for t in range(1, max_iter + 1):
            step = update_centroids(pts, current)
            moved = 0.0
            for (new, n, cost), old in zip(step, current):
                shift = sum((a - b) ** 2 for a, b in zip(new.features, old.features)) ** 0.5
                moved = max(moved, shift)
                trace.append((t, new.cluster_id, n, list(new.features), cost))
            current = [s[0] for s in step]
            if moved <= tol:
                break
    finally:
        pts.unpersist()
    return SeededKMeans(current, trace, t)


TRACE_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType()),
    T.StructField("cluster_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("cost", T.DoubleType()),
])


def trace_frame(spark: SparkSession, result: SeededKMeans) -> DataFrame:
    return spark.createDataFrame(result.trace, TRACE_SCHEMA)


def kmeans_cluster(points: DataFrame, k: int = 10, max_iter: int = 20, seed: int = 11, id_col: str = "mid") -> DataFrame:
    """(id, cluster): label every point with Spark ML k-means (k-means|| starts).

    ``features`` is an array of doubles or a Spark ML vector.
    """
    features = F.col("features") if isinstance(points.schema["features"].dataType, VectorUDT) else array_to_vector("features")
    data = points.select(id_col, features.alias("_v"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_v", predictionCol="cluster").fit(data)
    return model.transform(data).select(id_col, F.col("cluster").cast("int").alias("cluster"))


def rater_matrix_points(matrix: DataFrame) -> DataFrame:
    """(mid, features): the rows of a movie-by-rater matrix as sparse vectors at full width."""
    width = (matrix.select("width").first() or [0])[0]
    return matrix.select("mid", sparse_vector(F.col("positions"), F.col("ratings"), width).alias("features"))


def _cluster_products(members: np.ndarray) -> Callable:
    """A task function for packed ratings: products of the movies with the clusters' means, over its users.

    ``members`` has a row per cluster that tells which movies it is the mean of.  The squared lengths of
    the means follow the products of every range of movies.
    """
    sizes = members.sum(axis=1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, lengths = np.zeros(members.shape), np.zeros(len(members))
        for batch in batches:
            for row in range(batch.num_rows):
                _, starts, movie, rating, by_movie = (c[row].values.to_numpy() for c in batch.columns)
                user = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(movie)))[by_movie]
                ordered, rated = movie[by_movie], rating[by_movie]
                runs = run_starts(ordered)
                for cluster in np.flatnonzero(sizes):
                    mean = np.add.reduceat(rating * members[cluster, movie], starts) / sizes[cluster]
                    lengths[cluster] += mean @ mean
                    products[cluster, ordered[runs]] += np.add.reduceat(rated * mean[user], runs)
        for first in range(0, members.shape[1], MOVIES_PER_SUM):
            sums = np.append(products[:, first : first + MOVIES_PER_SUM], lengths)
            yield pa.record_batch([pa.array([first]), pa.array([sums])], ["first", "sums"])

    return add


def _nearest_means(filled: np.ndarray) -> Callable:
    """A function of the products that the tasks found for a range of movies; only ``filled`` clusters have a mean."""

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        sums, k = np.sum(parts["sums"].to_numpy(), axis=0), len(filled)
        distances = np.where(filled, sums[-k:], np.inf)[:, None] - 2 * sums[:-k].reshape(k, -1)
        return pd.DataFrame({"first": parts["first"][:1], "clusters": [distances.argmin(axis=0).astype("int16")]})

    return choose


def refined_clusters(matrix: DataFrame, start: DataFrame, max_iter: int = 20) -> DataFrame:
    """(mid, cluster): k-means on the rows of a movie-by-rater matrix, from the clusters in ``start``.

    A cluster's mean has a value for every rater, too many to gather.  So the ratings are dealt to tasks
    by rater, and each task works out the means for its own raters.  Only the movies' products with the
    means are shuffled, and the driver holds a flag per movie and cluster.  A cluster that loses all its
    movies keeps its mean.
    """
    cells = matrix.select("mid", F.explode(F.arrays_zip("positions", "ratings")).alias("cell"))
    rows = cells.select(F.col("cell.positions").cast("bigint").alias("uid"), "mid", F.col("cell.ratings").alias("rating"))
    n, known = matrix.agg(F.sum(F.size("positions"))).first()[0], start.orderBy("mid").toArrow()
    if not n:
        return start
    mids, clusters = known["mid"].to_numpy(), known["cluster"].to_numpy()
    of_cluster = np.arange(clusters.max() + 1)[:, None]
    members = clusters == of_cluster
    packs = packed_by_user(rows, mids, n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_iter):
            products = packs.mapInArrow(_cluster_products(members), "first bigint, sums array<double>")
            nearest = products.groupBy("first").applyInPandas(_nearest_means(members.any(axis=1)), "first bigint, clusters array<smallint>")
            clusters = nearest.toArrow().sort_by("first")["clusters"].combine_chunks().flatten().to_numpy()
            before, members = members, clusters == of_cluster
            emptied = ~members.any(axis=1)
            members[emptied] = before[emptied]
            if (members == before).all():
                break
    finally:
        packs.unpersist()
    return matrix.sparkSession.createDataFrame(pa.table({"mid": mids, "cluster": clusters.astype("int32")}), "mid bigint, cluster int")


def sample_cluster_members(assignments: DataFrame, n: int = 5, cluster_col: str = "cluster") -> DataFrame:
    """(cluster, mid): the ``n`` smallest member ids of every cluster."""
    return top_k_per_group(assignments, [cluster_col], [F.col("mid").asc()], n).select(cluster_col, "mid")


def cluster_report(assignments: DataFrame, movies: DataFrame, n: int = 5, cluster_col: str = "cluster") -> DataFrame:
    """(cluster, mid, title, genres): each cluster's ``n`` smallest member ids that have a movie row.

    The ``n`` ids are chosen among all members first and then joined to the catalog,
    so a sampled id without a movie leaves a gap.
    """
    sample = sample_cluster_members(assignments, n, cluster_col)
    return sample.join(movies.select("mid", "title", "genres"), "mid").select(
        cluster_col, "mid", "title", "genres"
    ).orderBy(cluster_col, "mid")


def cluster_sizes(assignments: DataFrame, seeds: DataFrame, movies: DataFrame) -> DataFrame:
    """(cluster_id, n_points, n_with_movie) for every seed, empty clusters included."""
    flagged = assignments.join(
        movies.select("mid").distinct().withColumn("_has", F.lit(1)), "mid", "left"
    )
    sizes = flagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count("_has").alias("n_with_movie")
    )
    return seeds.select("cluster_id").join(sizes, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("n_with_movie", F.lit(0)).cast("bigint").alias("n_with_movie"),
    )
