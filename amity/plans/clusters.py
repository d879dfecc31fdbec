"""Clustering jobs over ``item_vectors``, ``start_centroids`` and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators import clustering as km
from amity.operators.similarity import movie_rater_matrix
from amity.session import cut_lineage
from amity.sources import tables

WIDTH = 100
K = 10
MAX_ITER = 20
TOL = 1e-9
REPORT_SIZE = 5


def _points(spark: SparkSession, base: str) -> DataFrame:
    return tables.parse_item_vectors(tables.load(spark, base, "item_vectors"), WIDTH)


def _seeds(spark: SparkSession, base: str) -> list[km.Centroid]:
    return km.collect_centroids(tables.load(spark, base, "start_centroids"))


def read_item_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Valid item vectors cut to 100 values."""
    return _points(spark, base)


def kmeans_movie_clusters(spark: SparkSession, base: str) -> DataFrame:
    """A k-means label (k = 10) for every movie vector."""
    return km.kmeans_cluster(_points(spark, base), K, MAX_ITER)


def movie_cluster_report(spark: SparkSession, base: str) -> DataFrame:
    """Up to five smallest movie ids of each k-means cluster, with title and genres."""
    labels = km.kmeans_cluster(_points(spark, base), K, MAX_ITER)
    return km.cluster_report(labels, tables.load(spark, base, "movies"), REPORT_SIZE)


def seed_centroid_distances(spark: SparkSession, base: str) -> DataFrame:
    """Euclidean distance from every item vector to every seed centroid."""
    return km.centroid_distances(_points(spark, base), _seeds(spark, base))


def nearest_seed_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each item vector's nearest seed centroid and its distance."""
    return km.assign_nearest(_points(spark, base), _seeds(spark, base))


def centroid_update_step(spark: SparkSession, base: str) -> DataFrame:
    """Each seed centroid after one Lloyd step, with its member count."""
    return km.update_step_frame(spark, _points(spark, base), _seeds(spark, base))


def seeded_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Final cluster and distance of every vector after Lloyd's algorithm from the seeds."""
    points = _points(spark, base)
    result = km.kmeans_from_seeds(points, _seeds(spark, base), MAX_ITER, TOL)
    return km.assign_nearest(points, result.centroids)


def seeded_kmeans_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per iteration and cluster of the seeded run: size, new centroid and cost."""
    result = km.kmeans_from_seeds(_points(spark, base), _seeds(spark, base), MAX_ITER, TOL)
    return km.trace_frame(spark, result)


def movie_vector_cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per seed cluster: vectors assigned and how many have a catalog entry."""
    points = _points(spark, base)
    result = km.kmeans_from_seeds(points, _seeds(spark, base), MAX_ITER, TOL)
    final = km.assign_nearest(points, result.centroids)
    seeds = tables.load(spark, base, "start_centroids")
    return km.cluster_sizes(final, seeds, tables.load(spark, base, "movies"))


def rater_matrix_cluster_report(spark: SparkSession, base: str) -> DataFrame:
    """As ``movie_cluster_report``, from each movie's current ratings by all raters at full width."""
    matrix = cut_lineage(movie_rater_matrix(tables.load(spark, base, "ratings")))
    start = km.kmeans_cluster(km.rater_matrix_points(matrix), K, max_iter=0)
    return km.cluster_report(km.refined_clusters(matrix, start, MAX_ITER), tables.load(spark, base, "movies"), REPORT_SIZE)
