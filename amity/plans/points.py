"""Classification jobs over ``labeled_points``: 60/40 split, tree, naive Bayes and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators import learning as ml
from amity.plans import models
from amity.sources import tables

TRAIN_FRACTION = 0.6
SEED = 11


def _split_points(spark: SparkSession, base: str) -> DataFrame:
    points = tables.parse_labeled_points(tables.load(spark, base, "labeled_points"), models.N_FEATURES)
    return ml.hash_split(points, "id", TRAIN_FRACTION, SEED)


def read_labeled_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid labeled points with 0-based labels."""
    return tables.parse_labeled_points(tables.load(spark, base, "labeled_points"), models.N_FEATURES)


def labeled_point_split(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 60/40 train/test assignment of every labeled point."""
    return _split_points(spark, base).select("id", "split")


def point_tree_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Decision-tree predictions for the test points."""
    return models.point_tree_predictions(_split_points(spark, base))


def point_bayes_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes predictions for the test points, in the original labels."""
    return models.point_bayes_predictions(_split_points(spark, base))


def point_classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy of the tree and naive Bayes on one split."""
    points = _split_points(spark, base)
    return ml.accuracy(models.point_tree_predictions(points), "decision_tree").unionByName(
        ml.accuracy(models.point_bayes_predictions(points), "naive_bayes"))
