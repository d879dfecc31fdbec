"""Train-and-predict pieces shared by the labeled-point and text jobs and their writers.

Each function takes DataFrames (already split into 'train' and 'test') and returns a
DataFrame of predictions; the job modules add the table loading around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators import learning as ml
from amity.operators import text as tx
from amity.session import cut_lineage

N_FEATURES = 9
SMOOTHING = 1.0
SVM_REG = 0.01
SVM_ITER = 100
# Documents per partition of the training vectors.  The iterative optimizers run one
# Spark job per iteration over these partitions, so they are sized by row count,
# not left at the shuffle-partition count of the joins that built them.
DOCS_PER_PARTITION = 50_000


# ---------------------------------------------------------------- labeled points

def point_tree_predictions(points: DataFrame) -> DataFrame:
    """(id, label, prediction) of a depth-5 gini tree trained on the 'train' points."""
    data = ml.as_vectors(points)
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    return ml.decision_tree_predict(train, test).select("id", "label", "prediction")


def point_bayes_predictions(points: DataFrame) -> DataFrame:
    """(id, label, prediction) of multinomial naive Bayes; rows with a negative feature are left out."""
    usable = points.filter(~F.exists("features", lambda x: x < 0))
    train, test = (usable.filter(F.col("split") == side) for side in ("train", "test"))
    return ml.dense_bayes_predict(train, test, N_FEATURES, SMOOTHING).select("id", "label", "prediction")


# ---------------------------------------------------------------- texts

class TextFeatures:
    """Training-only vocabulary and binary features of one split of the corpus."""

    def __init__(self, split_docs: DataFrame):
        train_docs, test_docs = (split_docs.filter(F.col("split") == side) for side in ("train", "test"))
        self.vocabulary = cut_lineage(tx.build_vocabulary(train_docs))
        self.size = self.vocabulary.count()
        self.train_bags = cut_lineage(tx.binary_bag_of_words(train_docs, self.vocabulary))
        self.test_bags = cut_lineage(tx.binary_bag_of_words(test_docs, self.vocabulary))

    def vectors(self) -> tuple[DataFrame, DataFrame]:
        """Sparse binary vectors of the training and test documents."""
        train, test = (
            tx.term_set_vectors(bags.coalesce(max(1, -(-bags.count() // DOCS_PER_PARTITION))), self.size)
            for bags in (self.train_bags, self.test_bags)
        )
        return train, test


def text_tree_predictions(f: TextFeatures) -> DataFrame:
    return ml.term_tree_predict(f.train_bags, f.test_bags).select("doc_id", "label", "prediction")


def text_bayes_predictions(f: TextFeatures) -> DataFrame:
    def long(bags):
        return bags.select(F.col("doc_id").alias("row_id"), "label", F.explode("term_indices").alias("feature"),
                           F.lit(1.0).alias("value"))
    train_rows = f.train_bags.select(F.col("doc_id").alias("row_id"), "label")
    test_rows = f.test_bags.select(F.col("doc_id").alias("row_id"), "label")
    classes, weights = ml.naive_bayes_fit(long(f.train_bags), train_rows, f.size, SMOOTHING)
    pred = ml.naive_bayes_predict(classes, weights, long(f.test_bags).drop("label"), test_rows)
    return test_rows.join(pred, "row_id").select(F.col("row_id").alias("doc_id"), "label", "prediction")


def text_logistic_predictions(f: TextFeatures) -> DataFrame:
    train, test = f.vectors()
    out = ml.logistic_regression_predict(train, test)
    return out.select("doc_id", "label", "probability", "prediction")


def text_svm_predictions(f: TextFeatures) -> DataFrame:
    train, test = f.vectors()
    out = ml.linear_svm_predict(train, test, SVM_REG, SVM_ITER)
    return out.select("doc_id", "label", "margin", "prediction")
