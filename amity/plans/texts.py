"""Text-classification jobs over ``labeled_texts``: vocabulary, bags of words, four classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators import entropy, learning as ml
from amity.operators import text as tx
from amity.plans import models
from amity.plans.models import TextFeatures
from amity.session import cut_lineage
from amity.sources import tables

TRAIN_FRACTION = 0.7
SEED = 11


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return tables.parse_labeled_texts(tables.load(spark, base, "labeled_texts"))


def _split_docs(spark: SparkSession, base: str) -> DataFrame:
    return ml.hash_split(_docs(spark, base), "doc_id", TRAIN_FRACTION, SEED)


def _features(spark: SparkSession, base: str) -> TextFeatures:
    return TextFeatures(_split_docs(spark, base))


def read_labeled_texts(spark: SparkSession, base: str) -> DataFrame:
    """Valid labeled documents, text untouched."""
    return _docs(spark, base)


def text_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct whitespace tokens of the corpus, indexed in code-point order."""
    return tx.build_vocabulary(_docs(spark, base))


def text_bag_of_words(spark: SparkSession, base: str) -> DataFrame:
    """Each document's sorted distinct vocabulary indices."""
    docs = _docs(spark, base)
    return tx.binary_bag_of_words(docs, tx.build_vocabulary(docs))


def text_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 70/30 train/test assignment of every document (seed 11)."""
    return _split_docs(spark, base).select("doc_id", "split")


def text_tree_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy of a decision tree on binary bag-of-words features."""
    return ml.accuracy(models.text_tree_predictions(_features(spark, base)))


def text_naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes predictions for the test documents."""
    return models.text_bayes_predictions(_features(spark, base))


def text_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Logistic-regression probabilities and predictions for the test documents."""
    return models.text_logistic_predictions(_features(spark, base))


def text_linear_svm(spark: SparkSession, base: str) -> DataFrame:
    """Linear SVM margins and predictions for the test documents."""
    return models.text_svm_predictions(_features(spark, base))


def text_svm_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of the SVM, from hard predictions and from margins."""
    scored = models.text_svm_predictions(_features(spark, base)).withColumnRenamed("prediction", "hard")
    auc = ml.area_under_roc(spark, scored, ["hard", "margin"])
    return auc.select("auc_hard", "auc_margin", "n_pos", "n_neg")


def text_classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy of the four text classifiers on one split."""
    f = _features(spark, base)
    parts = [
        ml.accuracy(models.text_tree_predictions(f), "decision_tree"),
        ml.accuracy(models.text_bayes_predictions(f), "naive_bayes"),
        ml.accuracy(models.text_logistic_predictions(f), "logistic_regression"),
        ml.accuracy(models.text_svm_predictions(f), "linear_svm"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_telling_terms(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """The terms whose presence tells most about whether a text describes violence."""
    docs = cut_lineage(_docs(spark, base))
    return entropy.telling_terms(docs, tx.document_terms(docs, "label"), k)
