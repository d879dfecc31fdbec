"""Splits, naive Bayes, tree and linear classifiers, and their scores.

Naive Bayes is written as joins and sums over a long (row, feature, value) form, so a
model over a vocabulary of any size stays distributed.  The tree and linear models
use Spark ML; their coefficients are the only model state on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.functions.vectors import dot, literal_vector

MAX_CLASSES = 10_000


def split_threshold(train_fraction: float) -> str:
    """The 8-hex-digit bound below which a key's hash falls into the training set."""
    return format(int(train_fraction * (1 << 32)), "08x")


def hash_split(df: DataFrame, key: str, train_fraction: float, seed: int = 11, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the MD5 of ``seed:key``.

    A key's side depends only on the key and the seed, not on partitioning or run,
    and keys fall into 'train' independently with probability ``train_fraction``.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8)
    return df.withColumn(split_col, F.when(h < F.lit(split_threshold(train_fraction)), "train").otherwise("test"))


# ---------------------------------------------------------------- naive Bayes

def naive_bayes_fit(train_long: DataFrame, train_rows: DataFrame, n_features: int, smoothing: float = 1.0):
    """Multinomial naive Bayes from long training data.

    ``train_long`` has (row_id, label, feature, value) and ``train_rows`` (row_id, label).
    Returns (classes, weights): ``classes`` holds per label the log prior and the log
    probability of a feature the class never showed, ``log(a / (T_c + a V))``;
    ``weights`` holds per seen (feature, label) ``log(S + a) - log(a)``, the gain
    over that default.
    """
    per_label = train_rows.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    totals = train_long.groupBy("label").agg(F.sum("value").alias("_t"))
    v = F.lit(float(n_features))
    # one row per label: the window over the whole (tiny) table gives the row total
    classes = per_label.join(totals, "label", "left").withColumn("_n", F.sum("_nc").over(Window.partitionBy()))
    classes = classes.select(
        "label",
        (F.log(F.col("_nc")) - F.log(F.col("_n"))).alias("log_prior"),
        (F.log(F.lit(smoothing)) - F.log(F.coalesce("_t", F.lit(0.0)) + F.lit(smoothing) * v)).alias("log_default"),
    )
    weights = train_long.groupBy("feature", "label").agg(F.sum("value").alias("_s")).filter(F.col("_s") > 0).select(
        "feature", "label", (F.log(F.col("_s") + smoothing) - F.log(F.lit(smoothing))).alias("w")
    )
    return classes, weights


def naive_bayes_predict(classes: DataFrame, weights: DataFrame, test_long: DataFrame, test_rows: DataFrame) -> DataFrame:
    """(row_id, prediction): the label with the highest log posterior, lowest label on ties.

    ``test_long`` (row_id, feature, value) must hold only features known to the model.
    The class table is small (one row per label) and travels inside the expression.
    """
    cls = classes.limit(MAX_CLASSES + 1).collect()
    if len(cls) > MAX_CLASSES:
        raise ValueError("too many classes for naive Bayes")
    test_long = test_long.select("row_id", "feature", "value")
    mass = test_long.groupBy("row_id").agg(F.sum("value").alias("_x"))
    gains = test_long.join(weights, "feature").groupBy("row_id", "label").agg(
        F.sum(F.col("value") * F.col("w")).alias("_g")
    )
    gain_maps = gains.groupBy("row_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "_g"))).alias("_gm"))
    rows = test_rows.select("row_id").join(mass, "row_id", "left").join(gain_maps, "row_id", "left")
    x = F.coalesce(F.col("_x"), F.lit(0.0))
    scores = F.array(*[
        F.struct(
            (F.lit(c["log_prior"]) + x * F.lit(c["log_default"])
             + F.coalesce(F.element_at(F.col("_gm"), F.lit(float(c["label"]))), F.lit(0.0))).alias("score"),
            F.lit(-float(c["label"])).alias("neg_label"),
        )
        for c in sorted(cls, key=lambda r: r["label"])
    ])
    best = F.array_max(scores)
    return rows.select("row_id", (-best["neg_label"]).alias("prediction"))


def dense_bayes_predict(train: DataFrame, test: DataFrame, n_features: int, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on short dense ``features`` arrays; adds ``prediction`` to ``test``.

    Training is one sum per class and feature.  The model, a few numbers per class, is part of the
    expression that scores a row, so prediction moves no data.  Ties go to the lowest label.
    """
    sums = [F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(n_features)]
    rows = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums).limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError("too many classes for naive Bayes")
    total = sum(r["n"] for r in rows)
    scores = []
    for r in sorted(rows, key=lambda r: r["label"]):
        counts = [(r[f"s{j}"] or 0.0) + smoothing for j in range(n_features)]
        weights = literal_vector([math.log(c / sum(counts)) for c in counts])
        score = F.lit(math.log(r["n"] / total)) + dot(F.col("features"), weights)
        scores.append(F.struct(score.alias("score"), F.lit(-float(r["label"])).alias("neg_label")))
    best = F.array_max(F.array(*scores))["neg_label"] if scores else F.lit(None).cast("double")
    return test.withColumn("prediction", -best)


# ---------------------------------------------------------------- decision tree on term sets

def _leaf_of(splits: dict[int, int], node: int = 1) -> Column:
    """The tree node that a row's ``term_indices`` lead to; node n has the children 2n and 2n + 1."""
    if node not in splits:
        return F.lit(node)
    holds = F.array_contains("term_indices", F.lit(splits[node]))
    return F.when(holds, _leaf_of(splits, 2 * node + 1)).otherwise(_leaf_of(splits, 2 * node))


def term_tree_predict(train: DataFrame, test: DataFrame, max_depth: int = 5) -> DataFrame:
    """Fit a two-class gini tree on sets of terms and add ``prediction`` to ``test``.

    Both have ``label`` (0 or 1) and ``term_indices``.  A level of the tree only needs, for every
    node and term, how many texts of each label hold the term.  These counts combine map-side;
    one split per node reaches the driver.  Of equally good splits the lowest term is taken.
    """
    positive = F.sum("label")
    impurity = lambda n, pos: F.when(n > 0, 2 * pos * (n - pos) / n).otherwise(0.0)  # gini times n
    splits: dict[int, int] = {}
    for depth in range(max_depth):
        placed = train.withColumn("node", _leaf_of(splits)).filter(F.col("node") >= 1 << depth)
        nodes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("all"), positive.alias("all_pos"))
        terms = placed.select("node", "label", F.explode("term_indices").alias("term")).groupBy("node", "term").agg(
            F.count(F.lit(1)).alias("n"), positive.alias("pos")
        )
        rest = (F.col("all") - F.col("n"), F.col("all_pos") - F.col("pos"))
        gain = impurity(F.col("all"), F.col("all_pos")) - impurity(F.col("n"), F.col("pos")) - impurity(*rest)
        best = (
            terms.join(F.broadcast(nodes), "node")  # at most 2^depth rows
            .filter("n < `all`").groupBy("node").agg(F.max(F.struct(gain.alias("gain"), (-F.col("term")).alias("term"))).alias("best"))
        )
        found = {r["node"]: -r["best"]["term"] for r in best.collect() if r["best"]["gain"] > 1e-9}
        if not found:
            break
        splits |= found
    leaves = train.groupBy(_leaf_of(splits).alias("node")).agg((2 * positive > F.count(F.lit(1))).cast("double").alias("vote"))
    votes = {r["node"]: r["vote"] for r in leaves.collect()}
    vote = F.create_map(*[F.lit(x) for pair in votes.items() for x in pair]) if votes else F.lit(None).cast("map<int,double>")
    return test.withColumn("prediction", F.coalesce(F.try_element_at(vote, _leaf_of(splits)), F.lit(0.0)))


# ---------------------------------------------------------------- Spark ML models

def decision_tree_predict(train: DataFrame, test: DataFrame, max_depth: int = 5, max_bins: int = 32,
                          impurity: str = "gini", seed: int = 11) -> DataFrame:
    """Fit a classification tree on ``train`` (label, features vector) and add ``prediction`` to ``test``."""
    model = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed,
        labelCol="label", featuresCol="features",
    ).fit(train)
    return model.transform(test)


def logistic_regression_predict(train: DataFrame, test: DataFrame, max_iter: int = 100) -> DataFrame:
    """Unregularized two-class logistic regression without intercept; adds probability and prediction."""
    model = LogisticRegression(
        fitIntercept=False, regParam=0.0, maxIter=max_iter, family="binomial",
        labelCol="label", featuresCol="features",
    ).fit(train)
    out = model.transform(test)
    return out.withColumn("probability", vector_to_array("probability")[1])


def linear_svm_predict(train: DataFrame, test: DataFrame, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Linear SVM (hinge loss, L2 penalty ``reg`` on the raw weights, no intercept); adds margin."""
    model = LinearSVC(
        fitIntercept=False, regParam=reg, maxIter=max_iter, standardization=False,
        labelCol="label", featuresCol="features",
    ).fit(train)
    out = model.transform(test)
    return out.withColumn("margin", vector_to_array("rawPrediction")[1])


def as_vectors(df: DataFrame, array_col: str = "features") -> DataFrame:
    return df.withColumn(array_col, array_to_vector(array_col))


# ---------------------------------------------------------------- scores

def accuracy(predictions: DataFrame, model: str | None = None) -> DataFrame:
    """(model?, n_test, n_correct, accuracy) in one pass; accuracy is null with no rows."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )
    cols = [F.lit(model).alias("model")] if model is not None else []
    return agg.select(
        *cols, "n_test", "n_correct",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


def area_under_roc(spark: SparkSession, scored: DataFrame, score_cols: Sequence[str], label: str = "label") -> DataFrame:
    """(auc_<score>..., n_pos, n_neg): rank-sum area under the ROC curve for each score column.

    Computed by Spark ML's exact evaluator (every distinct score a threshold), whose
    trapezoids equal the probability that a positive outscores a negative, ties
    counting one half.  Null when either class is missing.
    """
    counts = scored.agg(
        F.count_if(F.col(label) == 1.0).alias("n_pos"), F.count_if(F.col(label) == 0.0).alias("n_neg")
    ).first()
    values = []
    for c in score_cols:
        if counts["n_pos"] and counts["n_neg"]:
            ev = BinaryClassificationEvaluator(rawPredictionCol=c, labelCol=label, metricName="areaUnderROC", numBins=0)
            values.append(float(ev.evaluate(scored.select(F.col(c).cast("double").alias(c), F.col(label).cast("double")))))
        else:
            values.append(None)
    schema = ", ".join([f"auc_{c} double" for c in score_cols] + ["n_pos bigint", "n_neg bigint"])
    return spark.createDataFrame([(*values, counts["n_pos"], counts["n_neg"])], schema)
