"""Splits, naive Bayes, classifiers and scores on small hand-made rows."""

import math

from pyspark.sql import functions as F

from amity.operators import learning as ml
from amity.plans import points as point_plans
from amity.plans import texts as text_plans


def test_hash_split_is_stable_and_complete(spark, data_root):
    base = f"{data_root}/sf0.01"
    a = {r.id: r.split for r in point_plans.labeled_point_split(spark, base).collect()}
    pts = point_plans.read_labeled_points(spark, base)
    b = {r.id: r.split for r in ml.hash_split(pts.repartition(5, F.rand(1)), "id", 0.6).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / n)


def test_naive_bayes_predicts_original_labels(spark):
    rows = [(1, 0.0, [1.0, 9.0, 1.0]), (2, 4.0, [9.0, 1.0, 5.0])]
    df = spark.createDataFrame(rows, "row_id bigint, label double, features array<double>")
    long = df.select("row_id", "label", F.posexplode("features").alias("feature", "value"))
    classes, weights = ml.naive_bayes_fit(long, df.select("row_id", "label"), 3, 1.0)
    pred = ml.naive_bayes_predict(classes, weights, long, df.select("row_id"))
    assert {r.row_id: r.prediction for r in pred.collect()} == {1: 0.0, 2: 4.0}


def test_naive_bayes_matches_formula(spark):
    train = [(1, 0.0, [2.0, 0.0]), (2, 0.0, [1.0, 1.0]), (3, 1.0, [0.0, 3.0])]
    test = [(10, [1.0, 1.0]), (11, [0.0, 0.0])]
    tr = spark.createDataFrame(train, "row_id bigint, label double, features array<double>")
    te = spark.createDataFrame(test, "row_id bigint, features array<double>")
    long = lambda d: d.select("row_id", F.posexplode("features").alias("feature", "value"))
    classes, weights = ml.naive_bayes_fit(long(tr).join(tr.select("row_id", "label"), "row_id"),
                                          tr.select("row_id", "label"), 2, 1.0)
    pred = {r.row_id: r.prediction for r in ml.naive_bayes_predict(classes, weights, long(te), te).collect()}

    def score(c, x):
        rows = [f for _, lab, f in train if lab == c]
        prior = math.log(len(rows) / len(train))
        tot = sum(map(sum, rows))
        return prior + sum(xj * math.log((sum(r[j] for r in rows) + 1) / (tot + 2)) for j, xj in enumerate(x))

    for rid, x in test:
        s0, s1 = score(0.0, x), score(1.0, x)
        assert pred[rid] == (1.0 if s1 > s0 else 0.0)


def test_accuracy_and_auc(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.6, 0.0), (0.6, 1.0), (0.2, 0.0)], "score double, label double")
    auc = ml.area_under_roc(spark, df, ["score"]).first()
    assert round(auc.auc_score, 6) == 0.875 and (auc.n_pos, auc.n_neg) == (2, 2)
    pred = df.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    acc = ml.accuracy(pred, "m").first()
    assert (acc.n_test, acc.n_correct, acc.accuracy) == (4, 3, 0.75)
    empty = ml.accuracy(pred.filter("false")).first()
    assert empty.n_test == 0 and empty.accuracy is None


def test_tree_fits_separable_points(spark):
    rows = [(i, float(i % 3), [float(i % 3) * 10 + 0.1 * (i % 5), 1.0]) for i in range(60)]
    df = ml.as_vectors(spark.createDataFrame(rows, "id bigint, label double, features array<double>"))
    out = ml.decision_tree_predict(df, df).collect()
    assert all(r.prediction == r.label for r in out)


def test_point_classifiers_beat_majority(spark, data_root):
    base = f"{data_root}/sf0.01"
    split = point_plans._split_points(spark, base)
    train = split.filter("split = 'train'")
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first().label
    test = split.filter("split = 'test'")
    base_acc = test.filter(F.col("label") == majority).count() / test.count()
    scores = {r.model: r for r in point_plans.point_classifier_comparison(spark, base).collect()}
    assert scores["decision_tree"].n_test == scores["naive_bayes"].n_test == test.count()
    assert scores["decision_tree"].accuracy >= base_acc


def test_text_models_agree_with_their_predictions(spark, data_root):
    base = f"{data_root}/sf0.01"
    lr = text_plans.text_logistic_regression(spark, base).collect()
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in lr)
    svm = text_plans.text_linear_svm(spark, base).collect()
    assert all((r.margin > 0) == (r.prediction == 1.0) for r in svm)
    comparison = {r.model: r for r in text_plans.text_classifier_comparison(spark, base).collect()}
    assert len({r.n_test for r in comparison.values()}) == 1
    assert comparison["linear_svm"].n_correct == sum(r.prediction == r.label for r in svm)
    auc = text_plans.text_svm_auc(spark, base).first()
    pos = [r.margin for r in svm if r.label == 1.0]
    neg = [r.margin for r in svm if r.label == 0.0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(auc.auc_margin, brute, abs_tol=1e-9)
