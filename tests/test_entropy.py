import math

from amity.operators import entropy


def test_gain_two_branches(spark):
    rows = [("A", 1), ("A", 0), ("A", 0), ("B", 1), ("B", 0), ("B", 0), ("B", 0)]
    df = spark.createDataFrame(rows, "branch string, label int")
    g = entropy.information_gain(df, ["branch"], "label").first()
    assert round(g.parent_entropy, 6) == 0.863121
    assert round(g.gain, 6) == 0.005978
    per = {r.branch: r.entropy for r in entropy.label_entropy(df, "label", ["branch"]).collect()}
    assert round(per["A"], 6) == 0.918296 and round(per["B"], 6) == 0.811278


def test_entropy_edge_cases(spark):
    df = spark.createDataFrame([(None, "F"), (None, "F"), (1, "F"), (1, "M"), (2, "f")], "occ int, g string")
    got = {r.occ: (r.n, r.entropy) for r in entropy.label_entropy(df, "g", ["occ"]).collect()}
    assert got[None] == (2, 0.0) and got[2] == (1, 0.0)
    assert math.isclose(got[1][1], 1.0)
    overall = entropy.label_entropy(df, "g").first()
    assert overall.n == 5
    gain = {r.feature: r.gain for r in entropy.information_gain(df, ["occ"], "g").collect()}
    assert 0 <= gain["occ"] <= overall.entropy + 1e-12
