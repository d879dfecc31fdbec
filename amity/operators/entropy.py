"""Entropy and information gain of a label, overall or per branch of a feature.

With class counts c summing to N, the entropy in bits is
``-sum (c/N) log2(c/N) = log2 N - (sum c log2 c) / N``; both terms are plain sums, so
every entropy here is computed from one grouped aggregation without joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c_log_c(c: Column) -> Column:
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


def _entropy(n: Column, s: Column) -> Column:
    return F.greatest(F.log2(n) - s / n, F.lit(0.0))


def label_entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, entropy): entropy in bits of ``label`` within each group; null is its own group."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_c"))
    groups = counts.groupBy(*by).agg(
        F.sum("_c").alias("n"), F.sum(_c_log_c(F.col("_c"))).alias("_s")
    )
    return groups.select(*by, F.col("n").cast("bigint").alias("n"), _entropy(F.col("n"), F.col("_s")).alias("entropy"))


def information_gain(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, parent_entropy, gain) for each feature column, every value (null too) a branch.

    The rows are unpivoted to (feature, branch) and grouped once with the label into a
    contingency table; branch and parent entropies are sums over that small table.
    """
    long = df.select(
        label,
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("branch")) for f in features
        ])).alias("_fb"),
    ).select("_fb.feature", "_fb.branch", label)
    cells = long.groupBy("feature", "branch", label).agg(F.count(F.lit(1)).alias("_c"))
    branches = cells.groupBy("feature", "branch").agg(
        F.sum("_c").alias("_nb"), F.sum(_c_log_c(F.col("_c"))).alias("_sb")
    )
    # sum over branches of n_b * H_b = n_b log2 n_b - s_b
    weighted = branches.groupBy("feature").agg(
        F.sum("_nb").alias("_n"), F.sum(_c_log_c(F.col("_nb")) - F.col("_sb")).alias("_wh")
    )
    classes = cells.groupBy("feature", label).agg(F.sum("_c").alias("_cl"))
    parent = classes.groupBy("feature").agg(
        F.sum("_cl").alias("_pn"), F.sum(_c_log_c(F.col("_cl"))).alias("_ps")
    ).select("feature", _entropy(F.col("_pn"), F.col("_ps")).alias("parent_entropy"))
    gain = F.col("parent_entropy") - F.col("_wh") / F.col("_n")
    return weighted.join(parent, "feature").select(
        "feature", "parent_entropy",
        F.least(F.greatest(gain, F.lit(0.0)), F.col("parent_entropy")).alias("gain"),
    )


def telling_terms(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """(rank, term, n_documents, n_positive, gain): the terms whose presence tells most about ``label``.

    ``docs`` has a ``label`` of 0 or 1; ``terms`` has ``term`` and ``label`` for every document and
    distinct term in it.  ``gain``, rounded to 9 decimals, is how much knowing whether a document has
    the term lowers the entropy of the label, in bits.  Equal gains rank by the term.
    """
    n_docs, n_positive = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_documents"), F.sum("label").cast("bigint").alias("n_positive"))
    bits = lambda n, positive: _c_log_c(n) - _c_log_c(positive) - _c_log_c(n - positive)  # n times the entropy
    n, positive = F.col("n_documents"), F.col("n_positive")
    total, total_positive = F.lit(float(n_docs)), F.lit(float(n_positive))
    gain = (bits(total, total_positive) - bits(n, positive) - bits(total - n, total_positive - positive)) / total
    best = counts.withColumn("gain", F.round(F.greatest(gain, F.lit(0.0)), 9)).orderBy(F.desc("gain"), "term").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("gain"), "term"))  # over k rows
    return best.select(rank.alias("rank"), "term", "n_documents", "n_positive", "gain")
