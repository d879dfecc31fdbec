"""Association rules between the favourites of the same users."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.ratings import current_ratings
from amity.session import cut_lineage

FAVOURITE = 5


def favourite_rules(ratings: DataFrame, min_percent: int = 2) -> DataFrame:
    """(antecedent, consequent, n_users, confidence, lift): favourites that point to another favourite.

    A favourite is a movie that a user currently rates 5.  Every set of movies that at least
    ``min_percent`` of the users with a favourite share gives one rule for each of its movies.
    Movies too rare for any set are left out first, so the users' lists, and the prefix trees that
    are built from them in parallel, only hold frequent ones.
    """
    favourites = cut_lineage(current_ratings(ratings).filter(F.col("rating") == FAVOURITE).select("uid", "mid"))
    n_users = favourites.agg(F.count_distinct("uid")).first()[0]
    least = max(1, -(-n_users * min_percent // 100))
    frequent = favourites.groupBy("mid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    lists = favourites.join(frequent, "mid").groupBy("uid").agg(F.collect_list("mid").alias("items"))
    lists = cut_lineage(lists.select("items"))
    n_lists = lists.count()
    schema = "antecedent array<bigint>, consequent bigint, n_users bigint, confidence double, lift double"
    if not n_lists:
        return ratings.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n_lists, minConfidence=0.0).fit(lists)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n_lists).cast("bigint").alias("n_users"),
        "confidence",
        (F.col("lift") * (n_users / n_lists)).alias("lift"),  # users without a frequent favourite count too
    )
