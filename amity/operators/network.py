"""Measures of a user's place in the friend graph, from edges ``(user_id, friend_id)``."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.session import cut_lineage

STEPS_PER_MIX = 4


def connections(edges: DataFrame) -> DataFrame:
    """(user_id, other_id): both ends of every connection, whichever of the two users lists the other."""
    ends = edges.select("user_id", F.col("friend_id").alias("other_id"))
    return ends.union(edges.select("friend_id", "user_id")).distinct()


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(user_id, n_connections, n_triangles, clustering): how closely each user's friends know each other.

    Every connection points from the user with fewer connections to the one with more.  No list of
    such outgoing connections is longer than the square root of twice their number, a hub's least of
    all, so a triangle is found by intersecting two short lists.
    """
    ends = cut_lineage(connections(edges))
    degrees = cut_lineage(ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_connections")))
    other = degrees.select(F.col("user_id").alias("other_id"), F.col("n_connections").alias("n_other"))
    upward = ends.join(degrees, "user_id").join(other, "other_id").filter("(n_connections, user_id) < (n_other, other_id)")
    upward = cut_lineage(upward.select(F.col("user_id").alias("low"), F.col("other_id").alias("high")))
    lists = upward.groupBy("low").agg(F.collect_list("high").alias("above"))
    closed = (
        upward.join(lists, "low")
        .join(lists.select(F.col("low").alias("high"), F.col("above").alias("above_high")), "high")
        .select("low", "high", F.array_intersect("above", "above_high").alias("shared"))
        .filter(F.size("shared") > 0)
    )
    corner = lambda user, n: F.struct(user.alias("user_id"), n.cast("bigint").alias("n"))
    both = F.array(corner(F.col("low"), F.size("shared")), corner(F.col("high"), F.size("shared")))
    corners = closed.select(F.inline(F.concat(both, F.transform("shared", lambda u: corner(u, F.lit(1))))))
    counts = corners.groupBy("user_id").agg(F.sum("n").alias("n_triangles"))
    n, triangles = F.col("n_connections"), F.coalesce("n_triangles", F.lit(0)).cast("bigint")
    return degrees.join(counts, "user_id", "left").select(
        "user_id", n, triangles.alias("n_triangles"), F.when(n > 1, triangles / (n * (n - 1) / 2)).alias("clustering")
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """(user_id, n_connections, core): the largest k for which the user is in a group of users with k connections inside it.

    A user's value starts as the number of connections and becomes the largest h for which h of
    the connected users have a value of h or more, until no value falls any more.  Only the number
    of connected users per value is kept, so a hub costs no more than the values around it.  The
    connections stay in the tasks that they were dealt to, and only values are shuffled.
    """
    spark = edges.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends = connections(edges).repartition(tasks, "other_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _settled_cores(ends)
    finally:
        ends.unpersist()


def _settled_cores(ends: DataFrame) -> DataFrame:
    degrees = cut_lineage(ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_connections")))
    cores = degrees.select("user_id", F.col("n_connections").alias("core"))
    from_the_top = Window.partitionBy("user_id").orderBy(F.desc("level"))
    before, total = None, cores.agg(F.sum("core")).first()[0]
    while total != before:
        levels = ends.join(cores.select(F.col("user_id").alias("other_id"), F.col("core").alias("level")), "other_id")
        counts = levels.groupBy("user_id", "level").agg(F.count(F.lit(1)).alias("n"))
        reached = F.least(F.col("level"), F.sum("n").over(from_the_top)).alias("reached")
        cores = cut_lineage(counts.select("user_id", reached).groupBy("user_id").agg(F.max("reached").alias("core")))
        before, total = total, cores.agg(F.sum("core")).first()[0]
    return degrees.join(cores, "user_id").select("user_id", "n_connections", F.col("core").cast("int").alias("core"))


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(user_id, n_listed_by, influence): being listed by influential users counts for more.

    A user passes ``damping`` of their influence on, in equal shares to the friends they list, or to
    everyone if they list nobody; the rest is spread evenly.  As both of these go to all users alike,
    the values are in proportion to ``1 + damping * (sum of the listers' shares)``.  That is repeated
    until a step changes no value by more than ``tolerance`` of itself, which puts every value within
    ``tolerance / (1 - damping)`` of the exact one.  After every few steps, the mix of them that
    leaves the smallest change is the next start, which saves two thirds of the steps.
    """
    listed = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_friends"))
    links = cut_lineage(edges.join(listed, "user_id").select("user_id", "friend_id", (damping / F.col("n_friends")).alias("share")))
    in_degrees = cut_lineage(edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_listed_by")))
    scores = in_degrees.select("user_id", F.array(F.lit(1 / (1 - damping))).alias("steps"))
    score = F.element_at("steps", -1)
    largest = None if scores.isEmpty() else 1.0
    while largest is not None:
        for _ in range(STEPS_PER_MIX):
            passed = F.coalesce(score, F.lit(1.0)) * F.col("share")  # a user whom nobody lists has a score of 1
            new = links.join(scores, "user_id", "left").groupBy(F.col("friend_id").alias("user_id")).agg((1 + F.sum(passed)).alias("new"))
            scores = cut_lineage(new.join(scores, "user_id").select("user_id", F.concat("steps", F.array("new")).alias("steps")))
        changes = [F.col("steps")[i + 1] - F.col("steps")[i] for i in range(STEPS_PER_MIX)]
        largest, *products = scores.agg(F.max(F.abs(changes[-1]) / score), *[F.sum(a * b) for a in changes for b in changes]).first()
        if largest <= tolerance:
            break
        weights = np.linalg.lstsq(np.reshape(products, (STEPS_PER_MIX, STEPS_PER_MIX)), np.ones(STEPS_PER_MIX), rcond=1e-14)[0]
        mix = sum(F.col("steps")[i + 1] * float(w) for i, w in enumerate(weights / weights.sum()))
        scores = scores.select("user_id", F.array(mix).alias("steps"))
    users = edges.select("user_id").union(edges.select("friend_id")).distinct()
    scored = cut_lineage(users.join(in_degrees, "user_id", "left").join(scores, "user_id", "left").select(
        "user_id", F.coalesce("n_listed_by", F.lit(0)).cast("bigint").alias("n_listed_by"), F.coalesce(score, F.lit(1.0)).alias("score")
    ))
    total = scored.agg(F.sum("score")).first()[0]
    return scored.select("user_id", "n_listed_by", (F.col("score") / F.lit(total)).alias("influence"))
