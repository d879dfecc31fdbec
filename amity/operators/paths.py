"""Shortest chains of friendships between requested pairs of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.components import connected_components
from amity.session import cut_lineage


HUB = 1000  # connections from which on a user's distances to all others are found beforehand
MOST_HUBS = 8


def _next_ring(both: DataFrame, before: DataFrame | None, last: DataFrame) -> DataFrame:
    """(end, user_id): the users one step further from each end than those of the ``last`` ring."""
    grown = last.join(both, "user_id").select("end", F.col("friend_id").alias("user_id")).distinct()
    for inner in (before, last):
        if inner is not None:
            grown = grown.join(inner, ["end", "user_id"], "left_anti")
    return cut_lineage(grown)


def _through_hubs(both: DataFrame, hubs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``bound``, the length of their shortest chain through one of ``hubs``, null if there is none."""
    wanted = pairs.select("user_a").union(pairs.select("user_b")).distinct().withColumnRenamed("user_a", "user_id")
    before, ring, steps = None, hubs.select(F.col("user_id").alias("end"), "user_id"), 0
    reached = []
    while not ring.isEmpty():
        reached.append(ring.join(wanted, "user_id", "left_semi").withColumn("steps", F.lit(steps)))
        before, ring, steps = ring, _next_ring(both, before, ring), steps + 1
    if not reached:
        return pairs.withColumn("bound", F.lit(None).cast("int"))
    far = cut_lineage(reduce(DataFrame.union, reached))
    a, b = (far.select("end", F.col("user_id").alias(side), F.col("steps").alias(f"steps_{side}")) for side in ("user_a", "user_b"))
    bounds = pairs.join(a, "user_a").join(b, ["end", "user_b"]).groupBy("user_a", "user_b").agg(F.min(F.col("steps_user_a") + F.col("steps_user_b")).alias("bound"))
    return pairs.join(bounds, ["user_a", "user_b"], "left")


def pair_distances(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, user_a, user_b, steps): the fewest edges between the two users of each request.

    ``edges`` has user_id and friend_id and counts in both directions.  The same user twice gives
    0; a null user, a user without an edge or an unconnected pair gives null.

    Users grow rings from both ends, one ring at a time in turn, until the rings of a pair meet, so
    a chain of n steps only needs rings of n / 2.  A ring holds each user once per end, and only
    ends of pairs that are still apart grow.  Pairs that no chain connects are known beforehand
    from the graph's components.

    A ring through a hub would hold a large part of all users for each of very many ends.  So the
    distances of all users from the few largest hubs are found first, once per hub.  They give each
    pair's shortest chain through a hub, and the rings only look for shorter ones without hubs.
    """
    both = edges.select("user_id", "friend_id").union(edges.select("friend_id", "user_id")).distinct()
    both = cut_lineage(both)
    groups = connected_components(edges, "user_id", "friend_id")
    group_of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    pairs = requests.select("user_a", "user_b").filter("user_a != user_b").distinct()
    apart = pairs.join(group_of("user_a"), "user_a").join(group_of("user_b"), "user_b")
    apart = cut_lineage(apart.filter("user_a_group = user_b_group").select("user_a", "user_b"))
    connected = both.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= HUB)
    hubs = cut_lineage(connected.orderBy(F.desc("n"), "user_id").limit(MOST_HUBS).select("user_id"))
    apart = bounded = cut_lineage(_through_hubs(both, hubs, apart))
    for side in ("user_id", "friend_id"):
        both = both.join(F.broadcast(hubs.withColumnRenamed("user_id", side)), side, "left_anti")

    ends = lambda pairs, side: pairs.select(F.col(side).alias("end"), F.col(side).alias("user_id")).distinct()
    rings = {side: (None, ends(apart, side)) for side in ("user_a", "user_b")}  # the last two of each side
    found, steps = [], 0
    while not (apart := apart.filter(F.col("bound").isNull() | (F.col("bound") > steps + 1))).isEmpty():
        steps += 1
        side, other = ("user_a", "user_b") if steps % 2 else ("user_b", "user_a")
        before, last = rings[side]
        last = last.join(apart.select(F.col(side).alias("end")).distinct(), "end", "left_semi")
        grown = _next_ring(both, before, last)
        rings[side] = (last, grown)
        near = apart.join(grown.withColumnRenamed("end", side), side)
        met = cut_lineage(near.join(rings[other][1].withColumnRenamed("end", other), [other, "user_id"], "left_semi").select("user_a", "user_b").distinct())
        found.append(met.withColumn("steps", F.lit(steps)))
        apart = cut_lineage(apart.join(met, ["user_a", "user_b"], "left_anti"))
    known = requests.sparkSession.createDataFrame([], "user_a bigint, user_b bigint, steps int")
    for met in found:
        known = known.union(met)
    same = F.when(F.col("user_a") == F.col("user_b"), 0)
    answered = requests.join(known, ["user_a", "user_b"], "left").join(bounded, ["user_a", "user_b"], "left")
    return answered.select("request_id", "user_a", "user_b", F.coalesce(same, F.least("steps", "bound")).alias("steps"))
