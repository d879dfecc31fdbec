"""Friend-graph operators over friend sets ``(user_id, friends array<bigint>)``.

The friend set of a user is the canonical graph: edges, neighbor pairs, mutual-friend
counts and recommendations are all derived from it without making it symmetric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.parsing import integer_tokens
from amity.operators.components import connected_components
from amity.operators.relational import ordered_collect, repeated_keys, top_k_per_group

# Friend sets longer than this are cut into blocks of this many ids before their
# pairs are generated, so that one long list is spread over many tasks.
PAIR_BLOCK = 2048

TASK_PAIRS = 1_000_000  # pairs of listed users that a task counts, about


def friend_edges(sets: DataFrame) -> DataFrame:
    """One row per user and listed friend: (user_id, friend_id)."""
    return sets.select("user_id", F.explode("friends").alias("friend_id"))


def _listed_together(sets: DataFrame, block: int) -> DataFrame:
    """(via_id, user_id, listed): each member of a friend set with the set, or with each block of a long one.

    Sets up to ``block`` ids expand in place with no shuffle.  A longer set is cut
    into blocks; each block is sent to the cells (i, j) of the block grid where it is
    the row or the column block, and each cell expands its own members, so the d^2 work
    of one long set is spread over (d / block)^2 tasks instead of one.
    """
    d = F.size("friends")
    owners = sets.filter(d >= 2).select(F.col("user_id").alias("via_id"), "friends")

    small = owners.filter(F.size("friends") <= block).select(
        "via_id", F.col("friends").alias("left"), F.col("friends").alias("right")
    )

    nb = F.ceil(F.size("friends") / F.lit(block)).cast("int")
    big = owners.filter(F.size("friends") > block).select(
        "via_id",
        nb.alias("nb"),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), nb - 1), lambda i: F.slice("friends", i * block + 1, block))
        ).alias("bi", "ids"),
    ).repartition("via_id", "bi")
    # Each block goes to row bi of the grid (as the left block) and to column bi (as the right one).
    as_left = big.select("via_id", "bi", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bj"),
                         F.col("ids").alias("left"))
    as_right = big.select("via_id", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bi"),
                          F.col("bi").alias("bj"), F.col("ids").alias("right"))
    cells = as_left.join(as_right, ["via_id", "bi", "bj"]).select("via_id", "left", "right")

    members = lambda rows: rows.select("via_id", F.explode("left").alias("user_id"), F.col("right").alias("listed"))
    return members(small).unionByName(members(cells))


def neighbor_pairs(sets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Every ordered pair of distinct members of one friend set, with the set's owner.

    Output (via_id, user_id, candidate_id); a set of d friends gives d(d-1) rows.  Sets longer than
    ``block`` ids are expanded by several tasks.
    """
    pairs = _listed_together(sets, block).select("via_id", "user_id", F.explode("listed").alias("candidate_id"))
    return pairs.filter(F.col("user_id") != F.col("candidate_id"))


def tagged_connections(sets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Bag union of direct friendships (hops 1) and friend-of-friend pairs (hops 2)."""
    direct = friend_edges(sets).select(
        "user_id", F.col("friend_id").alias("other_id"), F.lit(1).alias("hops")
    )
    two_hop = neighbor_pairs(sets, block).select(
        "user_id", F.col("candidate_id").alias("other_id"), F.lit(2).alias("hops")
    )
    return direct.unionByName(two_hop)


def mutual_friend_counts(sets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(user_id, candidate_id, n_mutual): the number of friend sets holding both users.

    Counted with map-side partial aggregation, so a pair that shares many lists
    costs one row per map task, not one per list.
    """
    return neighbor_pairs(sets, block).groupBy("user_id", "candidate_id").agg(
        F.count(F.lit(1)).alias("n_mutual")
    )


def _co_listed(sets: DataFrame, block: int) -> DataFrame:
    """(user_id, candidate_id, n_mutual, is_friend): as ``mutual_friend_counts``, and whether the user lists the candidate.

    Whole lists are sent to the tasks of their members and expanded there, which moves a fraction of
    what pairs would take.  All rows of a user are then in one task, so that ranking or counting
    them needs no further shuffle.  More pairs make more tasks.
    """
    pairs = sets.agg(F.sum(F.size("friends").cast("double") ** 2)).first()[0] or 0
    tasks = max(sets.sparkSession.sparkContext.defaultParallelism, int(pairs // TASK_PAIRS))
    lists = _listed_together(sets, block).select("user_id", "listed", F.lit(False).alias("own"))
    own = sets.select("user_id", F.col("friends").alias("listed"), F.lit(True).alias("own"))
    pairs = lists.union(own).repartition(tasks, "user_id").select("user_id", "own", F.explode("listed").alias("candidate_id"))
    counts = pairs.filter("user_id != candidate_id").groupBy("user_id", "candidate_id").agg(
        F.count_if(~F.col("own")).alias("n_mutual"), F.max("own").alias("is_friend")
    )
    return counts.filter("n_mutual > 0")


def exclude_existing_friends(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop (user_id, candidate_id) rows where the user already lists the candidate (anti-join)."""
    own = edges.select("user_id", F.col("friend_id").alias("candidate_id"))
    return candidates.join(own, ["user_id", "candidate_id"], "left_anti")


def recommend_friends(sets: DataFrame, k: int = 10, block: int = PAIR_BLOCK) -> DataFrame:
    """Top ``k`` non-friends per user by mutual friend count: (user_id, recommendations).

    Candidates are users sharing at least one friend set with the user, other than
    the user and the user's own friends.  Ties go to the id that sorts first as a
    decimal string (10 before 9).  Users with a friend set but no candidate get an
    empty array; users with candidates but no set of their own still get a row.
    """
    # Grouped by a struct, the best k of each user are shuffled once more.  So the result does not
    # have as many partitions as counting the pairs takes.
    candidates = _co_listed(sets, block).filter("NOT is_friend").select(F.struct("user_id").alias("user"), "candidate_id", "n_mutual")
    best = top_k_per_group(
        candidates,
        ["user"],
        [F.col("n_mutual").desc(), F.col("candidate_id").cast("string").asc()],
        k,
    )
    recs = ordered_collect(best, ["user"], ["rank"], "candidate_id", "recommendations").select("user.user_id", "recommendations")
    owners = sets.select("user_id")
    empty = F.array().cast(sets.schema["friends"].dataType)
    return owners.join(recs, "user_id", "full_outer").select(
        "user_id", F.coalesce("recommendations", empty).alias("recommendations")
    )


def recommendation_reach(sets: DataFrame) -> DataFrame:
    """(user_id, n_friends, n_co_listed, n_candidates, max_mutual) per user with friends or co-listed users.

    n_co_listed counts the users sharing at least one friend set with the user,
    n_candidates those of them that the user does not already list, and max_mutual
    the largest shared-list count among the candidates (null without candidates).
    It sizes the recommendation problem of each user and shows where hubs sit.
    """
    per_user = _co_listed(sets, PAIR_BLOCK).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_co_listed"),
        F.count_if(~F.col("is_friend")).alias("n_candidates"),
        F.max(F.when(~F.col("is_friend"), F.col("n_mutual"))).alias("max_mutual"),
    )
    degrees = sets.select("user_id", F.size("friends").cast("bigint").alias("n_friends"))
    return degrees.join(per_user, "user_id", "full_outer").select(
        "user_id",
        F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends"),
        F.coalesce("n_co_listed", F.lit(0)).cast("bigint").alias("n_co_listed"),
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        "max_mutual",
    )


def recommend_friends_for(sets: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """``recommend_friends`` restricted to the users in ``users`` (column user_id).

    Only the friend lists that hold one of these users are expanded: the pairs are
    (u, c) for every list v holding u, and c another member of v's list.
    """
    chosen = users.select("user_id").distinct()
    edges = friend_edges(sets)
    holders = edges.join(chosen.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    pairs = holders.select(F.col("user_id").alias("via_id"), F.col("friend_id").alias("user_id")).join(
        edges.select(F.col("user_id").alias("via_id"), F.col("friend_id").alias("candidate_id")), "via_id"
    ).filter(F.col("user_id") != F.col("candidate_id"))
    counts = pairs.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("n_mutual"))
    candidates = exclude_existing_friends(counts, edges)
    best = top_k_per_group(
        candidates, ["user_id"], [F.col("n_mutual").desc(), F.col("candidate_id").cast("string").asc()], k
    )
    recs = ordered_collect(best, ["user_id"], ["rank"], "candidate_id", "recommendations")
    owners = sets.join(chosen, "user_id", "left_semi").select("user_id")
    empty = F.array().cast(sets.schema["friends"].dataType)
    return owners.join(recs, "user_id", "full_outer").select(
        "user_id", F.coalesce("recommendations", empty).alias("recommendations")
    )


def friends_of(edges: DataFrame, users: DataFrame, exclude_selected: bool = True) -> DataFrame:
    """Edges of the users in ``users`` (column user_id); optionally drop edges into that set."""
    chosen = users.select("user_id").distinct()
    out = edges.join(chosen, "user_id", "left_semi")
    if exclude_selected:
        out = out.join(chosen.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_anti")
    return out.select("user_id", "friend_id")


def requested_users(pairs: DataFrame) -> DataFrame:
    """All non-null user ids named in a pair table (user_a, user_b), once each."""
    a = pairs.select(F.col("user_a").alias("user_id"))
    b = pairs.select(F.col("user_b").alias("user_id"))
    return a.unionByName(b).filter(F.col("user_id").isNotNull()).distinct()


def mutual_friend_rows(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per requested pair and friend in both friend sets, the two users excluded.

    ``pairs`` has (request_id, user_a, user_b).  The first user's edges are joined in,
    then kept where the second user lists the same friend; both joins are keyed on
    user ids, so no pair ever materializes a whole friend list.
    """
    req = pairs.filter(
        F.col("user_a").isNotNull() & F.col("user_b").isNotNull() & (F.col("user_a") != F.col("user_b"))
    )
    ea = edges.select(F.col("user_id").alias("user_a"), "friend_id")
    eb = edges.select(F.col("user_id").alias("user_b"), "friend_id")
    rows = req.join(ea, "user_a").join(eb, ["user_b", "friend_id"])
    rows = rows.filter((F.col("friend_id") != F.col("user_a")) & (F.col("friend_id") != F.col("user_b")))
    return rows.select("request_id", "user_a", "user_b", "friend_id")


def mutual_friend_lists(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every request with ``mutual``: the shared friends sorted ascending, empty when none."""
    rows = mutual_friend_rows(edges, pairs)
    lists = rows.groupBy("request_id").agg(F.array_sort(F.collect_list("friend_id")).alias("mutual"))
    return pairs.join(lists, "request_id", "left").select(
        "request_id", "user_a", "user_b",
        F.coalesce("mutual", F.array().cast("array<bigint>")).alias("mutual"),
    )


def mutual_friend_totals(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every request with ``n_mutual``, the number of shared friends (0 when none)."""
    rows = mutual_friend_rows(edges, pairs)
    counts = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_mutual"))
    return pairs.join(counts, "request_id", "left").select(
        "request_id", "user_a", "user_b", F.coalesce("n_mutual", F.lit(0)).cast("bigint").alias("n_mutual")
    )


def mutual_friend_details(edges: DataFrame, labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every request with ``details``: ``First Last:zip`` of each shared friend with a profile.

    ``labels`` has (user_id, name_zip).  Sorted by friend id, then by the label.
    """
    rows = mutual_friend_rows(edges, pairs)
    named = rows.join(labels.withColumnRenamed("user_id", "friend_id"), "friend_id")
    details = ordered_collect(named, ["request_id"], ["friend_id", "name_zip"], "name_zip", "details")
    return pairs.join(details, "request_id", "left").select(
        "request_id", "user_a", "user_b",
        F.coalesce("details", F.array().cast("array<string>")).alias("details"),
    )


def repeated_entries(entries: DataFrame, min_count: int = 2) -> DataFrame:
    """(user_id, friend_id, n) for friends a user lists at least ``min_count`` times."""
    return repeated_keys(entries, ["user_id", "friend_id"], min_count)


def friend_groups(edges: DataFrame) -> DataFrame:
    """(user_id, group_id, n_users): users connected by any chain of edges, named by the smallest id."""
    groups = connected_components(edges, "user_id", "friend_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_users"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "n_users")


def delivered_friend_sets(deliveries: DataFrame) -> DataFrame:
    """(user_id, delivery, now): each user's friends in each delivery, the union of their lines in it."""
    entries = F.coalesce(integer_tokens("friends"), F.array().cast("array<bigint>"))
    listed = F.array_distinct(F.flatten(F.collect_list(entries)))
    return deliveries.groupBy("user_id", "delivery").agg(listed.alias("now")).withColumn("now", F.array_remove("now", F.col("user_id")))


def friend_changes(deliveries: DataFrame) -> DataFrame:
    """(user_id, delivery, previous_delivery, friend_id, change): friends added and removed over time.

    A user's set in a delivery is compared with that of the last delivery before it that has a line
    of the user.
    """
    in_order = Window.partitionBy("user_id").orderBy("delivery")
    compared = delivered_friend_sets(deliveries).select(
        "user_id", "delivery", "now", F.lag("delivery").over(in_order).alias("previous_delivery"), F.lag("now").over(in_order).alias("before")
    ).filter("previous_delivery IS NOT NULL")
    change = lambda ids, name: F.transform(ids, lambda i: F.struct(i.alias("friend_id"), F.lit(name).alias("change")))
    changes = F.concat(change(F.array_except("now", "before"), "added"), change(F.array_except("before", "now"), "removed"))
    return compared.select("user_id", "delivery", "previous_delivery", F.inline(changes))
