"""Friend-graph jobs over a folder of tables (``friend_lists``, ``profile_lines``, ``pair_requests``).

Each function takes a session and the folder holding the tables and returns the
job's result as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from amity.operators import backtests, graph, network, paths, profiles as prof
from amity.session import cut_lineage
from amity.sources import tables

AS_OF = dt.date(2016, 3, 1)
RECOMMENDATIONS = 10
TOP_USERS = 20


def _sets(spark: SparkSession, base: str) -> DataFrame:
    return tables.parse_friend_lists(tables.load(spark, base, "friend_lists"))


def _written_sets(spark: SparkSession, base: str) -> DataFrame:
    """Friend sets written once to the checkpoint folder, for jobs that read them in several branches."""
    return cut_lineage(_sets(spark, base))


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return graph.friend_edges(_sets(spark, base))


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return tables.parse_profiles(tables.load(spark, base, "profile_lines"))


def read_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    """Parsed friend sets, one row per user with at least one usable friend."""
    return _sets(spark, base)


def read_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Typed profiles from the well-formed profile lines."""
    return _profiles(spark, base)


def friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """One row per user and listed friend; one-sided listings stay one-sided."""
    return _edges(spark, base)


def friend_recommendations(spark: SparkSession, base: str, k: int = RECOMMENDATIONS) -> DataFrame:
    """Top ``k`` people-you-may-know per user, by number of shared friend lists."""
    return graph.recommend_friends(_written_sets(spark, base), k)


def neighbor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of distinct members of each friend set, with the set's owner."""
    return graph.neighbor_pairs(_sets(spark, base))


def tagged_connections(spark: SparkSession, base: str) -> DataFrame:
    """Direct friendships (hops 1) and friend-of-friend pairs (hops 2) as one bag."""
    return graph.tagged_connections(_written_sets(spark, base))


def mutual_friend_counts(spark: SparkSession, base: str) -> DataFrame:
    """For every ordered pair of users, the number of friend sets holding both."""
    return graph.mutual_friend_counts(_sets(spark, base))


def friends_of_requested_users(spark: SparkSession, base: str) -> DataFrame:
    """Edges of users named in pair requests that point outside that set of users."""
    pairs = tables.load(spark, base, "pair_requests")
    return graph.friends_of(_edges(spark, base), graph.requested_users(pairs))


def mutual_friend_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per requested pair and friend listed by both users."""
    return graph.mutual_friend_rows(_edges(spark, base), tables.load(spark, base, "pair_requests"))


def mutual_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each requested pair with the sorted list of friends both users have."""
    return graph.mutual_friend_lists(_edges(spark, base), tables.load(spark, base, "pair_requests"))


def requested_pair_mutual_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each requested pair with the number of friends both users have."""
    return graph.mutual_friend_totals(_edges(spark, base), tables.load(spark, base, "pair_requests"))


def mutual_friend_details(spark: SparkSession, base: str) -> DataFrame:
    """Each requested pair with 'First Last:zip' of every shared friend that has a profile."""
    labels = prof.contact_labels(_profiles(spark, base))
    return graph.mutual_friend_details(_edges(spark, base), labels, tables.load(spark, base, "pair_requests"))


def duplicate_friend_entries(spark: SparkSession, base: str, min_count: int = 2) -> DataFrame:
    """Friends a user lists at least twice across all of the user's friend lines."""
    entries = tables.friend_entries(tables.load(spark, base, "friend_lists"))
    return graph.repeated_entries(entries, min_count)


def profile_ages(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each valid profile with its age in completed years at ``as_of``."""
    return prof.profile_ages(_profiles(spark, base), as_of)


def contact_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each valid profile with its 'First Last:zip' label and postal address."""
    return prof.contact_labels(_profiles(spark, base)).select("user_id", "name_zip", "address")


def friend_ages(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each friendship edge with the friend's age, once per profile of the friend."""
    return prof.friend_ages(_edges(spark, base), prof.profile_ages(_profiles(spark, base), as_of))


def average_friend_age(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each user's truncated mean friend age over listed friends ('out') and listers ('in')."""
    known = prof.known_ages(prof.profile_ages(_profiles(spark, base), as_of))
    return prof.average_friend_age(_edges(spark, base), known)


def top_users_by_friend_age(
    spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = TOP_USERS
) -> DataFrame:
    """The users whose listed friends are oldest on average, with their addresses."""
    profiles = _profiles(spark, base)
    known = prof.known_ages(prof.profile_ages(profiles, as_of))
    return prof.top_users_by_friend_age(_edges(spark, base), known, prof.contact_labels(profiles), k)


def friend_recommendation_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per user: friends, users sharing a friend list, how many of those are candidates, and the best count."""
    return graph.recommendation_reach(_written_sets(spark, base))


def friend_groups(spark: SparkSession, base: str) -> DataFrame:
    """The groups of users that any chain of friendships connects, with their sizes."""
    return graph.friend_groups(_edges(spark, base))


def requested_pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """How many friendship steps separate the users of each requested pair."""
    return paths.pair_distances(cut_lineage(_edges(spark, base)), tables.load(spark, base, "pair_requests"))


def friend_list_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Friends added and removed between a user's successive deliveries."""
    return graph.friend_changes(tables.load(spark, base, "friend_list_deliveries"))


def friend_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Per user, how many pairs of connected users are connected to each other."""
    return network.triangle_counts(_edges(spark, base))


def friend_core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """How deep each user sits in the densely connected core of the friend graph."""
    return network.core_numbers(_edges(spark, base))


def friend_influence(spark: SparkSession, base: str) -> DataFrame:
    """Each user's share of all influence, which passes from users to the friends they list."""
    return network.influence(cut_lineage(_edges(spark, base)))


def friend_recommendation_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery, how many newly listed friends had been recommended from earlier deliveries."""
    return backtests.friend_recommendation_backtest(tables.load(spark, base, "friend_list_deliveries"), RECOMMENDATIONS)
