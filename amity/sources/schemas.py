"""Declared schemas of the input tables.  Readers always pass these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.StringType()),
])

FRIEND_LIST_DELIVERIES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("delivery", T.LongType()),
    T.StructField("friends", T.StringType()),
])

PROFILE_LINES = T.StructType([T.StructField("line", T.StringType())])

MOVIES = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

USERS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("time", T.LongType()),
])

ITEM_VECTORS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

START_CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

LABELED_POINTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
])

LABELED_TEXTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.DoubleType()),
])

PAIR_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_a", T.LongType()),
    T.StructField("user_b", T.LongType()),
])

RATING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
])

TABLES = {
    "friend_lists": FRIEND_LISTS,
    "friend_list_deliveries": FRIEND_LIST_DELIVERIES,
    "profile_lines": PROFILE_LINES,
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "item_vectors": ITEM_VECTORS,
    "start_centroids": START_CENTROIDS,
    "labeled_points": LABELED_POINTS,
    "labeled_texts": LABELED_TEXTS,
    "pair_requests": PAIR_REQUESTS,
    "rating_requests": RATING_REQUESTS,
}
