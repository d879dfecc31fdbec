"""Batch entry points that read table locations and write their results.

Each job takes its input tables, as Parquet locations or DataFrames, and the locations of its outputs,
refuses to replace an existing output unless ``overwrite`` is set, and returns a
small dict of counts for logging.  The results are deterministic, so a rerun after
a failure writes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from amity.operators import clustering as km
from amity.operators import factorize as als
from amity.operators import graph, learning as ml, profiles as prof, ratings as rt
from amity.plans import models
from amity.plans import points as point_plans
from amity.plans import texts as text_plans
from amity.session import cut_lineage
from amity.sources import tables, text
from amity.sources.schemas import TABLES
from amity.streaming.keyed_table import next_batch, read_keyed_table, upsert_by_key

Table = str | DataFrame


def _table(spark: SparkSession, source: Table, name: str) -> DataFrame:
    """An input table: a Parquet location, or rows that were read in another way, such as from text."""
    return source if isinstance(source, DataFrame) else spark.read.schema(TABLES[name]).parquet(source)


def _first_row(df: DataFrame) -> dict:
    return df.first().asDict()


# ---------------------------------------------------------------- loading and quarantine

def load_friend_lists(spark: SparkSession, friend_lists: Table, output: str, overwrite: bool = False) -> dict:
    """Parse friend lines into friend sets, write them as a table, and count the dropped lines."""
    raw = _table(spark, friend_lists, "friend_lists")
    text.write_table(tables.parse_friend_lists(raw), output, overwrite)
    return _first_row(tables.friend_list_report(raw))


def load_profiles(spark: SparkSession, profile_lines: Table, output: str, quarantine: str,
                  overwrite: bool = False) -> dict:
    """Write typed profiles as a table and the malformed lines verbatim as text."""
    lines = _table(spark, profile_lines, "profile_lines")
    good, bad = tables.parse_profiles_with_quarantine(lines)
    text.write_table(good, output, overwrite)
    text.write_lines(bad, quarantine, overwrite)
    return _first_row(tables.profile_line_report(lines))


def load_ratings(spark: SparkSession, ratings: Table, output: str, quarantine: str, overwrite: bool = False) -> dict:
    raw = _table(spark, ratings, "ratings")
    good, bad = tables.split_ratings(raw)
    text.write_table(good, output, overwrite)
    text.write_table(bad, quarantine, overwrite)
    return _first_row(tables.rating_report(raw))


def load_item_vectors(spark: SparkSession, item_vectors: Table, output: str, quarantine: str,
                      width: int = 100, overwrite: bool = False) -> dict:
    """Write the valid vectors as ``[1.0,0.0,...]`` lines; quarantine the others."""
    good, bad = tables.parse_item_vectors_with_quarantine(_table(spark, item_vectors, "item_vectors"), width)
    text.write_vectors(good, output, overwrite=overwrite)
    text.write_table(bad, quarantine, overwrite)
    return {"n_quarantined": bad.count()}


def load_labeled_points(spark: SparkSession, labeled_points: Table, output: str, quarantine: str,
                        overwrite: bool = False) -> dict:
    good, bad = tables.parse_labeled_points_with_quarantine(_table(spark, labeled_points, "labeled_points"))
    text.write_table(good, output, overwrite)
    text.write_table(bad, quarantine, overwrite)
    return {"n_quarantined": bad.count()}


def load_labeled_texts(spark: SparkSession, labeled_texts: Table, output: str, quarantine: str,
                       overwrite: bool = False) -> dict:
    good, bad = tables.parse_labeled_texts_with_quarantine(_table(spark, labeled_texts, "labeled_texts"))
    text.write_table(good, output, overwrite)
    text.write_table(bad, quarantine, overwrite)
    return {"n_quarantined": bad.count()}


def import_rating_files(spark: SparkSession, movies_text: str, users_text: str, ratings_text: str, output: str,
                        overwrite: bool = False) -> list[dict]:
    """Import ``::``-separated text files as typed tables below ``output``.

    Writes ``<output>/<table>.parquet``, and the bad lines verbatim to ``<output>/<table>.rejected``.
    Returns ``file_set``, ``n_lines``, ``n_loaded`` and ``n_quarantined`` of each table, counted while
    the lines are written.
    """
    counts = []
    for name, path in zip(text.RATING_FILES, (movies_text, users_text, ratings_text)):
        parsed = text.parse_delimited(spark.read.text(path), name, text.RATING_FILES[name])
        loaded, rejected = Observation(), Observation()
        good = parsed.observe(loaded, F.count(F.lit(1)).alias("n_lines"), F.count("row").alias("n_loaded"))
        text.write_table(good.filter("row IS NOT NULL").select("row.*"), f"{output}/{name}.parquet", overwrite)
        bad = parsed.observe(rejected, F.count_if(F.col("row").isNull()).alias("n_quarantined"))
        text.write_lines(bad.filter("row IS NULL").select("value"), f"{output}/{name}.rejected", overwrite)
        counts.append({"file_set": name} | loaded.get | rejected.get)
    return counts


# ---------------------------------------------------------------- friend graph

def write_named_friend_recommendations(spark: SparkSession, friends_text: str, output: str, k: int = 10,
                                       overwrite: bool = False) -> None:
    """From ``user<TAB>friend,...`` text files with any text as ids to ``user<TAB>id,id,...`` lines."""
    recs = graph.recommend_friends(cut_lineage(text.read_named_adjacency_text(spark, friends_text)), k)
    text.write_lines(recs.select(text.key_value_line(["user_id"], F.array_join("recommendations", ","))), output, overwrite)


def write_friend_recommendations(spark: SparkSession, friend_lists: Table, output: str, k: int = 10,
                                 overwrite: bool = False) -> None:
    """``user<TAB>id,id,...`` lines, one per user."""
    recs = graph.recommend_friends(tables.parse_friend_lists(_table(spark, friend_lists, "friend_lists")), k)
    text.write_lines(recs.select(text.key_value_line(["user_id"], F.array_join("recommendations", ","))),
                     output, overwrite)


def write_mutual_friend_lists(spark: SparkSession, friend_lists: Table, pair_requests: Table, output: str,
                              overwrite: bool = False) -> None:
    """``user_a, user_b<TAB>id, id, ...`` lines, one per request."""
    edges = graph.friend_edges(tables.parse_friend_lists(_table(spark, friend_lists, "friend_lists")))
    lists = graph.mutual_friend_lists(edges, _table(spark, pair_requests, "pair_requests"))
    text.write_lines(lists.select(text.key_value_line(["user_a", "user_b"], F.array_join("mutual", ", "))),
                     output, overwrite)


def write_mutual_friend_details(spark: SparkSession, friend_lists: Table, profile_lines: Table, pair_requests: Table,
                                output: str, overwrite: bool = False) -> None:
    """``user_a, user_b, [First Last:zip, ...]`` lines, one per request."""
    edges = graph.friend_edges(tables.parse_friend_lists(_table(spark, friend_lists, "friend_lists")))
    labels = prof.contact_labels(tables.parse_profiles(_table(spark, profile_lines, "profile_lines")))
    details = graph.mutual_friend_details(edges, labels, _table(spark, pair_requests, "pair_requests"))
    line = text.key_value_line(["user_a", "user_b", F.concat(F.lit("["), F.array_join("details", ", "), F.lit("]"))], None)
    text.write_lines(details.select(line), output, overwrite)


def write_top_users_by_friend_age(spark: SparkSession, friend_lists: Table, profile_lines: Table, output: str,
                                  as_of: dt.date = dt.date(2016, 3, 1), k: int = 20,
                                  overwrite: bool = False) -> None:
    """``user_id, street, city, state, average`` lines, highest average first.

    The result has at most ``k`` rows, so it is written as one ordered file.
    """
    profiles = tables.parse_profiles(_table(spark, profile_lines, "profile_lines"))
    edges = graph.friend_edges(tables.parse_friend_lists(_table(spark, friend_lists, "friend_lists")))
    known = prof.known_ages(prof.profile_ages(profiles, as_of))
    top = prof.top_users_by_friend_age(edges, known, prof.contact_labels(profiles), k)
    line = F.concat_ws(", ", F.col("user_id").cast("string"), "address", F.col("avg_friend_age").cast("string"))
    text.write_lines(top.coalesce(1).select(line), output, overwrite)


# ---------------------------------------------------------------- ratings

def write_worst_genre_raters(spark: SparkSession, movies: Table, ratings: Table, users: Table, output: str,
                             overwrite: bool = False) -> None:
    """``(uid)`` lines, one per rating of a worst movie by a matching user."""
    rows = rt.worst_genre_raters(_table(spark, movies, "movies"), _table(spark, ratings, "ratings"),
                                 _table(spark, users, "users"))
    text.write_lines(rows.select(text.tuple_line(["uid"])), output, overwrite)


def write_cogroup_preview(spark: SparkSession, movies: Table, ratings: Table, output: str, n: int = 5,
                          overwrite: bool = False) -> None:
    """``(mid,{(mid,title,genres)},{(uid,mid,rating,time),...})`` lines for the first ``n`` groups."""
    groups = rt.cogroup_preview(_table(spark, movies, "movies"), _table(spark, ratings, "ratings"), n)
    line = F.concat(
        F.lit("("), F.col("mid").cast("string"), F.lit(","),
        text.bag_text_fields("movies", ["mid", "title", "genres"]), F.lit(","),
        text.bag_text_fields("ratings", ["uid", "mid", "rating", "time"]), F.lit(")"),
    )
    text.write_lines(groups.coalesce(1).select(line), output, overwrite)


def write_formatted_genres(spark: SparkSession, movies: Table, output: str, suffix: str = "",
                           overwrite: bool = False) -> None:
    """``(title,formatted)`` lines, one per movie."""
    rows = rt.formatted_genres(_table(spark, movies, "movies"), suffix)
    text.write_lines(rows.select(text.tuple_line(["title", "formatted"])), output, overwrite)


def upsert_current_ratings(spark: SparkSession, ratings: Table, table: str) -> None:
    """Merge a rating log into the current-ratings table at ``table``, keyed by (uid, mid).

    The log is first reduced to one row per key, then each key keeps the later of its
    stored and new rows (greatest time, then highest rating).  Merging the same log
    again, or in several pieces in any order, gives the same table.
    """
    updates = rt.current_ratings(_table(spark, ratings, "ratings"))
    stored = read_keyed_table(spark, table, ["uid", "mid"], "uid bigint, mid bigint, rating int, time bigint")
    touched = stored.join(updates.select("uid", "mid"), ["uid", "mid"], "left_semi")
    upsert_by_key(rt.merge_current_ratings(touched, updates), table, next_batch(spark, table))


# ---------------------------------------------------------------- models

def write_movie_cluster_report(spark: SparkSession, item_vectors: Table, movies: Table, vectors_output: str,
                               report_output: str, k: int = 10, n: int = 5, width: int = 100, overwrite: bool = False) -> None:
    """Write the parsed vectors as text, then ``cluster c:`` and ``mid, title, genres`` lines per cluster."""
    points = tables.parse_item_vectors(_table(spark, item_vectors, "item_vectors"), width)
    text.write_lines(points.select(text.vector_line("features")), vectors_output, overwrite)
    report = km.cluster_report(km.kmeans_cluster(points, k), _table(spark, movies, "movies"), n)
    heads = report.select("cluster").distinct().select(
        "cluster", F.lit(-1).cast("bigint").alias("mid"), F.concat(F.lit("cluster "), F.col("cluster").cast("string"), F.lit(":")).alias("line"))
    body = report.select("cluster", "mid", text.key_value_line(["mid", "title", "genres"], None).alias("line"))
    lines = heads.unionByName(body).coalesce(1).orderBy("cluster", "mid").select("line")
    text.write_lines(lines, report_output, overwrite)


def write_factors(spark: SparkSession, ratings: Table, user_output: str, item_output: str,
                  rank: int = 5, reg: float = 1.0, iterations: int = 10, init="0.5",
                  overwrite: bool = False) -> None:
    users, items = als.als_factorize(_table(spark, ratings, "ratings"), rank, reg, iterations,
                                     init if init == "hash" else float(init))
    text.write_table(users, user_output, overwrite)
    text.write_table(items, item_output, overwrite)


def print_rating_predictions(spark: SparkSession, ratings: Table, requests: DataFrame) -> None:
    """Print each requested pair's factors and predicted rating."""
    users, items = als.als_factorize(_table(spark, ratings, "ratings"))
    for r in als.predict_ratings(users, items, requests).orderBy("request_id").toLocalIterator():
        print(f"{r['uid']}, {r['mid']}: user {r['user_factors']}, item {r['item_factors']}, "
              f"prediction {r['prediction']}")


def write_point_classifier_comparison(spark: SparkSession, labeled_points: Table, output: str,
                                      overwrite: bool = False) -> None:
    """Two lines, ``model, n_test, n_correct, accuracy``, for the tree and naive Bayes."""
    points = ml.hash_split(tables.parse_labeled_points(_table(spark, labeled_points, "labeled_points")),
                           "id", point_plans.TRAIN_FRACTION, point_plans.SEED)
    scores = ml.accuracy(models.point_tree_predictions(points), "decision_tree").unionByName(
        ml.accuracy(models.point_bayes_predictions(points), "naive_bayes"))
    line = F.concat_ws(", ", "model", F.col("n_test").cast("string"), F.col("n_correct").cast("string"),
                       F.col("accuracy").cast("string"))
    text.write_lines(scores.coalesce(1).select(line), output, overwrite)


def print_text_tree_accuracy(spark: SparkSession, labeled_texts: Table) -> float | None:
    """Print and return the test accuracy of the bag-of-words tree on the corpus at ``labeled_texts``."""
    docs = tables.parse_labeled_texts(_table(spark, labeled_texts, "labeled_texts"))
    split = ml.hash_split(docs, "doc_id", text_plans.TRAIN_FRACTION, text_plans.SEED)
    acc = ml.accuracy(models.text_tree_predictions(models.TextFeatures(split))).first()["accuracy"]
    print(f"accuracy {acc}")
    return acc
