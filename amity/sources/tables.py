"""Readers for the Parquet tables and the parsers that validate their raw rows.

Each parser returns the usable rows; the ``*_with_quarantine`` variants also return
the rejected rows so that a job can write them aside and report their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.formatting import split_genres
from amity.functions.parsing import DIGITS, integer_tokens
from amity.sources.schemas import TABLES


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- friend lists

def friend_entries(raw: DataFrame) -> DataFrame:
    """One row per usable entry of every friend line: (user_id, friend_id), repeats kept."""
    return raw.select("user_id", F.explode(integer_tokens("friends")).alias("friend_id"))


def parse_friend_lists(raw: DataFrame) -> DataFrame:
    """Friend set per user: (user_id, friends array<bigint> sorted ascending).

    The set is the union of the usable entries of all of a user's lines, without
    repeats and without the user's own id.  Users with no usable entry get no row.
    The graph is taken as listed; one-sided friendships stay one-sided.
    """
    entries = friend_entries(raw).filter(F.col("friend_id") != F.col("user_id"))
    return entries.groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))


def friend_list_report(raw: DataFrame) -> DataFrame:
    """Line counts of a friend-list table: all lines, null fields, lines with no usable entry."""
    n_ids = F.size(F.filter(integer_tokens("friends"), lambda x: x != F.col("user_id")))
    return raw.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("friends").isNull()).alias("n_null"),
        F.count_if(F.col("friends").isNotNull() & (n_ids == 0)).alias("n_empty_or_junk"),
    )


# ---------------------------------------------------------------- profiles

PROFILE_FIELDS = ["first_name", "last_name", "street", "city", "state", "zip"]


def _profile_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.regexp_replace("line", ",+$", ""), ",", -1)
    return lines.select("line", fields.alias("_f"))


def parse_profiles_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split profile lines into typed profiles and the verbatim lines that are not well formed.

    Trailing commas are removed, then the line is split on every comma (no quoting).
    A line is valid with exactly 10 fields and a digits-only id in field 0.  Identical
    lines give one profile; different lines with the same id are all kept.
    """
    f = _profile_fields(lines)
    user_id = F.col("_f")[0].try_cast("bigint")
    valid = (F.size("_f") == 10) & F.col("_f")[0].rlike(DIGITS) & user_id.isNotNull()
    tagged = f.withColumn("_ok", F.coalesce(valid, F.lit(False)))
    good = tagged.filter("_ok").dropDuplicates(["line"]).select(
        user_id.alias("user_id"),
        *[F.col("_f")[i + 1].alias(name) for i, name in enumerate(PROFILE_FIELDS)],
        F.col("_f")[9].alias("dob"),
    )
    bad = tagged.filter(~F.col("_ok")).select("line")
    return good, bad


def parse_profiles(lines: DataFrame) -> DataFrame:
    return parse_profiles_with_quarantine(lines)[0]


def profile_line_report(lines: DataFrame) -> DataFrame:
    """Counts of valid and invalid profile lines (before removing identical lines)."""
    f = _profile_fields(lines)
    valid = (F.size("_f") == 10) & F.col("_f")[0].rlike(DIGITS) & F.col("_f")[0].try_cast("bigint").isNotNull()
    return f.agg(
        F.count_if(F.coalesce(valid, F.lit(False))).alias("n_valid"),
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("n_invalid"),
    )


# ---------------------------------------------------------------- movies, ratings, users

def movies_with_genre_list(movies: DataFrame) -> DataFrame:
    """Movies with ``genre_list``: the genre field split on ``|``, pieces kept as written."""
    return movies.select("mid", "title", "genres", split_genres("genres").alias("genre_list"))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined): usable rows have uid, mid and rating; all other rows are quarantined."""
    usable = F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("rating").isNotNull()
    return ratings.filter(usable), ratings.filter(~usable)


def rating_report(ratings: DataFrame) -> DataFrame:
    usable = F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("rating").isNotNull()
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(usable).alias("n_usable"),
        F.count_if(~usable).alias("n_quarantined"),
    )


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per distinct users row; values are not cleaned."""
    return users.distinct()


# ---------------------------------------------------------------- vectors and points

def parse_item_vectors_with_quarantine(vectors: DataFrame, width: int = 100) -> tuple[DataFrame, DataFrame]:
    """Cut vectors to ``width`` values; quarantine null, short or null-holding ones."""
    head = F.slice("features", 1, width)
    ok = (
        F.col("features").isNotNull()
        & (F.size("features") >= width)
        & ~F.exists(head, lambda x: x.isNull())
    )
    tagged = vectors.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = tagged.filter("_ok").select("mid", head.alias("features")).distinct()
    bad = tagged.filter(~F.col("_ok")).select("mid", "features")
    return good, bad


def parse_item_vectors(vectors: DataFrame, width: int = 100) -> DataFrame:
    return parse_item_vectors_with_quarantine(vectors, width)[0]


def parse_labeled_points_with_quarantine(
    points: DataFrame, n_features: int = 9, label_base: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Shift classes to 0-based double labels; quarantine rows of the wrong width or with nulls."""
    ok = (
        F.col("label").isNotNull()
        & F.col("features").isNotNull()
        & (F.size("features") == n_features)
        & ~F.exists("features", lambda x: x.isNull())
    )
    tagged = points.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = tagged.filter("_ok").select(
        "id", (F.col("label") - label_base).cast("double").alias("label"), "features"
    ).distinct()
    bad = tagged.filter(~F.col("_ok")).select("id", "features", "label")
    return good, bad


def parse_labeled_points(points: DataFrame, n_features: int = 9, label_base: int = 1) -> DataFrame:
    return parse_labeled_points_with_quarantine(points, n_features, label_base)[0]


def parse_labeled_texts_with_quarantine(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep documents with a text and a 0.0 or 1.0 label, text untouched; quarantine the rest."""
    ok = F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0)
    tagged = texts.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = tagged.filter("_ok").select("doc_id", "text", "label").distinct()
    bad = tagged.filter(~F.col("_ok")).select("doc_id", "text", "label")
    return good, bad


def parse_labeled_texts(texts: DataFrame) -> DataFrame:
    return parse_labeled_texts_with_quarantine(texts)[0]
