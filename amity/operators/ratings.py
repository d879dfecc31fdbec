"""Rating-log operators: per-movie statistics, genre filters, worst-movie raters, merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.formatting import numbered_phrase, split_genres
from amity.operators.relational import cogroup

MOVIE_FIELDS = ["mid", "title", "genres"]
RATING_FIELDS = ["uid", "mid", "rating", "time"]


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """(mid, n_ratings, sum_rating, avg_rating) over the non-null ratings of every row.

    Sums and counts are combined map-side, so the most-rated movie costs one row per
    map task in the shuffle.
    """
    agg = ratings.filter(F.col("rating").isNotNull()).groupBy("mid").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    return agg.withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))


def filter_genres(movies: DataFrame, all_of: Sequence[str]) -> DataFrame:
    """Movies whose genre string contains every term of ``all_of`` (case-sensitive substring)."""
    cond = F.lit(True)
    for term in all_of:
        cond = cond & F.col("genres").contains(term)
    return movies.filter(F.coalesce(cond, F.lit(False)))


def min_avg_rating(stats: DataFrame) -> DataFrame:
    """One row: the smallest avg_rating of ``stats``."""
    return stats.agg(F.min("avg_rating").alias("min_rating"))


def lowest_rated(stats: DataFrame) -> DataFrame:
    """Rows of ``stats`` whose avg_rating equals the minimum, compared unrounded; all ties stay."""
    low = min_avg_rating(stats).withColumnRenamed("min_rating", "_min")
    return stats.join(F.broadcast(low), F.col("avg_rating") == F.col("_min")).drop("_min")


def lowest_rated_genre_movies(movies: DataFrame, ratings: DataFrame, all_of: Sequence[str]) -> DataFrame:
    """(mid, avg_rating, n_ratings) of the qualifying movies with the lowest average.

    The log is reduced to one row per movie before anything is joined to it.
    """
    qualifying = filter_genres(movies, all_of).select("mid")
    stats = movie_rating_stats(ratings).join(qualifying, "mid", "left_semi")
    return lowest_rated(stats).select("mid", "avg_rating", "n_ratings")


def filter_demographics(users: DataFrame, gender: str, ages: tuple[int, int], zip_prefix: str) -> DataFrame:
    """Users with exactly this gender, an age in the inclusive range and a zip with this prefix."""
    lo, hi = ages
    return users.filter(
        (F.col("gender") == gender)
        & F.col("age").between(lo, hi)
        & F.col("zip").startswith(zip_prefix)
    )


def worst_genre_raters(
    movies: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    all_of: Sequence[str] = ("Action", "War"),
    gender: str = "F",
    ages: tuple[int, int] = (20, 35),
    zip_prefix: str = "1",
) -> DataFrame:
    """(uid, mid): one row per rating of a worst movie by a user of the demographic.

    Averages use every rater; the demographic filter applies afterwards.  Repeated
    rating rows give repeated output; repeated user rows count once.
    """
    worst = lowest_rated_genre_movies(movies, ratings, all_of).select("mid")
    matching = filter_demographics(users, gender, ages, zip_prefix).select("uid").distinct()
    return ratings.join(worst, "mid", "left_semi").join(matching, "uid").select("uid", "mid")


def rating_cardinalities(ratings: DataFrame) -> DataFrame:
    """(n_users, n_items, n_rows): exact distinct uids and mids, and the row count."""
    return ratings.agg(
        F.count_distinct("uid").alias("n_users"),
        F.count_distinct("mid").alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_rating_cardinalities(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(n_users, n_items, n_rows) with HyperLogLog++ estimates of the distinct counts."""
    return ratings.agg(
        F.approx_count_distinct("uid", rsd).alias("n_users"),
        F.approx_count_distinct("mid", rsd).alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_movie_rater_counts(ratings: DataFrame, log_size: int = 15) -> DataFrame:
    """(mid, n_raters): estimated distinct raters per movie.

    Sketches merge map-side and stay as small as the movie's number of raters; with 2^15 cells
    the standard error is about half a percent.
    """
    return ratings.groupBy("mid").agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_size)).alias("n_raters"))


def movie_rating_cogroup(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(mid, movies, ratings): every movie id with the bag of its catalog rows and rating rows."""
    return cogroup(movies.select(*MOVIE_FIELDS), ratings.select(*RATING_FIELDS), "mid", "movies", "ratings")


def cogroup_preview(movies: DataFrame, ratings: DataFrame, n: int = 5) -> DataFrame:
    """The cogroup restricted to the ``n`` smallest movie ids found in either table.

    The ids are chosen first (a global top-n over the distinct ids), and only their
    rows are grouped, so the other groups are never built.
    """
    ids = (
        movies.select("mid").unionByName(ratings.select("mid")).distinct()
        .orderBy("mid").limit(n)
    )
    chosen = F.broadcast(ids)
    m = movies.join(chosen, "mid", "left_semi")
    r = ratings.join(chosen, "mid", "left_semi")
    return movie_rating_cogroup(m, r).orderBy("mid")


def formatted_genres(movies: DataFrame, suffix: str = "") -> DataFrame:
    """(mid, title, formatted) with the numbered genre phrase."""
    return movies.select("mid", "title", numbered_phrase("genres", suffix).alias("formatted"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(mid, genre): each distinct piece of a movie's genre field once."""
    return movies.select("mid", F.explode(F.array_distinct(split_genres("genres"))).alias("genre"))


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, n_movies, n_ratings, avg_rating) per genre of any movie.

    Ratings are first reduced to one (count, sum) row per movie, and only those rows
    are joined to the genres, so the fact table is never exploded by genre.
    """
    stats = movie_rating_stats(ratings).select("mid", "n_ratings", "sum_rating")
    genres = movie_genres(movies)
    joined = genres.join(stats, "mid", "left")
    agg = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("sum_rating").alias("_sum"),
    )
    return agg.select(
        "genre", "n_movies", "n_ratings",
        F.when(F.col("n_ratings") > 0, F.col("_sum") / F.col("n_ratings")).alias("avg_rating"),
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """(uid, mid, rating, time): each user's latest rating of each movie.

    Rows without a rating or time are ignored; the greatest time wins, then the
    highest rating.  The result does not depend on the order or grouping of the input.
    """
    usable = ratings.filter(F.col("rating").isNotNull() & F.col("time").isNotNull())
    best = usable.groupBy("uid", "mid").agg(F.max(F.struct("time", "rating")).alias("_b"))
    return best.select("uid", "mid", F.col("_b.rating").alias("rating"), F.col("_b.time").alias("time"))


def merge_current_ratings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-ratings table; merging the same rows again changes nothing."""
    return current_ratings(current.select(*RATING_FIELDS).unionByName(updates.select(*RATING_FIELDS)))


def movie_rating_timeline(ratings: DataFrame) -> DataFrame:
    """(mid, n_rows, n_users, first_time, last_time, n_rerating_users) per movie in the log.

    n_rerating_users counts users whose rows give the movie different ratings; giving the same
    rating again at another time does not count.  Users are first reduced per
    (movie, user), so the most-rated movie is aggregated map-side like any other.
    """
    per_user = ratings.groupBy("mid", "uid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("rating").alias("_ratings"),
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
    )
    return per_user.groupBy("mid").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.count_if(F.col("_ratings") > 1).alias("n_rerating_users"),
    )
