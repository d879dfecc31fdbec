"""Movie-catalog and rating-log jobs over a folder of tables (``movies``, ``ratings``, ``users``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators import similarity as sim
from amity.operators import entropy, rating_history as history, ratings as rt, rules
from amity.sources import tables

TARGET_GENRES = ("Action", "War")
TARGET_GENDER = "F"
TARGET_AGES = (20, 35)
TARGET_ZIP_PREFIX = "1"


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return tables.load(spark, base, "ratings")


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return tables.load(spark, base, "movies")


def read_movies(spark: SparkSession, base: str) -> DataFrame:
    """The movie catalog with each genre field split into a list."""
    return tables.movies_with_genre_list(_movies(spark, base))


def read_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows with a rating, exactly as stored."""
    return tables.split_ratings(_ratings(spark, base))[0]


def read_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rater rows, values not cleaned."""
    return tables.distinct_users(tables.load(spark, base, "users"))


def movie_average_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's mean rating and rating count over the whole log."""
    return rt.movie_rating_stats(_ratings(spark, base)).select("mid", "avg_rating", "n_ratings")


def lowest_rated_genre_movies(spark: SparkSession, base: str) -> DataFrame:
    """Action and War movies whose average rating equals the lowest such average."""
    return rt.lowest_rated_genre_movies(_movies(spark, base), _ratings(spark, base), TARGET_GENRES)


def worst_genre_raters(spark: SparkSession, base: str) -> DataFrame:
    """Ratings of the lowest-rated Action and War movies by women aged 20 to 35 with a zip starting 1."""
    users = tables.load(spark, base, "users")
    return rt.worst_genre_raters(
        _movies(spark, base), _ratings(spark, base), users,
        TARGET_GENRES, TARGET_GENDER, TARGET_AGES, TARGET_ZIP_PREFIX,
    )


def rating_cardinalities(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct raters, distinct movies and rows of the rating log."""
    return rt.rating_cardinalities(_ratings(spark, base))


def approx_rating_cardinalities(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimates of distinct raters and movies, and the exact row count."""
    return rt.approx_rating_cardinalities(_ratings(spark, base))


def approx_movie_rater_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return rt.approx_movie_rater_counts(_ratings(spark, base))


def movie_rating_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Every movie id with the bag of its catalog rows and the bag of its rating rows."""
    return rt.movie_rating_cogroup(_movies(spark, base), _ratings(spark, base))


def cogroup_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first groups, by movie id, of the catalog-and-log cogroup."""
    return rt.cogroup_preview(_movies(spark, base), _ratings(spark, base), n)


def formatted_genres(spark: SparkSession, base: str, suffix: str = "") -> DataFrame:
    """Each movie's genres as a numbered phrase such as ' 1) War, 2) Drama & 3) Action'."""
    return rt.formatted_genres(_movies(spark, base), suffix)


def genre_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: movies carrying it, their non-null ratings and the mean rating."""
    return rt.genre_rating_summary(_movies(spark, base), _ratings(spark, base))


def current_ratings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current rating of each movie, as an upsert of the whole log into an empty table."""
    return rt.current_ratings(_ratings(spark, base))


def _rated_users(spark: SparkSession, base: str) -> DataFrame:
    users = tables.distinct_users(tables.load(spark, base, "users"))
    return users.filter(users.gender.isNotNull())


def gender_entropy_by_occupation(spark: SparkSession, base: str) -> DataFrame:
    """Entropy in bits of rater gender within each occupation."""
    return entropy.label_entropy(_rated_users(spark, base), "gender", ["occupation"])


def information_gain(spark: SparkSession, base: str) -> DataFrame:
    """How much knowing occupation or age reduces the entropy of gender."""
    return entropy.information_gain(_rated_users(spark, base), ["occupation", "age"], "gender")


def movie_rating_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per movie: rows, raters, first and last rating time, and raters who changed their rating."""
    return rt.movie_rating_timeline(_ratings(spark, base))


def similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """The ten movies most similar to each movie by the current ratings of all users."""
    return sim.similar_movies(tables.load(spark, base, "ratings"))


def movie_rater_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's current ratings as a sparse row with a column for every rater."""
    return sim.movie_rater_matrix(tables.load(spark, base, "ratings"))


def rating_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's sittings: ratings that follow each other within an hour."""
    return history.rating_sessions(_ratings(spark, base))


def ratings_with_prior_mean(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with the number and mean of the movie's ratings before it."""
    return history.with_prior_mean(_ratings(spark, base))


def movie_rating_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles of each movie's ratings, less what its raters give on average."""
    return history.movie_rating_percentiles(_ratings(spark, base))


def rating_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Ratings by genre, gender and age with all subtotals and the grand total."""
    return history.rating_subtotals(_movies(spark, base), _ratings(spark, base), tables.load(spark, base, "users"))


def movie_association_rules(spark: SparkSession, base: str) -> DataFrame:
    """Sets of movies that are favourites of the same users, and which of them point to which."""
    return rules.favourite_rules(_ratings(spark, base))
