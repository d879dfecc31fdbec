"""The rating log over time and by rater: sittings, earlier opinion, percentiles, subtotals.

A busy rater or movie can have a large part of all rows.  Where the order of its rows matters, they
are handled day by day, in different tasks, and only one small row per day is put in order at last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.ratings import RATING_FIELDS, movie_genres

DAY = 86_400
TASK_ROWS = 1_000_000  # ratings that a task puts in order, about
PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
SKETCH_ACCURACY = 1000


def rating_sessions(ratings: DataFrame, gap: int = 3600) -> DataFrame:
    """(uid, started_at, ended_at, n_ratings, n_movies): runs of ratings at most ``gap`` seconds apart.

    Rows without a time are skipped, and repeated rows count once.  More ratings make more tasks, not
    larger ones.  Only runs that may go on past midnight keep their movies until days are put together.
    """
    timed = ratings.filter("time IS NOT NULL").select(*RATING_FIELDS, F.floor(F.col("time") / DAY).alias("day"))
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, timed.count() // TASK_ROWS)
    rows = timed.repartition(tasks, "uid", "day").distinct()
    in_day = Window.partitionBy("uid", "day").orderBy("time")
    opens = F.coalesce(F.col("time") - F.lag("time").over(in_day) > gap, F.lit(True))
    runs = (
        rows.withColumn("opens", opens.cast("int"))
        .withColumn("run", F.sum("opens").over(in_day))
        .groupBy("uid", "day", "run")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("mid").alias("mids"))
    )
    goes_on = (F.col("first") - F.col("day") * DAY < gap) | ((F.col("day") + 1) * DAY - F.col("last") <= gap)
    runs = runs.select(
        "uid", "first", "last", "n", F.when(goes_on, 0).otherwise(F.size("mids")).alias("n_mids"), F.when(goes_on, F.col("mids")).alias("mids")
    ).repartition(tasks, "uid")
    in_order = Window.partitionBy("uid").orderBy("first")
    starts = F.when(F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)), F.col("first"))
    sessions = runs.withColumn("starts", starts).withColumn("started_at", F.last("starts", ignorenulls=True).over(in_order))
    movies = sessions.select("uid", "started_at", "last", "n", "n_mids", F.posexplode_outer("mids").alias("at", "mid"))
    once = lambda c: F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).otherwise(0))
    return movies.groupBy("uid", "started_at").agg(
        F.max("last").alias("ended_at"), once("n").alias("n_ratings"), (once("n_mids") + F.count_distinct("mid")).alias("n_movies")
    )


def with_prior_mean(ratings: DataFrame) -> DataFrame:
    """Every usable rating with ``n_before`` and ``mean_before``, the movie's ratings at earlier times.

    Rows of the same time do not count for each other.
    """
    rows = ratings.filter("rating IS NOT NULL AND time IS NOT NULL").select(*RATING_FIELDS, F.floor(F.col("time") / DAY).alias("day"))
    days = rows.groupBy("mid", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    earlier_days = Window.partitionBy("mid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("mid", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_days") for c in ("n", "total")])
    earlier_today = Window.partitionBy("mid", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    n = F.col("n_days") + F.count("rating").over(earlier_today)
    total = F.col("total_days") + F.coalesce(F.sum("rating").over(earlier_today), F.lit(0))
    counted = rows.join(days, ["mid", "day"]).select(*RATING_FIELDS, n.alias("n_before"), total.alias("total"))
    return counted.select(*RATING_FIELDS, "n_before", F.when(F.col("n_before") > 0, F.col("total") / F.col("n_before")).alias("mean_before"))


def movie_rating_percentiles(ratings: DataFrame) -> DataFrame:
    """(mid, n_ratings, p10, p25, p50, p75, p90) of ratings less their rater's mean rating.

    Quantile sketches merge before the shuffle.  A percentile's rank is off by at most a thousandth
    of the movie's ratings.
    """
    usable = ratings.filter("rating IS NOT NULL").select("uid", "mid", "rating")
    means = usable.groupBy("uid").agg(F.avg("rating").alias("mean"))
    adjusted = usable.join(means, "uid").select("mid", (F.col("rating") - F.col("mean")).alias("adjusted"))
    sketched = adjusted.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.percentile_approx("adjusted", list(PERCENTILES.values()), SKETCH_ACCURACY).alias("values")
    )
    return sketched.select("mid", "n_ratings", *[F.col("values")[i].alias(name) for i, name in enumerate(PERCENTILES)])


def rating_subtotals(movies: DataFrame, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Number and mean of ratings for every combination of genre, gender and age, with all subtotals.

    ``by_genre``, ``by_gender`` and ``by_age`` tell which columns a row is grouped by; null is a value
    like any other.  A rating counts under each genre of its movie, but once where genres are not told
    apart.  Ratings are summed per movie, gender and age before genres or subtotals multiply rows.
    """
    raters = users.dropDuplicates(["uid"]).select("uid", "gender", "age")
    sums = [F.sum("n").alias("n_ratings"), F.sum("total").alias("total")]
    cells = ratings.filter("rating IS NOT NULL").join(raters, "uid", "left").groupBy("mid", "gender", "age").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    people = [["gender", "age"], ["gender"], ["age"], []]
    told_apart = [(~F.grouping(c).cast("boolean")).alias(f"by_{c}") for c in ("gender", "age")]
    overall = cells.groupingSets(people, "gender", "age").agg(*told_apart, *sums)
    by_genre = cells.join(movie_genres(movies), "mid", "left").groupingSets([["genre", *p] for p in people], "genre", "gender", "age").agg(*told_apart, *sums)
    both = by_genre.withColumn("by_genre", F.lit(True)).unionByName(overall.withColumns({"by_genre": F.lit(False), "genre": F.lit(None).cast("string")}))
    return both.select("by_genre", "by_gender", "by_age", "genre", "gender", "age", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))
