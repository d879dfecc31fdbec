"""Rating operators on a small hand-made catalog, log and rater table."""

from pyspark.sql import functions as F

from amity.operators import ratings as rt
from amity.plans import movies as movie_plans
from amity.sources import tables
from helpers import table

# A tiny catalog, log and rater table made up for the test.
MOVIES = [(1, "Alpha (1990)", "Action|War"), (2, "Beta: Two (1991)", "War|Drama|Action"),
          (3, "Gamma (1992)", "Action|Sci-Fi|Thriller|War"), (4, "Delta (1993)", "Comedy"),
          (5, "Epsilon (1994)", "Action|War"), (6, "Zeta (1995)", None)]
RATINGS = [(1, 1, 1, 100), (2, 1, 2, 101), (1, 2, 2, 102), (3, 2, 1, 103), (4, 2, 1, 104), (5, 2, 2, 105),
           (3, 3, 5, 106), (4, 4, 1, 107), (2, 9, 3, 108)]
USERS = [(1, "F", 20, 1, "10001"), (2, "M", 25, 2, "10002"), (3, "F", 35, 3, "19104"),
         (4, "F", 36, 4, "10003"), (5, "F", 25, 5, "01002"), (1, "F", 20, 1, "10001")]


def frames(spark):
    return table(spark, "movies", MOVIES), table(spark, "ratings", RATINGS), table(spark, "users", USERS)


def test_genre_filter_and_lowest(spark):
    m, r, _ = frames(spark)
    assert sorted(x.mid for x in rt.filter_genres(m, ["Action", "War"]).collect()) == [1, 2, 3, 5]
    low = rt.lowest_rated_genre_movies(m, r, ["Action", "War"]).collect()
    assert sorted((x.mid, x.avg_rating, x.n_ratings) for x in low) == [(1, 1.5, 2), (2, 1.5, 4)]


def test_worst_genre_raters(spark):
    m, r, u = frames(spark)
    got = sorted((x.uid, x.mid) for x in rt.worst_genre_raters(m, r, u).collect())
    assert got == [(1, 1), (1, 2), (3, 2)]


def test_cogroup_keeps_every_row(spark):
    m, r, _ = frames(spark)
    got = {x.mid: (len(x.movies), len(x.ratings)) for x in rt.movie_rating_cogroup(m.filter("mid <= 5"), r).collect()}
    assert got == {1: (1, 2), 2: (1, 4), 3: (1, 1), 4: (1, 1), 5: (1, 0), 9: (0, 1)}
    preview = rt.cogroup_preview(m, r, 2).collect()
    assert [x.mid for x in preview] == [1, 2]


def test_formatted_genres(spark):
    m, _, _ = frames(spark)
    got = {x.mid: x.formatted for x in rt.formatted_genres(m).collect()}
    assert got[4] == " 1) Comedy"
    assert got[1] == " 1) Action & 2) War"
    assert got[2] == " 1) War, 2) Drama & 3) Action"
    assert got[3] == " 1) Action, 2) Sci-Fi, 3) Thriller & 4) War"
    assert got[6] is None
    assert {x.mid: x.formatted for x in rt.formatted_genres(m, " X").collect()}[4] == " 1) Comedy X"


def test_genre_list_keeps_pieces(spark):
    m = table(spark, "movies", [(1, "A ", "Action | War|war|War"), (2, "B", None), (3, "C", "(no genres listed)")])
    got = {x.mid: x.genre_list for x in tables.movies_with_genre_list(m).collect()}
    assert got == {1: ["Action ", " War", "war", "War"], 2: None, 3: ["(no genres listed)"]}


def test_genre_summary(spark):
    m, r, _ = frames(spark)
    got = {x.genre: (x.n_movies, x.n_ratings, x.avg_rating) for x in rt.genre_rating_summary(m, r).collect()}
    assert got["Comedy"] == (1, 1, 1.0)
    assert got["Action"] == (4, 7, 2.0)


def test_current_ratings_idempotent(spark):
    rows = [(1, 1, 3, 10), (1, 1, 4, 20), (1, 1, 2, 20), (1, 1, None, 30), (1, 2, 5, None), (2, 1, 1, 5)]
    r = table(spark, "ratings", rows)
    cur = rt.current_ratings(r)
    got = sorted(tuple(x) for x in cur.collect())
    assert got == [(1, 1, 4, 20), (2, 1, 1, 5)]
    again = rt.merge_current_ratings(cur, r)
    assert sorted(tuple(x) for x in again.collect()) == got
    halves = rt.merge_current_ratings(rt.current_ratings(r.limit(2)), r.subtract(r.limit(2)))
    assert sorted(tuple(x) for x in halves.collect()) == got


def test_approximate_counts_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = movie_plans.rating_cardinalities(spark, base).first()
    approx = movie_plans.approx_rating_cardinalities(spark, base).first()
    assert abs(approx.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.n_items - exact.n_items) <= 0.05 * exact.n_items
    assert approx.n_rows == exact.n_rows
    r = tables.load(spark, base, "ratings")
    exact_per = {x.mid: x.n for x in r.groupBy("mid").agg(F.countDistinct("uid").alias("n")).collect()}
    for x in movie_plans.approx_movie_rater_counts(spark, base).collect():
        assert abs(x.n_raters - exact_per[x.mid]) <= max(1, 0.05 * exact_per[x.mid])


def test_lowest_average(spark):
    _, r, _ = frames(spark)
    assert rt.min_avg_rating(rt.movie_rating_stats(r)).first().min_rating == 1.0


def phrase(genres, suffix=""):
    """The numbered genre phrase written directly from its definition."""
    if genres is None:
        return None
    g = genres.split("|")
    items = [f"{i + 1}) {x}" for i, x in enumerate(g)]
    body = items[0] if len(items) == 1 else ", ".join(items[:-1]) + " & " + items[-1]
    return " " + body + suffix


def test_formatted_genres_match_definition_on_random_fields(spark):
    import random
    rnd = random.Random(7)
    words = ["Action", "War", " Drama", "sci-fi", "", "Film-Noir ", "Children's", "(no genres listed)"]
    rows = [(i, f"T{i}", "|".join(rnd.choice(words) for _ in range(rnd.randint(1, 6)))) for i in range(200)]
    rows.append((999, "none", None))
    m = table(spark, "movies", rows)
    got = {x.mid: x.formatted for x in rt.formatted_genres(m, " -x").collect()}
    assert got == {mid: phrase(g, " -x") for mid, _, g in rows}
