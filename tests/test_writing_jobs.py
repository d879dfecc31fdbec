"""Exact output of the jobs that write text layouts, from small inputs, and of their command line."""

import os

import pytest
from helpers import table
from amity.plans import jobs, movies, social, texts
from amity.sources import text

FRIENDS = ["1\t2,3,4", "2\t1,3\t", "3\t1,2,5", "5\t3", "99999999999999999999\t1", "x\t1", "6\t", "7"]


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


@pytest.fixture
def friends(spark, tmp_dir):
    path = os.path.join(tmp_dir, "friends.txt")
    with open(path, "w") as f:
        f.write("\n".join(FRIENDS) + "\n")
    return path


def test_mutual_friends(spark, tmp_dir, friends):
    lists = text.read_adjacency_text(spark, friends)
    pairs = table(spark, "pair_requests", [(1, 1, 2), (2, 3, 1), (3, 7, None)])
    jobs.write_mutual_friend_lists(spark, lists, pairs, f"{tmp_dir}/m")
    assert lines(spark, f"{tmp_dir}/m") == ["1, 2\t3", "3, 1\t2", "7, \t"]
    profiles = table(spark, "profile_lines", [("3,Ann,Lee,1 Elm St,Troy,NY,12180,5,x,1/2/1980",), ("2,Bo,Day,2 Oak St,Troy,NY,12181,5,y,1/2/1981",)])
    jobs.write_mutual_friend_details(spark, lists, profiles, pairs, f"{tmp_dir}/d")
    assert lines(spark, f"{tmp_dir}/d") == ["1, 2, [Ann Lee:12180]", "3, 1, [Bo Day:12181]", "7, , []"]


def test_movie_layouts(spark, tmp_dir):
    catalog = table(spark, "movies", [(1, "One: a film", "War|Drama"), (2, "Two", None)])
    ratings = table(spark, "ratings", [(7, 1, 4, 100), (8, 3, None, 50)])
    jobs.write_formatted_genres(spark, catalog, f"{tmp_dir}/g")
    assert lines(spark, f"{tmp_dir}/g")[0] == "(One: a film, 1) War & 2) Drama)"
    jobs.write_cogroup_preview(spark, catalog, ratings, f"{tmp_dir}/c", n=3)
    assert lines(spark, f"{tmp_dir}/c") == ["(1,{(1,One: a film,War|Drama)},{(7,1,4,100)})", "(2,{(2,Two,)},{})", "(3,{},{(8,3,,50)})"]
    report = jobs.load_ratings(spark, ratings, f"{tmp_dir}/r", f"{tmp_dir}/q")
    assert spark.read.parquet(f"{tmp_dir}/r").count() == 1 and spark.read.parquet(f"{tmp_dir}/q").count() == 1 and report


def test_loaders_write_tables_and_quarantine(spark, tmp_dir, friends):
    jobs.load_friend_lists(spark, text.read_adjacency_text(spark, friends), f"{tmp_dir}/f")
    assert {r.user_id for r in spark.read.parquet(f"{tmp_dir}/f").collect()} == {1, 2, 3, 5}
    points = table(spark, "labeled_points", [(1, [1.0] * 9, 7), (2, [1.0] * 8, 1)])
    assert jobs.load_labeled_points(spark, points, f"{tmp_dir}/p", f"{tmp_dir}/pq") == {"n_quarantined": 1}
    docs = table(spark, "labeled_texts", [(1, "a b", 1.0), (2, None, 0.0)])
    assert jobs.load_labeled_texts(spark, docs, f"{tmp_dir}/t", f"{tmp_dir}/tq") == {"n_quarantined": 1}


def test_models(spark, tmp_dir, data_root, capsys):
    ratings = table(spark, "ratings", [(1, 1, 4, 1), (1, 2, 2, 1), (2, 1, 5, 1)])
    jobs.write_factors(spark, ratings, f"{tmp_dir}/u", f"{tmp_dir}/i", iterations=2)
    assert spark.read.parquet(f"{tmp_dir}/u").count() == 2 and spark.read.parquet(f"{tmp_dir}/i").count() == 2
    jobs.print_rating_predictions(spark, ratings, table(spark, "rating_requests", [(1, 1, 1), (2, 9, 1)]))
    printed = capsys.readouterr().out.splitlines()
    assert printed[0].startswith("1, 1: user [") and printed[1].endswith("prediction None")
    jobs.write_point_classifier_comparison(spark, f"{data_root}/sf0.001/labeled_points.parquet", f"{tmp_dir}/cmp")
    assert [x.split(", ")[0] for x in lines(spark, f"{tmp_dir}/cmp")] == ["decision_tree", "naive_bayes"]


def test_vectors_wider_than_a_hundred_values_and_missing_genres(spark, tmp_dir):
    with open(f"{tmp_dir}/v.txt", "w") as f:
        f.write("".join(f"{i} " + " ".join(["0"] * 149 + [str(9 * (i % 2))]) + "\n" for i in range(1, 9)))
    vectors = text.read_dense_matrix_text(spark, f"{tmp_dir}/v.txt")
    catalog = table(spark, "movies", [(i, f"t{i}", None) for i in range(1, 9)])
    jobs.write_movie_cluster_report(spark, vectors, catalog, f"{tmp_dir}/vec", f"{tmp_dir}/rep", k=2, width=150)
    report = [r.value for r in spark.read.text(f"{tmp_dir}/rep").collect()]
    assert sorted(x for x in report if x.startswith("cluster")) == ["cluster 0:", "cluster 1:"]
    first = report[1 : report.index("cluster 1:")]
    assert {int(x.split(",")[0]) % 2 for x in first} in ({0}, {1}) and first[0].endswith(", ")


@pytest.mark.parametrize("name,job", [("friend_lists", social.friend_recommendations), ("profile_lines", social.profile_ages),
                                      ("labeled_texts", texts.text_vocabulary), ("ratings", movies.movie_average_ratings)])
def test_a_changed_table_gives_its_new_result(spark, data_root, tmp_dir, name, job):
    def replace(scale):
        spark.read.parquet(f"{data_root}/{scale}/{name}.parquet").write.mode("overwrite").parquet(f"{tmp_dir}/{name}.parquet")
        return job(spark, tmp_dir).count()

    assert replace("sf0.001") == job(spark, f"{data_root}/sf0.001").count()
    assert replace("odd") == job(spark, f"{data_root}/odd").count()


def test_import_of_rating_files(spark, tmp_dir):
    files = {
        "movies": "1::A: \"b\", é::War|Drama\n2::x::y::z\n::t::g\n3::::\n",
        "users": "1::M::25::3::01234\n2::::::::\n3::F::x::1::1\n4::F::1::1\n",
        "ratings": "1::1::9::5\n1::::4::5\n1::2::::\n1::2::4.5::7\n99999999999999999999::1::1::1\n",
    }
    for name, content in files.items():
        with open(f"{tmp_dir}/{name}.txt", "w") as f:
            f.write(content)
    counts = jobs.import_rating_files(spark, *(f"{tmp_dir}/{n}.txt" for n in files), f"{tmp_dir}/out")
    assert [tuple(c.values()) for c in counts] == [("movies", 4, 2, 2), ("users", 4, 2, 2), ("ratings", 5, 1, 4)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out/movies.parquet").collect())[0] == (1, 'A: "b", é', "War|Drama")
    assert lines(spark, f"{tmp_dir}/out/movies.rejected") == ["2::x::y::z", "::t::g"]
