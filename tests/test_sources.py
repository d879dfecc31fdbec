"""Text readers and sinks: round trips and refusal to replace outputs."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

import compare
from amity.operators.ratings import current_ratings
from amity.plans import jobs
from amity.sources import tables, text
from amity.streaming.keyed_table import read_keyed_table
from helpers import table


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_adjacency_text(spark, tmp_dir):
    path = os.path.join(tmp_dir, "adj")
    write_text(path, ["1\t2,3,4", "8\t", "no tab on this line", "2\t1, 3,x"])
    raw = text.read_adjacency_text(spark, path)
    got = {r.user_id: list(r.friends) for r in tables.parse_friend_lists(raw).collect()}
    assert got == {1: [2, 3, 4], 2: [1, 3]}


def test_delimited_round_trip(spark, tmp_dir, data_root):
    movies = tables.load(spark, f"{data_root}/sf0.001", "movies").filter(F.col("genres").isNotNull())
    path = os.path.join(tmp_dir, "movies")
    text.write_lines(movies.select(F.concat_ws("::", F.col("mid").cast("string"), "title", "genres")), path)
    back = text.read_delimited(spark, path, "movies")
    assert compare.diff(back.collect(), movies.collect()) == ""


def test_line_with_too_many_fields_is_left_out(spark, tmp_dir):
    path = os.path.join(tmp_dir, "movies")
    write_text(path, ["5::x::y::Drama", "6::A: b, c::War", "7::only a title"])
    assert [tuple(r) for r in text.read_delimited(spark, path, "movies").collect()] == [(6, "A: b, c", "War")]


def test_ratings_round_trip_with_colon_separator(spark, tmp_dir, data_root):
    ratings = tables.load(spark, f"{data_root}/sf0.001", "ratings").na.drop()
    path = os.path.join(tmp_dir, "ratings")
    text.write_lines(ratings.select(F.concat_ws(":", *[F.col(c).cast("string") for c in ratings.columns])), path)
    back = text.read_delimited(spark, path, "ratings", sep=":")
    assert compare.diff(back.collect(), ratings.collect()) == ""


def test_vector_and_point_round_trips(spark, tmp_dir, data_root):
    base = f"{data_root}/sf0.001"
    vecs = tables.parse_item_vectors(tables.load(spark, base, "item_vectors"))
    path = os.path.join(tmp_dir, "vec")
    text.write_lines(vecs.select(F.concat_ws(" ", F.col("mid").cast("string"),
                                             F.array_join(F.transform("features", lambda x: x.cast("string")), " "))), path)
    assert compare.diff(text.read_dense_matrix_text(spark, path).collect(), vecs.collect()) == ""
    pts = tables.load(spark, base, "labeled_points").na.drop()
    pts = pts.filter(~F.exists("features", lambda x: x.isNull()))
    ppath = os.path.join(tmp_dir, "pts")
    text.write_lines(pts.select(F.concat_ws(",", F.col("id").cast("string"),
                                            F.array_join(F.transform("features", lambda x: x.cast("string")), ","),
                                            F.col("label").cast("string"))), ppath)
    back = text.read_labeled_points_text(spark, ppath).select("id", "features", "label")
    assert compare.diff(back.collect(), pts.collect()) == ""


def test_labeled_text_round_trip(spark, tmp_dir, data_root):
    docs = tables.parse_labeled_texts(tables.load(spark, f"{data_root}/sf0.001", "labeled_texts"))
    flat = docs.select(F.regexp_replace("text", "[\\t\\n\\r]", " ").alias("text"), "label")
    path = os.path.join(tmp_dir, "docs")
    text.write_lines(flat.select(F.concat_ws("\t", "text", F.col("label").cast("string"))), path)
    assert compare.diff(text.read_labeled_text_tsv(spark, path).collect(), flat.collect()) == ""


def test_line_layouts(spark):
    df = spark.createDataFrame([(1, 2, [3, 4], [1.0, 0.5])], "a bigint, b bigint, ids array<bigint>, v array<double>")
    row = df.select(
        text.key_value_line(["a", "b"], F.array_join("ids", ",")).alias("kv"),
        text.key_value_line([], F.array_join("ids", ",")).alias("v_only"),
        text.tuple_line(["a", "b"]).alias("t"),
        text.vector_line("v").alias("vec"),
    ).first()
    assert row.kv == "1, 2\t3,4" and row.v_only == "3,4" and row.t == "(1,2)" and row.vec == "[1.0,0.5]"


def test_sinks_refuse_existing_output(spark, tmp_dir, data_root):
    base = f"{data_root}/sf0.001"
    out = os.path.join(tmp_dir, "recs")
    jobs.write_friend_recommendations(spark, f"{base}/friend_lists.parquet", out)
    with pytest.raises(AnalysisException):
        jobs.write_friend_recommendations(spark, f"{base}/friend_lists.parquet", out)
    jobs.write_friend_recommendations(spark, f"{base}/friend_lists.parquet", out, overwrite=True)
    lines = spark.read.text(out).collect()
    assert all("\t" in r.value for r in lines)


def test_profile_job_counts_and_quarantine(spark, tmp_dir, data_root):
    base = f"{data_root}/odd"
    counts = jobs.load_profiles(spark, f"{base}/profile_lines.parquet", os.path.join(tmp_dir, "p"),
                                os.path.join(tmp_dir, "q"))
    n_lines = tables.load(spark, base, "profile_lines").count()
    assert counts["n_valid"] + counts["n_invalid"] == n_lines
    assert spark.read.text(os.path.join(tmp_dir, "q")).count() == counts["n_invalid"]


def test_current_ratings_job_is_idempotent(spark, tmp_dir, data_root):
    src = f"{data_root}/sf0.001/ratings.parquet"
    table_path = os.path.join(tmp_dir, "current")
    jobs.upsert_current_ratings(spark, src, table_path)
    current = lambda: sorted(map(tuple, read_keyed_table(spark, table_path, ["uid", "mid"], "uid bigint, mid bigint, rating int, time bigint").collect()))
    first = current()
    assert first == sorted(map(tuple, current_ratings(spark.read.parquet(src)).collect()))
    jobs.upsert_current_ratings(spark, src, table_path)
    assert first == current()


def test_report_jobs_write(spark, tmp_dir, data_root):
    base = f"{data_root}/sf0.001"
    jobs.write_worst_genre_raters(spark, f"{base}/movies.parquet", f"{base}/ratings.parquet",
                                  f"{base}/users.parquet", os.path.join(tmp_dir, "w"))
    assert all(r.value.startswith("(") for r in spark.read.text(os.path.join(tmp_dir, "w")).collect())
    jobs.write_movie_cluster_report(spark, f"{base}/item_vectors.parquet", f"{base}/movies.parquet",
                                    os.path.join(tmp_dir, "v"), os.path.join(tmp_dir, "r"))
    report = [r.value for r in spark.read.text(os.path.join(tmp_dir, "r")).collect()]
    assert report[0].startswith("cluster ")
    jobs.write_top_users_by_friend_age(spark, f"{base}/friend_lists.parquet", f"{base}/profile_lines.parquet",
                                       os.path.join(tmp_dir, "t"))
    assert spark.read.text(os.path.join(tmp_dir, "t")).count() <= 20


def test_vector_and_accuracy_jobs(spark, tmp_dir, data_root):
    base = f"{data_root}/sf0.001"
    counts = jobs.load_item_vectors(spark, f"{base}/item_vectors.parquet", os.path.join(tmp_dir, "v"),
                                    os.path.join(tmp_dir, "q"))
    lines = [r.value for r in spark.read.text(os.path.join(tmp_dir, "v")).collect()]
    assert lines and all(x.startswith("[") and x.endswith("]") for x in lines)
    assert counts["n_quarantined"] >= 0
    acc = jobs.print_text_tree_accuracy(spark, f"{base}/labeled_texts.parquet")
    assert acc is None or 0.0 <= acc <= 1.0


def test_a_delimited_line_is_split_once(spark):
    lines = spark.createDataFrame([("1::2::3::4",), ("1::2",)], "value string")
    parsed = text.parse_delimited(lines, "ratings", ["uid", "mid", "rating"])
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 1
    assert [r.row and tuple(r.row) for r in parsed.collect()] == [(1, 2, 3, 4), None]
