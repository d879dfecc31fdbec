"""Streaming jobs end equal to their batch results, across a stop and a restart."""

import os
import shutil

import compare
import pytest
from pyspark.sql import functions as F

from amity.plans import streams
from amity.operators import graph, ratings as rt
from amity.sources import tables
from amity.streaming import friends as fs
from amity.streaming import ratings as rs
from amity.streaming.keyed_table import next_batch, read_keyed_table, upsert_by_key
from amity.streaming.sources import table_stream


def write_pieces(df, folder, pieces):
    """Write ``df`` as ``pieces`` files in a shuffled order, returning their folders."""
    parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(pieces)))
    out = []
    for i in range(pieces):
        path = os.path.join(folder, f"piece-{i:03d}")
        parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def run_in_two_parts(spark, tmp_dir, df, name, start):
    """Stream ``df`` through ``start`` while its files arrive in two rounds with a restart between."""
    staged = write_pieces(df, os.path.join(tmp_dir, "staged"), 6)
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    for round_ in (staged[:3], staged[3:]):
        for p in round_:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(src, f"{os.path.basename(p)}-{f}"))
        stream = table_stream(spark, src, name, files_per_batch=1)
        start(stream, out, ckpt).awaitTermination()
    return out


def test_movie_stats_stream(spark, data_root, tmp_dir):
    ratings = tables.load(spark, f"{data_root}/odd", "ratings")
    out = run_in_two_parts(spark, tmp_dir, ratings, "ratings", rs.movie_rating_stats_stream)
    got = rs.read_movie_rating_stats(spark, out).select("mid", "n_ratings", "avg_rating").collect()
    want = rt.movie_rating_stats(ratings).select("mid", "n_ratings", "avg_rating").collect()
    assert compare.diff(got, want) == ""


def test_daily_counts_stream(spark, data_root, tmp_dir):
    ratings = tables.load(spark, f"{data_root}/odd", "ratings")
    out = run_in_two_parts(spark, tmp_dir, ratings, "ratings", rs.daily_rating_counts_stream)
    got = rs.read_daily_rating_counts(spark, out).collect()
    day = F.to_date(F.timestamp_seconds("time"))  # the test session runs in UTC
    want = ratings.filter("time IS NOT NULL").groupBy(day.alias("day")).agg(
        F.count(F.lit(1)), F.count("rating"), F.avg("rating")).collect()
    assert compare.diff(got, want) == ""


def test_dedup_stream(spark, data_root, tmp_dir):
    ratings = tables.load(spark, f"{data_root}/odd", "ratings")
    out = run_in_two_parts(spark, tmp_dir, ratings, "ratings", rs.rating_dedup_stream)
    got = spark.read.parquet(out).collect()
    assert compare.diff(got, ratings.distinct().collect()) == ""


def test_late_windows_stream_counts_on_time_rows(spark, data_root, tmp_dir):
    ratings = tables.load(spark, f"{data_root}/sf0.001", "ratings")
    out = run_in_two_parts(spark, tmp_dir, ratings, "ratings", rs.late_rating_windows_stream)
    got = spark.read.parquet(out)
    total = got.agg(F.sum("n_rows")).first()[0] or 0
    assert 0 < total <= ratings.filter("time IS NOT NULL").count()
    assert got.groupBy("window_start").count().filter("count > 1").count() == 0


def test_friend_recommendation_stream(spark, data_root, tmp_dir):
    raw = tables.load(spark, f"{data_root}/odd", "friend_lists")
    lines = os.path.join(tmp_dir, "lines")

    def start(stream, out, ckpt):
        return fs.friend_recommendations_stream(stream, lines, out, ckpt)

    out = run_in_two_parts(spark, tmp_dir, raw, "friend_lists", start)
    got = fs.read_friend_recommendations(spark, out).collect()
    want = graph.recommend_friends(tables.parse_friend_lists(raw)).collect()
    assert compare.diff(got, want) == ""


def test_late_rows_beyond_the_watermark_are_dropped(spark, tmp_dir):
    hour = 3600
    src = os.path.join(tmp_dir, "src")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    schema = "uid bigint, mid bigint, rating int, time bigint"
    first = [(1, 1, 3, h * hour + 10) for h in range(48)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    rs.late_rating_windows_stream(table_stream(spark, os.path.join(src, "a"), "ratings"), out, ckpt).awaitTermination()
    # arrives after the watermark (47h - 1 day) has passed hour 1: dropped; hour 5 is also closed
    late = [(2, 1, 4, 1 * hour + 20), (3, 1, 5, 5 * hour + 30)]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
    rs.late_rating_windows_stream(stream, out, ckpt).awaitTermination()
    got = {r.window_start.hour + 24 * (r.window_start.day - 1): r.n_rows
           for r in spark.read.parquet(out).collect()}
    assert got[1] == 1 and got[5] == 1
    assert max(got) <= 23


STREAM_JOBS = [
    ("ratings", streams.streaming_movie_rating_stats), ("ratings", streams.streaming_daily_rating_counts),
    ("ratings", streams.streaming_rating_dedup), ("ratings", streams.streaming_late_rating_windows),
    ("friend_lists", streams.friend_graph_recommendations_stream),
]


@pytest.mark.parametrize("name,job", STREAM_JOBS, ids=lambda x: getattr(x, "__name__", x))
def test_a_table_of_several_files_gives_the_same_result(spark, data_root, tmp_dir, name, job):
    base = f"{data_root}/sf0.001"
    tables.load(spark, base, name).repartitionByRange(5, *(["time"] if name == "ratings" else ["user_id"])).write.parquet(f"{tmp_dir}/{name}.parquet")
    got, want = job(spark, tmp_dir).collect(), job(spark, base).collect()
    assert want and compare.diff(got, want) == ""


KEYED = "k bigint, v string"


def test_keyed_table_replays_a_batch_that_was_interrupted(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    upsert_by_key(spark.createDataFrame([(i, "old") for i in range(1000)], KEYED), path, 0)
    update = spark.createDataFrame([(i, "new") for i in range(0, 1000, 100)], KEYED)
    upsert_by_key(update, path, 1)
    shutil.rmtree(f"{path}/batch=1")  # as if the write had stopped halfway
    upsert_by_key(update, path, 1)
    upsert_by_key(update, path, 1)
    rows = {r.k: r.v for r in read_keyed_table(spark, path, ["k"], KEYED).collect()}
    assert rows == {i: "new" if i % 100 == 0 else "old" for i in range(1000)}
    assert next_batch(spark, path) == 2


def test_keyed_table_refuses_other_columns_and_starts_empty(spark, tmp_dir):
    assert read_keyed_table(spark, f"{tmp_dir}/none", ["k"], KEYED).collect() == [] and next_batch(spark, f"{tmp_dir}/none") == 0
    upsert_by_key(spark.createDataFrame([(1, "a")], KEYED), f"{tmp_dir}/t", 0)
    with pytest.raises(ValueError, match="columns"):
        upsert_by_key(spark.createDataFrame([(1, "a")], "k bigint, value string"), f"{tmp_dir}/t", 1)


def test_burst_alerts_are_raised_and_withdrawn(spark, tmp_dir):
    day = 86_400
    rows = lambda n, at, first: [(first + i, 1, None, at * day) for i in range(n)]
    batches = [rows(9, 40, 0), rows(9, 40, 0) + rows(9, 41, 100), rows(200, 30, 1000)]
    src = os.path.join(tmp_dir, "src")
    seen = []
    for part in batches:
        spark.createDataFrame(part, "uid bigint, mid bigint, rating int, time bigint").coalesce(1).write.mode("append").parquet(src)
        folders = [os.path.join(tmp_dir, f) for f in ("counts", "alerts", "progress")]
        rs.burst_alerts_stream(table_stream(spark, src, "ratings"), *folders).awaitTermination()
        seen.append(sorted((str(r.day), r.n_ratings, round(r.usual * 28)) for r in rs.read_burst_alerts(spark, folders[1]).collect()))
    assert seen == [
        [("1970-02-10", 9, 0)],
        [("1970-02-10", 9, 0), ("1970-02-11", 9, 9)],
        [("1970-01-31", 200, 0)],  # late rows raise what is usual on the days after theirs
    ]
