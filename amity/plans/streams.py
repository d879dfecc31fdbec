"""Streaming jobs run to completion over a folder of tables.

Each job streams the table's files through its Structured Streaming query until all
of them are processed, then returns the maintained output table.  Output and
progress are kept in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.session import scratch_path
from amity.streaming import friends as fs
from amity.streaming import ratings as rs
from amity.streaming.sources import stored_table_stream


def _ratings_stream(spark: SparkSession, base: str) -> DataFrame:
    return stored_table_stream(spark, base, "ratings")


def streaming_movie_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie rating count and mean, maintained over a rating stream."""
    work = scratch_path(spark, "streaming_movie_rating_stats")
    rs.movie_rating_stats_stream(_ratings_stream(spark, base), f"{work}/out", f"{work}/progress").awaitTermination()
    return rs.read_movie_rating_stats(spark, f"{work}/out")


def streaming_daily_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-day row and rating counts and mean, maintained over a rating stream."""
    work = scratch_path(spark, "streaming_daily_rating_counts")
    rs.daily_rating_counts_stream(_ratings_stream(spark, base), f"{work}/out", f"{work}/progress").awaitTermination()
    return rs.read_daily_rating_counts(spark, f"{work}/out")


def streaming_rating_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The rating stream with verbatim re-deliveries removed, exactly once."""
    work = scratch_path(spark, "streaming_rating_dedup")
    rs.rating_dedup_stream(_ratings_stream(spark, base), f"{work}/out", f"{work}/progress").awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_late_rating_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly event-time window counts, closed after a one-day watermark."""
    work = scratch_path(spark, "streaming_late_rating_windows")
    rs.late_rating_windows_stream(_ratings_stream(spark, base), f"{work}/out", f"{work}/progress").awaitTermination()
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, n_rows bigint, n_rated bigint, avg_rating double"
    ).parquet(f"{work}/out")


def friend_graph_recommendations_stream(spark: SparkSession, base: str) -> DataFrame:
    """Friend recommendations kept current over a stream of friend lines."""
    work = scratch_path(spark, "friend_graph_recommendations_stream")
    stream = stored_table_stream(spark, base, "friend_lists")
    fs.friend_recommendations_stream(stream, f"{work}/lines", f"{work}/out", f"{work}/progress").awaitTermination()
    return fs.read_friend_recommendations(spark, f"{work}/out")


def streaming_rating_burst_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a movie drew far more ratings than usual, judged while ratings stream in."""
    work = scratch_path(spark, "streaming_rating_burst_alerts")
    rs.burst_alerts_stream(_ratings_stream(spark, base), f"{work}/counts", f"{work}/out", f"{work}/progress").awaitTermination()
    return rs.read_burst_alerts(spark, f"{work}/out")
