"""Structured Streaming jobs over a stream of rating rows.

Every job takes the stream, an output folder and a checkpoint folder.  Progress and
operator state live in the checkpoint folder, so stopping and restarting a job with
the same folders resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.streaming.keyed_table import BATCH, read_keyed_table, upsert_by_key


ALERT_LEAST = 5
ALERT_TIMES_USUAL = 3
USUAL_DAYS = 28


def _utc_day(time: str) -> Column:
    """The calendar day in UTC of epoch seconds, by arithmetic, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(time) / 86400).cast("int"))


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def movie_rating_stats_stream(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep (mid, n_ratings, sum_rating) current in a keyed table.

    The running count and sum per movie are Spark state; each micro-batch emits the
    movies it changed (update mode) and replaces their rows in the table.
    """
    agg = stream.filter(F.col("rating").isNotNull()).groupBy("mid").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_by_key(batch, output, batch_id)
    )
    return _start(writer, checkpoint, once)


def read_movie_rating_stats(spark: SparkSession, output: str) -> DataFrame:
    t = read_keyed_table(spark, output, ["mid"], "mid bigint, n_ratings bigint, sum_rating bigint")
    return t.filter(F.col("n_ratings") > 0).select(
        "mid", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")
    )


def daily_rating_counts_stream(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per-UTC-day counts current: all rows, rated rows and their rating sum.

    There is no watermark: a row counts in its own day however late it arrives, and
    the state is one small row per day.
    """
    agg = stream.filter(F.col("time").isNotNull()).groupBy(_utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.sum("rating").alias("sum_rating")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_by_key(batch, output, batch_id)
    )
    return _start(writer, checkpoint, once)


def read_daily_rating_counts(spark: SparkSession, output: str) -> DataFrame:
    t = read_keyed_table(spark, output, ["day"], "day date, n_rows bigint, n_rated bigint, sum_rating bigint")
    return t.select(
        "day", "n_rows", "n_rated",
        F.when(F.col("n_rated") > 0, F.col("sum_rating") / F.col("n_rated")).alias("avg_rating"),
    )


def rating_dedup_stream(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each distinct delivery (uid, mid, rating, time) once to a Parquet folder.

    Copies are recognized however late they come, so the state holds every distinct
    delivery seen; the file sink's commit log makes the output exactly-once.
    """
    distinct = stream.dropDuplicates(["uid", "mid", "rating", "time"])
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, once)


def late_rating_windows_stream(stream: DataFrame, output: str, checkpoint: str, once: bool = True,
                               window: str = "1 hour", watermark: str = "1 day") -> StreamingQuery:
    """Count ratings per event-time window, finalized once the watermark passes the window.

    Rows later than the watermark are dropped; each window is written once, when closed.
    """
    ts = stream.filter(F.col("time").isNotNull()).withColumn("event_time", F.timestamp_seconds("time"))
    agg = ts.withWatermark("event_time", watermark).groupBy(F.window("event_time", window)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "n_rows", "n_rated", "avg_rating",
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, once)


def burst_alerts_stream(stream: DataFrame, counts: str, alerts: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep a table of the days on which a movie draws far more ratings than usual.

    Each micro-batch's rows are kept beside the table ``counts``, in ``<counts>_rows``, and the movies'
    days that it brings rows for are counted again from there, repeated rows aside; so no state grows
    in memory, and a replayed batch writes the same again.  The new numbers go to ``counts``, and the
    changed movies' days are judged again: a late row can raise an alert for its day, or withdraw a
    later one by raising what is usual.
    """
    rows = stream.filter(F.col("time").isNotNull()).select("uid", "mid", "rating", "time", _utc_day("time").alias("day"))
    kept = f"{counts}_rows"

    def judge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, kept, batch_id)
        stored = batch.sparkSession.read.schema(f"uid bigint, mid bigint, rating int, time bigint, day date, {BATCH} bigint").parquet(kept)
        if batch_id > 0:
            now = stored.filter(F.col(BATCH) == batch_id).select("mid", "day").distinct()
            stored = stored.join(now, ["mid", "day"], "left_semi")
        distinct = stored.select("uid", "mid", "rating", "time", "day").distinct()
        changed = distinct.groupBy("mid", "day").agg(F.count(F.lit(1)).alias("n_ratings")).persist()
        upsert_by_key(changed, counts, batch_id)
        table = read_keyed_table(batch.sparkSession, counts, ["mid", "day"], "mid bigint, day date, n_ratings bigint")
        days = table.join(changed.select("mid").distinct(), "mid", "left_semi")
        before = Window.partitionBy("mid").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
        judged = days.withColumn("earlier", F.coalesce(F.sum("n_ratings").over(before), F.lit(0))).filter(F.col("n_ratings") >= ALERT_LEAST)
        upsert_by_key(judged.select(
            "mid", "day", "n_ratings", (F.col("earlier") / USUAL_DAYS).alias("usual"),
            (F.col("n_ratings") * USUAL_DAYS >= F.col("earlier") * ALERT_TIMES_USUAL).alias("raised"),
        ), alerts, batch_id)
        changed.unpersist()

    return _start(rows.writeStream.outputMode("append").foreachBatch(judge), checkpoint, once)


def read_burst_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """(mid, day, n_ratings, usual): the alerts that stand; ``usual`` is the mean of the 28 days before."""
    table = read_keyed_table(spark, alerts, ["mid", "day"], "mid bigint, day date, n_ratings bigint, usual double, raised boolean")
    return table.filter("raised").drop("raised")
