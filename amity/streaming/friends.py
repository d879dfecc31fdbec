"""Friend recommendations kept current while friend lines arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.operators.graph import friend_edges, recommend_friends, recommend_friends_for
from amity.session import cut_lineage
from amity.sources.tables import friend_entries, parse_friend_lists
from amity.streaming.keyed_table import read_keyed_table, upsert_by_key


def friend_recommendations_stream(
    stream: DataFrame, lines_table: str, output: str, checkpoint: str, k: int = 10, once: bool = True
) -> StreamingQuery:
    """Maintain the top-``k`` recommendations of every user as friend lines arrive.

    All lines are kept in ``lines_table`` (written per batch, so a replayed batch rewrites the
    same rows; repeated lines do not change a friend set).  Only users whose result can change are recomputed:
    the owners of new lines and every member of those owners' friend sets.  Only the
    friend lines that matter to them are grouped into sets: their own lines and the
    lines of every user who lists one of them; the rest of the table is only scanned.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(lines_table)
        lines = spark.read.parquet(lines_table).select("user_id", "friends")
        if batch_id == 0:
            # nothing was maintained before: compute every user's result in one pass
            upsert_by_key(recommend_friends(cut_lineage(parse_friend_lists(lines)), k), output, batch_id)
            return
        owners = batch.select("user_id").distinct()
        owner_sets = parse_friend_lists(lines.join(owners, "user_id", "left_semi"))
        members = friend_edges(owner_sets).select(F.col("friend_id").alias("user_id"))
        affected = owners.unionByName(members).distinct().persist()
        holders = friend_entries(lines).join(
            affected.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi"
        ).select("user_id")
        needed = holders.unionByName(affected).distinct()
        sets = parse_friend_lists(lines.join(needed, "user_id", "left_semi"))
        upsert_by_key(recommend_friends_for(sets, affected, k), output, batch_id)
        affected.unpersist()

    writer = stream.writeStream.outputMode("append").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_friend_recommendations(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed_table(spark, output, ["user_id"], "user_id bigint, recommendations array<bigint>")
