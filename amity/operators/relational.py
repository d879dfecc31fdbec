"""Generic relational building blocks: cogroup, per-group top-k, dense sorted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import cut_lineage


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """One row per key found in either input, with the bag of each side's rows.

    Each bag is an array of structs holding the full input row.  A side with no row
    for a key gives an empty array, never null; null keys of the two inputs stay apart,
    as in a full outer join.  A bag is one value, so a key's bag must fit in one task's
    memory: for very hot keys prefer the long (joined) form.  The order within a bag is open.
    """
    lbag = left.groupBy(key).agg(F.collect_list(F.struct(*left.columns)).alias(left_name))
    rbag = right.groupBy(key).agg(F.collect_list(F.struct(*right.columns)).alias(right_name))
    lk = lbag.withColumnRenamed(key, "_lk")
    rk = rbag.withColumnRenamed(key, "_rk")
    joined = lk.join(rk, F.col("_lk") == F.col("_rk"), "full_outer")
    empty_l = F.array().cast(lbag.schema[left_name].dataType)
    empty_r = F.array().cast(rbag.schema[right_name].dataType)
    return joined.select(
        F.coalesce("_lk", "_rk").alias(key),
        F.coalesce(F.col(left_name), empty_l).alias(left_name),
        F.coalesce(F.col(right_name), empty_r).alias(right_name),
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order_by``, numbered from 1.

    Spark plans this with a partial group limit before the shuffle, so a hot group
    sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def ordered_collect(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, alias: str) -> DataFrame:
    """Collect ``value`` per group into an array sorted by ``order_by`` (ties by value)."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.col(value).alias("_v"))
    return df.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_v"]).alias(alias)
    )


def dense_sorted_index(df: DataFrame, col: str, index_col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... in ascending order.

    The values are range-partitioned and sorted inside each partition; the
    partition sizes (one small row per partition) give each partition's offset.
    No step holds more than one partition, unlike a global window.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.select(col).distinct()
        .repartitionByRange(n, col)
        .sortWithinPartitions(col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        col, (F.coalesce("_off", F.lit(0)) + F.col("_pos")).cast("int").alias(index_col)
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], min_count: int = 2) -> DataFrame:
    """(keys..., n) for key combinations that occur at least ``min_count`` times."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
