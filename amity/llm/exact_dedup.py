"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition is reduced to a run: its distinct text digests in sorted order, each
with the best row to keep and the number of copies.  The runs then merge in rounds.  In one
round a task takes the runs of up to ``FAN_IN`` partners, but only the part of the digest
range that it will own in the end, so the runs keep their size while the work of a digest
narrows down to one owner.  Copies collapse in every round, the first one before any
exchange, so a text with billions of copies never sends more than one entry per run.

Spark sorts what a task takes over, on disk if need be; merging it is one pass over the sorted
entries that remembers a single entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.session import cut_lineage

FAN_IN = 16
BLANKS = r"[\x20\x09-\x0D]+"
_RUN = "digest binary, chars int, id bigint, row bigint, copies bigint"


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries in sorted order, the first of every digest, with all copies counted.

    The last entry of a batch waits for the next one, where its digest may go on.
    """
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries = pa.concat_batches([waiting, batch]) if waiting else batch
        digests = np.frombuffer(b"".join(entries["digest"].to_pylist()), "V32")
        starts = np.flatnonzero(np.append(True, digests[1:] != digests[:-1]))
        copies = np.add.reduceat(entries["copies"].to_numpy(), starts)
        firsts = entries.take(pa.array(starts))
        merged = pa.record_batch([*firsts.columns[:-1], pa.array(copies, pa.int64())], schema=batch.schema)
        waiting = merged.slice(len(starts) - 1)
        yield merged.slice(0, len(starts) - 1)
    if waiting:
        yield waiting


def merged_run(entries: DataFrame) -> DataFrame:
    """Every partition of ``entries`` as one run: sorted, best entry first, one entry per digest."""
    best_first = [F.asc("digest"), F.desc("chars"), F.asc_nulls_last("id"), F.asc("row")]
    return entries.sortWithinPartitions(*best_first).mapInArrow(merge_sorted, _RUN)


def survivors(entries: DataFrame, partitions: int) -> DataFrame:
    """One row per digest with the entry to keep, by merging runs in rounds.

    ``entries`` has the columns of a run.  Digits of the owner's number replace the digits
    of the holder's number one by one; after the last round every digest is with its owner.
    """
    rounds = max(1, math.ceil(math.log(max(2, partitions), FAN_IN)))
    fan = max(2, math.ceil(partitions ** (1 / rounds)))
    runs = merged_run(entries)
    owner = F.pmod(F.xxhash64("digest"), F.lit(fan**rounds))
    for r in range(rounds):
        holder = F.pmod(F.spark_partition_id(), F.lit(fan**rounds))
        digit = F.floor(owner / fan**r) % fan - F.floor(holder / fan**r) % fan
        dealt = runs.withColumn("next", (holder + digit * fan**r).cast("int")).repartitionById(fan**rounds, F.col("next"))
        runs = merged_run(dealt.drop("next"))
    return runs


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal apart from ASCII white space.

    Of each group the row with the most characters stays, then the one with the smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (hex digest of the text without white space).

    Null texts count as empty, and all empty texts form one group.  Rows with a null id sort
    after all others.  If a row is repeated with the same id, one of its copies stays.  Other
    columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.unhex(F.sha2(without_blanks(F.col(text_col)), 256)).alias("digest"),
            F.length(text).alias("chars"),
            F.col(id_col).cast("bigint").alias("id"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = survivors(rows.withColumn("copies", F.lit(1).cast("bigint")), partitions).select(
        "digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size")
    )
    return rows.join(best, "digest").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
