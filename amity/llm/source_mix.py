"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix consists of blocks with an equal number of words.  Sources receive blocks one after the
other, each going to the highest quotient of target and 1, 3, 5, ...; a source's blocks go to its
shards in the same way.  Within a shard the documents stand in a seeded random order, and the mix
takes the first blocks of it, starting over when it needs more than there are.

Shards are cut by size, so a source with a third of all documents is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.relational import dense_sorted_index
from amity.session import cut_lineage, unused_name, with_row_keys

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 22
SHARD_DOCS = 1 << 12
SEED = 42
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: the words that the mix should take of each.

    Sources in code-point order, null last, have the given weights in turn and share ``share``
    times all words.  No target exceeds ``limit`` times the source's size; what is above is
    shared again by weight among the others.
    """
    named = sources.filter("source IS NOT NULL")
    numbers = dense_sorted_index(named, "source", "n").unionByName(
        named.agg(F.count(F.lit(1)).cast("int").alias("n")).select(F.lit(None).cast("string").alias("source"), "n")
    )
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("n") % len(weights) + 1)
    weighed = cut_lineage(
        sources.join(numbers.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(*sources.columns, turn.alias("weight"))
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    full, level = F.col("source_size") * limit, 0.0
    while True:
        reached = full <= F.col("weight") * level
        taken, open_weight = weighed.agg(
            F.sum(F.when(reached, full).otherwise(0.0)), F.sum(F.when(reached, 0.0).otherwise(F.col("weight")))
        ).first()
        raised = (share * total - taken) / open_weight if open_weight else level
        if raised <= level:
            return weighed.withColumn("target", F.least(full, F.col("weight") * level)).drop("weight")
        level = raised


def apportion(parties: DataFrame, group: Sequence[str], votes: Column, seats: Column, order: Sequence[str]) -> DataFrame:
    """Add ``quota``, the seats of each party when its group's ``seats`` go to the highest quotients.

    A party's quotients are its votes divided by 1, 3, 5, ...; equal quotients go by ``order``.
    Most seats follow directly: with n parties and V votes, divisors V / (seats - n/2) and
    V / (seats + n/2) bound what a party can get from below and above.  Only the few seats between
    the bounds are ranked.
    """
    everyone = Window.partitionBy(*group)
    bounded = (
        parties.withColumn("_votes", votes.cast("double")).withColumn("_seats", seats)
        .withColumn("_half", F.count(F.lit(1)).over(everyone) / 2).withColumn("_per_seat", F.sum("_votes").over(everyone))
        .withColumn("_per_seat", F.when(F.col("_per_seat") > 0, F.col("_votes") / F.col("_per_seat")).otherwise(0.0))
        .withColumn("_sure", F.greatest(F.ceil(F.col("_per_seat") * (F.col("_seats") - F.col("_half")) - 0.5), F.lit(0)))
        .withColumn("_most", F.greatest(F.floor(F.col("_per_seat") * (F.col("_seats") + F.col("_half")) + 0.5), F.col("_sure")))
        .withColumn("_left", F.col("_seats") - F.sum("_sure").over(everyone))
    )
    by_quotient = Window.partitionBy(*group).orderBy(F.desc("_quotient"), *order)
    open_seats = F.sequence(F.col("_sure"), F.col("_most"))  # the first stands for the seats that are sure
    ranked = (
        bounded.withColumn("_seat", F.explode(open_seats))
        .withColumn("_quotient", F.when(F.col("_seat") > F.col("_sure"), F.col("_votes") / (2 * F.col("_seat") - 1)))
        .withColumn("_rank", F.when(F.col("_quotient").isNotNull(), F.row_number().over(by_quotient)))
        .filter("_rank IS NULL OR _rank <= _left")
    )
    return ranked.groupBy(*parties.columns).agg(F.max("_seat").alias("quota"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: Sequence[str] = (),
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: ``doc_id``, ``size`` (words of the text), ``source_size``,
    ``target`` (both of its source) and ``taken``.  ``taken`` is at most ``limit`` times the size;
    above the size, the document is taken again from its start.  See ``source_targets`` for the
    targets; a source's taken words differ from its target by a block or so.

    Null texts have no words, and a null source is a source of its own.  The order within a shard
    follows from the ids, so reruns agree; rows with equal or null ids share a place in it by
    their size.  Columns named in ``keep``, such as a row key, are added to the result and settle the
    order of rows that are equal otherwise.  Other columns are not read; an empty table gives an
    empty result.
    """
    sizes = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            *keep,
        )
    )
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.ceil(F.sum("size") / SHARD_WORDS), F.ceil(F.count(F.lit(1)) / SHARD_DOCS)).alias("shards"),
    )
    targets = source_targets(cut_lineage(sources), weights, share, limit)
    seats = F.round(F.sum("target").over(Window.partitionBy("all")) / BLOCK_WORDS).cast("bigint")
    targets = cut_lineage(
        apportion(targets.withColumn("all", F.lit(0)), ["all"], F.col("target"), seats, ["source"])
        .withColumnRenamed("quota", "blocks").drop("all")
    )

    order = F.xxhash64(F.lit(SEED), F.col("doc_id").cast("string"))
    placed = cut_lineage(
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(SEED + 1), order), F.col("shards"))).withColumn("order", order)
        .drop("_source", "shards")
    )
    shards = placed.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("words"))
    quotas = apportion(shards, ["source"], F.col("words"), F.col("blocks"), ["shard"]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "words", "quota"
    )
    until = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum("size").over(until) - F.col("size")
    ahead = F.least(F.col("quota") * BLOCK_WORDS, F.col("words") * limit) - F.col("start")
    taken = F.aggregate(
        F.sequence(F.lit(0), F.lit(int(-(-limit // 1)))), F.lit(0.0),
        lambda sum_, again: sum_ + F.greatest(F.least(ahead - again * F.col("words"), F.col("size")), F.lit(0)),
    )
    return (
        placed.withColumn("start", start)
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .select("doc_id", "size", "source_size", "target", F.least(taken, F.col("size") * limit).cast("bigint").alias("taken"), *keep)
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", **columns: str) -> DataFrame:
    """The documents as the mix takes them, with all their columns.

    A document appears once for every time that the mix reads it.  The last reading may stop
    early; its text then ends after the taken words.  Documents that the mix does not take go.
    Every row has its own share, also if ids are repeated or null.  ``columns`` are those of
    ``mix_sources``.
    """
    row, size, taken, reading = (unused_name(docs, name) for name in ("_row", "_size", "_taken", "_reading"))
    keyed = with_row_keys(docs, row)
    mix = mix_sources(keyed, text_col=text_col, keep=[row], **columns)
    per_row = mix.select(row, F.col("size").alias(size), F.col("taken").alias(taken))
    readings = F.sequence(F.lit(1), F.ceil(F.col(taken) / F.col(size)).cast("int"))
    words = F.least(F.col(taken) - (F.col(reading) - 1) * F.col(size), F.col(size)).cast("int")
    pieces = F.split(text_col, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # words with the white space after them
    leading = F.when(F.col(text_col).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.when(words < F.col(size), F.array_join(F.slice(pieces, 1, words + leading), "")).otherwise(F.col(text_col))
    return (
        keyed.join(per_row.filter(F.col(taken) > 0), row)
        .withColumn(reading, F.explode(readings))
        .withColumn(text_col, cut)
        .select(*docs.columns)
    )
