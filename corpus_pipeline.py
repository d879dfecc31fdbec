"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Every stage takes all documents that the one before it kept.  Its result is written as Parquet
to the shared checkpoint folder and read again, so a later failure never repeats earlier stages'
work within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import jobs
from amity.llm.decontaminate import without_test_items
from amity.llm.ordinal_quality import expected_grade_and_tail, train_quality_model
from amity.llm.simhash_dedup import near_duplicates
from amity.llm.source_mix import mixed_documents
from amity.session import scratch_path, unused_name, with_row_keys


def keep_usable(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are probably junk, by a model of the labelled ones among them.

    Null texts are judged as empty ones; null ids and repeated rows are judged like all others.
    """
    model = train_quality_model(docs, jobs.quality_ratings(spark, base))
    return docs.filter(expected_grade_and_tail(docs["text"], model)["tail"] >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Exactly one row of a group stays, also if ids are repeated or null.  Empty texts are one group.
    """
    row = unused_name(docs, "_row")
    keyed = with_row_keys(docs, row)
    groups = near_duplicates(keyed, shingle_words=3, max_bits=2, id_col=row).withColumnRenamed("doc_id", row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = keyed.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    surplus = keyed.select(row).join(kept, row, "left_anti")
    return keyed.join(surplus, row, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts hold none; null ids and repeated rows are judged like all others.
    """
    return without_test_items(docs, jobs.table(spark, base, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat, cut or leave out documents so that every source has its share of the words.

    Documents without words go.  A null source is a source of its own.  Every row has its own share,
    also if ids are repeated or null.
    """
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the token files and return where each document is in them.

    Null and empty texts consist of the end id.  Null ids come first; repeated rows are all written.
    """
    return jobs.token_index(docs)


STAGES = [
    ("quality classifier", keep_usable),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables; returns the last one's result."""
    docs = jobs.table(spark, base, "documents")
    folder = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
