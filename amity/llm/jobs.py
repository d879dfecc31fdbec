"""Corpus preparation jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.decontaminate import find_test_items
from amity.llm.exact_dedup import exact_duplicates
from amity.llm.license_scan import find_licences, notice_table
from amity.llm.line_dedup import repeated_line_bitmaps, without_repeated_lines
from amity.llm.ordinal_quality import grade_documents, train_quality_model
from amity.llm.simhash_dedup import near_duplicates
from amity.llm.source_mix import mix_sources
from amity.llm.token_files import read_token_files, write_token_files
from amity.llm.toxicity import toxicity_score, train_toxicity_model
from amity.llm.url_rules import judge_urls
from amity.llm.vector_codes import encode_vectors, train_codebooks
from amity.llm.warc import page_records, read_archives, write_archives
from amity.session import cut_lineage, scratch_path

URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are copies of each other apart from white space, and which one stays."""
    return exact_duplicates(table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be crawled by the rules on hosts and paths."""
    return judge_urls(table(spark, base, "pages"), spark.sql(URL_RULES))


def declared_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licences that documents declare, with the passages that do."""
    return find_licences(table(spark, base, "documents"), notice_table(spark))


def quality_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The labelled documents' grades: 0 is junk, 1 usable but toxic, 2 good."""
    usable = F.when(F.col("toxic") > 0, 1).otherwise(2)
    return table(spark, base, "labels").select("doc_id", F.when(F.col("quality") > 0, usable).when(F.col("quality") == 0, 0).alias("grade"))


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is usable at all."""
    docs = table(spark, base, "documents")
    return grade_documents(docs, train_quality_model(docs, quality_ratings(spark, base)))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels no toxicity model sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs = table(spark, base, "documents")
    model = train_toxicity_model(docs, table(spark, base, "labels").filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix with weights 5, 2 and 1 takes of every document."""
    return mix_sources(table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return find_test_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles are linked within two bits."""
    groups = near_duplicates(table(spark, base, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_index(docs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json", end_id: int = 2) -> DataFrame:
    """Write the documents' token files and read back where each document is and a checksum of its ids."""
    definition = Path(os.environ["TOKENIZER_DIR"], tokenizer_file).read_text(encoding="utf-8")
    folder = scratch_path(docs.sparkSession, "token-files")
    files = write_token_files(docs, folder, definition, end_id)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the token files."""
    return token_index(table(spark, base, "documents"))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and read back what became of every page."""
    folder = scratch_path(spark, "archives")
    records = read_archives(write_archives(page_records(table(spark, base, "pages")), folder), folder)
    return records.select(
        "page_id",
        F.coalesce(F.length("payload"), "full_length").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "full_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines every document loses because other documents hold them too, and the digest of what is left."""
    docs = table(spark, base, "documents")
    kept = without_repeated_lines(docs, repeated_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the squared error of each and of all with its label."""
    vectors = table(spark, base, "embeddings")
    codebooks = train_codebooks(vectors)
    coded = cut_lineage(encode_vectors(vectors, codebooks, keep=("label",)))
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
