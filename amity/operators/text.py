"""Bag-of-words text features: tokens, a sorted vocabulary, binary term sets and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.parsing import whitespace_tokens
from amity.functions.vectors import sparse_vector
from amity.operators.relational import dense_sorted_index


def document_terms(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, term): each distinct whitespace-separated token of each document row once."""
    return docs.select(id_col, F.explode(F.array_distinct(whitespace_tokens("text"))).alias("term"))


def build_vocabulary(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(term, term_index): every distinct token, numbered from 0 in code-point order."""
    return dense_sorted_index(document_terms(docs, id_col).select("term"), "term", "term_index")


def binary_bag_of_words(docs: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, label, term_indices): the sorted distinct vocabulary indices of each document.

    Tokens outside the vocabulary are ignored; a document with none gets an empty array.
    """
    terms = document_terms(docs, id_col).join(vocabulary, "term")
    sets = terms.groupBy(id_col).agg(F.array_sort(F.collect_list("term_index")).alias("term_indices"))
    return docs.select(id_col, "label").join(sets, id_col, "left").select(
        id_col, "label", F.coalesce("term_indices", F.array().cast("array<int>")).alias("term_indices")
    )


def term_set_vectors(bags: DataFrame, size: int) -> DataFrame:
    """Replace ``term_indices`` with a binary sparse ``features`` vector of length ``size``."""
    ones = F.array_repeat(F.lit(1.0), F.size("term_indices"))
    return bags.withColumn("features", sparse_vector(F.col("term_indices"), ones, size)).drop("term_indices")
