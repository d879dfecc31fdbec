"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: every grade above the lowest has its own threshold, and all share one
set of weights over hashed terms, so ``P(grade >= k) = sigmoid(score - threshold_k)``.  It gives
an expected grade for ranking and a tail probability for selection.

A text's terms are its words, their shapes (letter case, digits, punctuation and length) and one
term for words that repeat the word before them, each valued by its share of the text.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.hashed_terms import SparseRows, encode_texts, labelled_sample, minimise, sigmoid, supported_terms

TEXTS_AT_ONCE = 500  # whose terms a task holds in memory
#: Bytes to shapes: letters by case, digits as 0, white space and punctuation as they are.
_SHAPES = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b > 127 else b for b in range(256)
)


def quality_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and shares of a text's words, word shapes and immediate repetitions."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    repeats = sum(map(eq, words, words[1:]))
    shapes, content = Counter(raw.translate(_SHAPES).split()), Counter(raw.lower().split())
    terms = [crc32(s, 1) for s in shapes] + [crc32(w) for w in content] + [1]
    counts = [*shapes.values(), *content.values(), repeats]
    return np.array(terms, np.uint32), np.array(counts, np.float32) / max(1, len(words))


class OrdinalModel(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Per text, the probabilities of grade 1 or more, 2 or more, and so on."""
        score = rows.numbered(self.terms).sums(self.weights)
        return sigmoid(score[:, None] - self.thresholds)


def fit_ordinal(rows: SparseRows, grades: np.ndarray, min_texts: int = 5, steps: int = 300, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood for grades 0, 1, ... with weight decay; thresholds stay in order."""
    terms = supported_terms(rows, min_texts)
    x = rows.numbered(terms)
    top = int(grades.max(initial=1))
    share = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(share / (1 - share))
    weights, first, gaps = np.zeros(len(terms)), start[:1].copy(), np.log(np.maximum(np.diff(start), 1e-3))
    n = np.arange(len(grades))

    def gradient() -> list[np.ndarray]:
        cuts = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        above = np.column_stack([np.ones(len(grades)), sigmoid(x.sums(weights)[:, None] - cuts), np.zeros(len(grades))])
        slope = above * (1 - above)
        likely = np.maximum(above[n, grades] - above[n, grades + 1], 1e-12)
        by_score = -(slope[n, grades] - slope[n, grades + 1]) / likely / max(1, len(grades))
        by_cut = np.array([
            np.sum(((grades == k) * slope[:, k] - (grades == k - 1) * slope[:, k]) / likely) for k in range(1, top + 1)
        ]) / max(1, len(grades))
        after = np.cumsum(by_cut[::-1])[::-1]
        return [x.spread(by_score, len(terms)) + decay * weights, after[:1], after[1:] * np.exp(gaps)]

    minimise([weights, first, gaps], gradient, steps, 0.3)
    return OrdinalModel(terms, weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))]))


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade"
) -> OrdinalModel:
    """Fit the model to about ``sample_rows`` rated documents, whole texts.

    Grades are 0, 1, ...; negative ones count as 0.  Without any rating every text gets the same score.
    """
    grades = ratings.withColumn(grade_col, F.greatest(F.col(grade_col), F.lit(0) * F.col(grade_col)))
    rows, given = labelled_sample(docs, grades, quality_terms, sample_rows, id_col, text_col, grade_col)
    return fit_ordinal(rows, given)


def expected_grade_and_tail(text: Column, model: OrdinalModel, at_least: int = 1) -> Column:
    """A struct of ``expected_grade`` and ``tail``, the probability of grade ``at_least`` or better.

    Scores whole texts; null counts as empty.
    """

    @F.pandas_udf("expected_grade double, tail double")
    def score(texts: pd.Series) -> pd.DataFrame:
        starts = range(0, max(1, len(texts)), TEXTS_AT_ONCE)
        tails = np.concatenate([model.tails(encode_texts(texts.iloc[at : at + TEXTS_AT_ONCE], quality_terms)) for at in starts])
        tail = tails[:, at_least - 1] if at_least <= tails.shape[1] else np.zeros(len(tails))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail": tail})

    return score(text)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, at_least: int = 1, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``expected_grade``, ``tail`` and ``selected``.

    A document is selected if it has grade ``at_least`` or better with a probability of at least
    ``threshold``.  Null texts count as empty; null ids and repeated rows are kept as they are;
    other columns are not read.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), expected_grade_and_tail(F.col(text_col), model, at_least).alias("grade"))
    return scored.select("doc_id", "grade.expected_grade", "grade.tail").withColumn("selected", F.col("tail") >= threshold)
