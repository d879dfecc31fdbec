"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight of its own and a short vector; the products of the vectors weigh each
pair of terms that meet in a text.  So an insult next to the name of a group can count for more
than both alone, which a sum of term weights cannot express.

A text's terms are its distinct words, in lower case and without punctuation, and the beginnings
of longer words, which stand for all inflected forms.
"""

from __future__ import annotations

import string
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.hashed_terms import SparseRows, encode_texts, labelled_sample, minimise, sigmoid, supported_terms

_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
STEM_BYTES = (4, 5)


def toxicity_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct words and word beginnings, each with value 1."""
    words = set(text.lower().encode("utf-8", "replace").translate(_SPACED).split())
    terms = set(map(crc32, words))
    for n in STEM_BYTES:
        terms |= {crc32(w, n) for w in {w[:n] for w in words if len(w) > n}}
    return np.fromiter(terms, np.uint32, len(terms)), np.ones(len(terms), np.float32)


class FactorizationMachine(NamedTuple):
    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray  # one row per factor

    def logits(self, x: SparseRows) -> np.ndarray:
        """Bias, term weights and half of (squared sum - sum of squares) per factor; ``x`` has numbered terms."""
        pairs = sum(x.sums(v) ** 2 - x.sums(v * v) for v in self.factors)
        return self.bias[0] + x.sums(self.weights) + 0.5 * pairs

    def scores(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self.logits(rows.numbered(self.terms)))


def fit_machine(
    rows: SparseRows, toxic: np.ndarray, min_texts: int = 3, factors: int = 4, steps: int = 150, penalty: float = 0.08, seed: int = 7
) -> FactorizationMachine:
    """Logistic loss with an absolute penalty, started from small seeded random factors.

    The penalty holds terms near zero that only a few texts support, such as the words of one
    toxic text that was copied several times.  It shrinks with the square root of the number of
    texts, as chance does.
    """
    shrink = penalty / max(1, len(toxic)) ** 0.5
    terms = supported_terms(rows, min_texts)
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    x = rows.numbered(terms)
    # a weight whose first gradient is well below the penalty would only hover around zero;
    # the term's factors are learned all the same, as it may count next to others only
    telling = np.abs(x.spread((share - toxic) / max(1, len(toxic)), len(terms))) > shrink / 2
    start = np.random.default_rng(seed).normal(0, 0.01, (factors, len(terms)))
    model = FactorizationMachine(terms, np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), start)

    def gradient() -> list[np.ndarray]:
        error = (sigmoid(model.logits(x)) - toxic) / max(1, len(toxic))
        by_term = x.spread(error, len(terms))
        by_factor = np.array([x.spread(error * x.sums(v), len(terms)) - v * by_term for v in model.factors]).reshape(start.shape)
        return [error.sum(keepdims=True), telling * (by_term + shrink * np.sign(model.weights)), by_factor + shrink * np.sign(model.factors)]

    minimise([model.bias, model.weights, model.factors], gradient, steps, 0.03)
    return model


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> FactorizationMachine:
    """Fit the machine to about ``sample_rows`` labelled documents, whole texts; labels above 0 count as toxic.

    Null texts count as empty.  Rows without an id or a label are left out, and a repeated document
    counts every time.  Without any label every text gets the same score.
    """
    rows, given = labelled_sample(docs, labels, toxicity_terms, sample_rows, id_col, text_col, label_col)
    return fit_machine(rows, (given > 0).astype(float))


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """The probability, 0 to 1, that the whole text is toxic.

    Null and empty texts have no terms and get the score of the model's bias alone.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(encode_texts(texts, toxicity_terms)))

    return score(text)
