"""Hashed text terms as sparse rows, and what text models share to learn from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: From one text to its distinct 32-bit term hashes and their values.
Encoder = Callable[[str], tuple[np.ndarray, np.ndarray]]


class SparseRows(NamedTuple):
    """Terms and values of many texts, with the number of the text that each belongs to."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    size: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the sum of value times the term's weight."""
        return np.bincount(self.row, weights[self.term] * self.value, self.size)

    def spread(self, per_row: np.ndarray, terms: int) -> np.ndarray:
        """Per term, the sum of value times the text's number."""
        return np.bincount(self.term, per_row[self.row] * self.value, terms)

    def numbered(self, known: np.ndarray) -> SparseRows:
        """The entries whose term is in the sorted array ``known``, terms replaced by positions in it."""
        at = np.searchsorted(known, self.term)
        at[at == len(known)] = 0
        hit = known[at] == self.term if len(known) else np.zeros(len(at), bool)
        return SparseRows(self.row[hit], at[hit], self.value[hit], self.size)


def encode_texts(texts: Iterable[str | None], encode: Encoder) -> SparseRows:
    """Sparse rows of some texts; null counts as empty."""
    encoded = [encode(t or "") for t in texts]
    sizes = [len(terms) for terms, _ in encoded]
    return SparseRows(
        np.repeat(np.arange(len(encoded)), sizes),
        np.concatenate([terms for terms, _ in encoded] or [np.empty(0, np.uint32)]),
        np.concatenate([values for _, values in encoded] or [np.empty(0, np.float32)]),
        len(encoded),
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, encode: Encoder, max_rows: int, id_col: str, text_col: str, label_col: str
) -> tuple[SparseRows, np.ndarray]:
    """Encoded texts and labels of about ``max_rows`` labelled documents, chosen by a hash of their id.

    This is all that reaches the driver, so ``max_rows`` bounds the memory of fitting a model.
    Rows without an id or a label are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = [encode(t or "") for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["label"], pa.array([t.astype("<u4").tobytes() for t, _ in encoded], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in encoded], pa.binary())],
                ["label", "terms", "numbers"],
            )

    got = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "_id")  # at most about max_rows small rows
        .select("text", "label")
        .mapInArrow(rows, "label int, terms binary, numbers binary")
        .toArrow()
    )
    terms = [np.frombuffer(t, "<u4") for t in got["terms"].to_pylist()]
    values = [np.frombuffer(v, "<f4") for v in got["numbers"].to_pylist()]
    return encode_texts(range(1, len(terms) + 1), lambda i: (terms[i - 1], values[i - 1])), got["label"].to_numpy()


def supported_terms(rows: SparseRows, min_texts: int) -> np.ndarray:
    """The sorted terms that occur in at least ``min_texts`` texts."""
    terms, texts = np.unique(rows.term, return_counts=True)
    return terms[texts >= min_texts]


def minimise(params: list[np.ndarray], gradient: Callable[[], list[np.ndarray]], steps: int, rate: float) -> None:
    """Change the float arrays ``params`` in place by ``steps`` full-batch Adam steps."""
    mean = [np.zeros_like(p) for p in params]
    square = [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        for p, g, m, s in zip(params, gradient(), mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
