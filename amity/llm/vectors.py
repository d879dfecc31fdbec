"""Embedding vectors as whole numbers, whose products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger components would not fit the exact arithmetic of 64-bit numbers.
LARGEST = 2.0**15


def usable_vector(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers of less than ``LARGEST`` in size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < LARGEST), F.lit(False))


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """A row of ``floor(scale * x)`` for each vector; all must have ``width`` components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(-1, width)
