"""Word shingles as 64-bit hashes."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

HASH_SEED = 42


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by spaces, repeats included.

    Fewer words than ``size`` are one shingle; no words give none.
    """
    if len(words) <= size:
        return np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else [], np.uint64)
    joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
