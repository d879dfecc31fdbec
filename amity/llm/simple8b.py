"""Simple-8b coding of integers in 64-bit words.

A word has a 4-bit selector at the top and 60 bits of data: 60 values of 1 bit, 30 of 2 bits and
so on down to one value of 60 bits.  A value that needs more is an escape: its word holds a
position in a list of full 64-bit values.  Values are coded in blocks of ``BLOCK``, so that all
blocks of an array are packed and unpacked together, one array operation per selector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]  # values in a word, by selector
WIDTHS = [60 // n for n in COUNTS]
ESCAPE = len(COUNTS)
_PAD = COUNTS[0]
_PER_WORD = np.array([*COUNTS, 1])


class Packed(NamedTuple):
    words: np.ndarray
    block_starts: np.ndarray  # position of each block's first word
    escapes: np.ndarray
    size: int


def pack(values: np.ndarray) -> Packed:
    """Pack unsigned 64-bit values, always as many into the next word as fit."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + _PAD), np.uint64)
    body = np.zeros(blocks * BLOCK, np.uint64)
    body[: len(values)] = values
    padded[:, :BLOCK] = body.reshape(blocks, BLOCK)
    padded = padded.ravel()

    # the first selector whose width holds a value, then for each selector whether it holds all it needs
    need = np.searchsorted(np.array([(1 << w) - 1 for w in WIDTHS], np.uint64), padded).astype(np.uint8)
    selector = np.full(len(padded), ESCAPE, np.uint8)
    widest, span = need.copy(), 1  # largest need among the next `span` values
    for s in range(ESCAPE - 1, -1, -1):
        while span < COUNTS[s]:
            step = min(span, COUNTS[s] - span)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            span += step
        selector[widest <= s] = s

    ends = np.minimum(np.arange(blocks) * BLOCK + BLOCK, len(values)) + np.arange(blocks) * _PAD
    at = np.arange(blocks) * (BLOCK + _PAD)
    first = np.zeros(len(padded), bool)
    while len(at):
        first[at] = True
        at = at + _PER_WORD[selector[at]]
        at, ends = at[at < ends], ends[at < ends]

    starts = np.flatnonzero(first)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        rows = np.flatnonzero(chosen == s)
        for k in range(count):
            words[rows] |= padded[starts[rows] + k] << np.uint64(k * width)
    big = np.flatnonzero(chosen == ESCAPE)
    words[big] |= np.arange(len(big), dtype=np.uint64)
    return Packed(words, np.searchsorted(starts, np.arange(blocks) * (BLOCK + _PAD)), padded[starts[big]], len(values))


def unpack(packed: Packed) -> np.ndarray:
    """The packed values.  Any run of whole blocks can be unpacked on its own."""
    words, block_starts, escapes, size = packed
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = _PER_WORD[selector]
    at = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(block_starts)), np.diff(np.append(block_starts, len(words))))
    at += block * (BLOCK + _PAD) - at[block_starts][block]
    values = np.zeros(len(block_starts) * (BLOCK + _PAD), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        rows = np.flatnonzero(selector == s)
        for k in range(count):
            values[at[rows] + k] = words[rows] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    big = np.flatnonzero(selector == ESCAPE)
    values[at[big]] = escapes[(words[big] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values.reshape(-1, BLOCK + _PAD)[:, :BLOCK].ravel()[:size]
