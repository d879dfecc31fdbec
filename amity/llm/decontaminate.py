"""Test items found inside training documents by size-partitioned MinHash containment search.

A short item and a long document have a tiny Jaccard similarity even if the document holds the
whole item, so plain MinHash misses it.  Here items are grouped by their number of shingles, and
each group looks at documents through windows twice as long as its largest item.  A window's
signature has one minimum per bin of the hash range, with so many bins that a shared shingle is
nearly always the minimum of its own.  A document becomes a candidate when a window and an item
have an equal minimum, and is then verified by the exact share of the item's shingles it holds.

Signatures are evaluated where they can matter: a window's minimum is only looked up in the bins
where the document has a shingle that is some item's minimum.

An item with fewer words than a shingle is looked up as a whole among the document's runs of as many
words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.shingles import shingle_hashes
from amity.session import cut_lineage

SHINGLE_WORDS = 5
ITEMS_PER_PASS = 20_000
#: Bins for each shingle of a window; 1 - exp(-1/4) of the shared shingles at most lose their bin.
BINS_PER_SHINGLE = 4
MISS_RATE = 1e-6

_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def text_words(text: str) -> list[bytes]:
    """The words of a text, in lower case and without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_SPACED).split()


class SizeClass(NamedTuple):
    """Items of ``half`` / 2 to ``half`` shingles, hashed ``len(factors)`` times."""

    half: int
    shift: int  # from a hash to its bin
    factors: list[int]  # odd numbers, each a new order of the hashes
    minima: list[np.ndarray]  # per factor the items' bin minima, sorted
    owners: list[np.ndarray]  # the item of each minimum


class TestItems(NamedTuple):
    ids: list
    shingles: list[np.ndarray]
    classes: list[SizeClass]
    short: dict[int, dict[int, list]]  # by number of words and hash, the ids of items shorter than a shingle

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a bin minimum with a window of the document."""
        found: set[int] = set()
        for c in self.classes:
            for factor, minima, owners in zip(c.factors, c.minima, c.owners):
                mixed = hashes * np.uint64(factor)
                at = np.searchsorted(minima, mixed)
                at[at == len(minima)] = 0
                for pos in np.flatnonzero(minima[at] == mixed):
                    start = pos // c.half * c.half
                    rival = mixed[max(0, start - c.half) : start + 2 * c.half]
                    rival = np.flatnonzero(((rival ^ mixed[pos]) >> np.uint64(c.shift) == 0) & (rival < mixed[pos])) + max(0, start - c.half)
                    if not (rival < start + c.half).any() or not (rival >= start).any():  # least in one of its two windows
                        found.update(owners[minima == mixed[pos]].tolist())
        return found

    def contained_in(self, text: str, threshold: float) -> list[tuple]:
        """Items of whose distinct shingles the text holds at least ``threshold``, with the share."""
        words = text_words(text)
        found = []
        for size, items in self.short.items():
            if len(words) >= size:
                found += [(i, 1.0) for h in items.keys() & set(shingle_hashes(words, size).tolist()) for i in items[h]]
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words, SHINGLE_WORDS)
            shares = [(self.ids[i], float(np.isin(self.shingles[i], hashes).mean())) for i in sorted(self.candidates(hashes))]
            found += [(i, share) for i, share in shares if share >= threshold]
        return found


def index_items(items: list[tuple[int | None, str | None]], threshold: float) -> TestItems:
    """Bin minima of (id, text) items by size class; items without words are left out."""
    kept, classes = [], []
    short: dict[int, dict[int, list]] = {}
    for i, text in items:
        words = text_words(text or "")
        if len(words) >= SHINGLE_WORDS:
            kept.append((i, np.unique(shingle_hashes(words, SHINGLE_WORDS))))
        elif words:
            short.setdefault(len(words), {}).setdefault(int(shingle_hashes(words, len(words))[0]), []).append(i)
    sizes = np.array([len(s) for _, s in kept])
    for level in sorted({int(n).bit_length() for n in sizes}):
        members = np.flatnonzero((sizes >= 1 << (level - 1)) & (sizes < 1 << level))
        half = 1 << level
        shift = 64 - int(math.log2(2 * half * BINS_PER_SHINGLE))
        shared = math.ceil(threshold * sizes[members].min())
        lost = 1 - math.exp(-1 / BINS_PER_SHINGLE)
        times = max(1, math.ceil(math.log(MISS_RATE) / math.log(lost) / max(1, shared)))
        factors = [2 * f + 1 for f in np.random.default_rng(level).integers(1 << 60, 1 << 62, times).tolist()]
        minima, owners = [], []
        for factor in factors:
            least, owner = [], []
            for m in members:
                mixed = np.sort(kept[m][1] * np.uint64(factor))
                bins = mixed >> np.uint64(shift)
                first = mixed[np.append(True, bins[1:] != bins[:-1])]
                least.append(first)
                owner.append(np.full(len(first), m))
            order = np.argsort(np.concatenate(least), kind="stable")
            minima.append(np.concatenate(least)[order])
            owners.append(np.concatenate(owner)[order])
        classes.append(SizeClass(half, shift, factors, minima, owners))
    return TestItems([i for i, _ in kept], [s for _, s in kept], classes, short)


def item_indexes(benchmark: DataFrame, threshold: float, id_col: str, text_col: str) -> Iterator[tuple[TestItems, bool]]:
    """Indexes over the whole benchmark, ``ITEMS_PER_PASS`` items or so at a time, and whether each is the last."""
    passes = max(1, math.ceil(benchmark.count() / ITEMS_PER_PASS))
    for n in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64(id_col, text_col), F.lit(passes)) == n)
        yield index_items([tuple(r) for r in part.select(F.col(id_col).cast("bigint"), text_col).collect()], threshold), n == passes - 1


def contained_items(text: Column, items: TestItems, threshold: float) -> Column:
    """An array of ``item_id`` and ``containment`` structs for the items that the text holds."""

    @F.pandas_udf("array<struct<item_id: bigint, containment: double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "containment": s} for i, s in items.contained_in(t or "", threshold)] for t in texts])

    return found(text)


def find_test_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item that it holds: ``doc_id``, ``item_id``, ``containment``.

    An item is held if at least ``threshold`` of its distinct five-word shingles occur in the
    document, whose whole text is searched.  An item with fewer than five words is held if these words
    follow each other anywhere in the document.  Null and empty texts match nothing.  Null ids and repeated rows are kept as they are; other columns are not read.
    """
    wanted = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    result = None
    for items, last in item_indexes(benchmark, threshold, item_col, item_text_col):
        found = wanted.select("doc_id", F.inline(contained_items(F.col("text"), items, threshold)))
        found = found if last else cut_lineage(found)  # written, so that the driver can forget the items
        result = result.union(found) if result else found
    return result


def without_test_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, that hold no test item.

    Null and empty texts hold none.  Null ids and repeated rows are judged like others.
    """
    for items, last in item_indexes(benchmark, threshold, item_col, item_text_col):
        docs = docs.filter(F.size(contained_items(docs[text_col], items, threshold)) == 0)
        docs = docs if last else cut_lineage(docs)
    return docs
