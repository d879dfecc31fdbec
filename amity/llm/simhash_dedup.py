"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two 64-bit fingerprints within ``max_bits`` bits agree in one of their halves up to half as many
bits.  For either half the anchors are the words of a Hamming code, extended by one free bit:
every 32-bit value has an anchor within one bit.  A fingerprint is copied to all anchors within
that radius plus the bits allowed in a half, so two linked fingerprints always meet at the anchor
nearest to one of them.  Only fingerprints at the same anchor are compared.

Equal fingerprints are one class from the start, so copies are neither replicated nor compared.
An anchor's task returns the links of a spanning tree, not all pairs, and the links of all
anchors are merged into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.shingles import shingle_hashes
from amity.operators.components import connected_components
from amity.session import cut_lineage

COVERING_RADIUS = 1
_CHUNK = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The majority bits of the XXH64 hashes of all word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  With fewer words than a shingle has,
    the whole sequence is the only shingle; without words the fingerprint is 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    hashes = shingle_hashes(words, shingle_words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The text's fingerprint as a signed 64-bit integer; null counts as empty."""

    @F.pandas_udf("bigint")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", shingle_words) for t in texts], np.uint64).view(np.int64))

    return column(text)


def anchor_offsets(reach: int) -> list[np.ndarray]:
    """For each of the 32 syndromes, the bit flips of at most ``reach`` bits that end at an anchor.

    Bits 1 to 31 of a half carry their own number as syndrome, bit 0 is free.
    """
    flips: list[list[int]] = [[] for _ in range(32)]
    for n in range(reach + 1):
        for bits in combinations(range(32), n):
            flips[int(np.bitwise_xor.reduce(bits or (0,)))].append(sum(1 << b for b in bits))
    return [np.array(f, np.int64) for f in flips]


def syndromes(halves: np.ndarray) -> np.ndarray:
    """The exclusive or of the numbers of all set bits; 0 for anchors."""
    masks = [sum(1 << b for b in range(32) if b >> j & 1) for j in range(5)]
    return sum((np.bitwise_count(halves & m) & 1).astype(np.int64) << j for j, m in enumerate(masks))


def anchors(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Copy each (fingerprint, id) to all its anchors in both halves."""
    offsets = anchor_offsets(COVERING_RADIUS + max_bits // 2)
    sizes = np.array([len(o) for o in offsets])
    table = np.concatenate(offsets)
    starts = np.cumsum(sizes) - sizes

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for side in (0, 1):
                half = (prints >> (32 * side)) & 0xFFFFFFFF
                at = syndromes(half)
                row = np.repeat(np.arange(len(half)), sizes[at])
                nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes[at]) - sizes[at], sizes[at])
                anchor = (half[row] ^ table[starts[at][row] + nth]) | (side << 32)
                yield pa.record_batch([pa.array(anchor), pa.array(prints[row]), batch["id"].take(pa.array(row))], ["anchor", "fingerprint", "id"])

    return copy


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions (one, others) that connect all fingerprints linked directly or through others."""
    rest = np.arange(len(prints))
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[reached.pop()]) <= max_bits
            if near.any():
                yield root, rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def compare_at_anchors(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between ids from rows sorted by anchor; an anchor may span several batches."""

    def links_of(anchor: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        sizes = np.diff(np.append(starts, len(anchor)))
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits]
        one, other = [ids[twos]], [ids[twos + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = ids[start : start + size]
            for root, near in spanning_links(prints[start : start + size], max_bits):
                one.append(np.repeat(own[root], len(near)))
                other.append(own[near])
        return pa.record_batch([pa.array(np.concatenate(one)), pa.array(np.concatenate(other))], ["one", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if not batch.num_rows:
                continue
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last or (open_group and open_group[0][0][0] != columns[0][0]):
                open_group.append([c[:last] for c in columns])
                yield links_of(*map(np.concatenate, zip(*open_group)))
                open_group = []
            open_group.append([c[last:] for c in columns])
        if open_group:
            yield links_of(*map(np.concatenate, zip(*open_group)))

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Two fingerprints are linked if they differ in at most ``max_bits`` bits.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id of the
    group.

    Null and empty texts have fingerprint 0, which is linked like any other.  A row with a null id
    belongs to the group of the equal fingerprints and connects nothing else.  Repeated rows are
    kept.  Other columns are not read; an empty table gives an empty result.
    """
    prints = cut_lineage(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = (
        classes.dropna()
        .mapInArrow(anchors(max_bits), "anchor bigint, fingerprint bigint, id bigint")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "fingerprint")
        .mapInArrow(compare_at_anchors(max_bits), "one bigint, other bigint")
    )
    groups = connected_components(links, "one", "other")
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
