import random

import numpy as np
import pytest
from amity.llm.simhash_dedup import anchors, near_duplicates, simhash
from xxhash import xxh64_intdigest
import pyarrow as pa

SCHEMA = "doc_id bigint, text string, fingerprint string, id int"


def plain_simhash(text, k):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, k, max_bits):
    prints = {i: plain_simhash(t or "", k) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (prints[i], group[i]) for i in prints}


def near_copies(n, seed):
    rng = random.Random(seed)
    rows, words = [], [f"w{i}" for i in range(500)]
    for i in range(n):
        if i % 4 == 0:
            text = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 300, 900]))]
        else:
            text = text[:]
            text[-1] = rng.choice(words)
        rows.append((i * 3 + 1, " ".join(text).title() if i % 5 == 0 else "\t".join(text)))
    return rows


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_matches_brute_force(spark, max_bits):
    rows = [*near_copies(160, max_bits), (0, None), (700, ""), (701, " \n"), (702, "x " * 70_000), (703, "É é\x85É")]
    docs = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs, 3, max_bits).collect()}
    expected = components(rows, 3, max_bits)
    assert got == expected
    assert len({g for _, g in expected.values()}) < len(rows) - 10 * (1 + max_bits)


def test_linked_fingerprints_share_an_anchor():
    rng = np.random.default_rng(5)
    a = rng.integers(-(2**63), 2**63 - 1, 400)
    b = a.copy()
    for _ in range(2):
        b ^= np.int64(1) << rng.integers(0, 63, 400)
    batch = pa.record_batch([pa.array(np.concatenate([a, b])), pa.array(np.arange(800))], ["fingerprint", "id"])
    seen = [set() for _ in range(800)]
    for part in anchors(2)([batch]):
        for anchor, i in zip(part["anchor"].to_pylist(), part["id"].to_pylist()):
            seen[i].add(anchor)
    assert all(seen[i] & seen[400 + i] for i in range(400))
    assert max(map(len, seen)) <= 34


def test_long_texts_are_hashed_whole():
    text = " ".join(str(i % 977) for i in range(140_000))
    assert simhash(text, 3) == plain_simhash(text, 3)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "something else entirely here")]
    got = near_duplicates(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA), 3, 2).collect()
    assert sorted(str(r.component_id) for r in got) == ["4", "4", "4", "None"]
    assert near_duplicates(spark.createDataFrame([], SCHEMA), 3, 2).collect() == []
