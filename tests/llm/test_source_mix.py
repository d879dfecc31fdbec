import random
import re
from collections import Counter, defaultdict

import pytest
from amity.llm import source_mix
from amity.llm.source_mix import apportion, mix_sources, mixed_documents
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, size int, target string"


def expected_targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted(sizes, key=lambda s: (s is None, s and s.encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def documents(n, seed):
    rng = random.Random(seed)
    sources = ["b", "a", "é", "Z", None, "hot", "hot", "hot", "z z"]
    return [(i * 7, "\n ".join(["x", "yy"][j % 2] for j in range(rng.choice([0, 1, 20, 150, 700]))), rng.choice(sources), 0, "") for i in range(n)]


@pytest.mark.parametrize("shard_docs", [4096, 16])
def test_targets_and_taken_words(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(source_mix, "SHARD_DOCS", shard_docs)
    rows = documents(400, 2) + [(5000, None, "a", 0, ""), (5001, "w " * 60_000, "rare", 0, ""), (None, "one two", "Z", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets, taken = expected_targets(sizes), defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s]) and 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 * source_mix.BLOCK_WORDS for s in sizes)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    rng = random.Random(9)
    rows, seats, expected = [], {}, {}
    for g in range(40):
        votes = [rng.choice([0, 1, 5, 50, 1000, 1000, 20_000]) + rng.random() for _ in range(rng.choice([1, 2, 7, 30]))]
        seats[g] = rng.choice([0, 1, 3, 40, 500])
        rows += [(g, p, v, seats[g]) for p, v in enumerate(votes)]
        won = Counter()
        for _ in range(seats[g]):
            won[max(range(len(votes)), key=lambda p: (votes[p] / (2 * won[p] + 1), -p))] += 1
        expected |= {(g, p): won[p] for p in range(len(votes))}
    df = spark.createDataFrame(rows, "g int, p int, votes double, seats int")
    got = apportion(df, ["g"], F.col("votes"), F.col("seats"), ["p"]).collect()
    assert {(r.g, r.p): r.quota for r in got} == expected


def test_mixed_documents_have_the_taken_words(spark):
    docs = spark.createDataFrame([*documents(120, 4), (9001, " \n lead in", "a", 0, "t")], SCHEMA)
    mix = mix_sources(docs)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words, text = Counter(), {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert text[r.doc_id].startswith(r.text)
    assert words == Counter({r.doc_id: r.taken for r in mix.collect() if r.taken})


def test_empty_tables_and_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    got = mix_sources(spark.createDataFrame([(1, "", "a", 0, ""), (1, None, None, 0, "")], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in got] == [(0, 0.0, 0)] * 2


def test_rows_that_share_an_id_have_their_own_shares(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, None, 5]), f"t{i} " + "w " * rng.choice([3, 90, 400]), "ab"[i % 2], 0, "") for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = expected_targets({s: sum(len(r[1].split()) for r in rows if r[2] == s) for s in "ab"})
    words = Counter()
    for r in mixed_documents(docs).collect():
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - targets[s]) <= 2 * source_mix.BLOCK_WORDS for s in targets)
