import random
import re

import pytest
from amity.llm.decontaminate import find_test_items, without_test_items

SCHEMA = "doc_id bigint, text string, item_id string, containment int"
ITEMS = "item_id bigint, text string"


def runs(text, size):
    """All runs of ``size`` words."""
    words = "".join(" " if re.match(r"[!-/:-@\[-`{-~]", c) else c for c in (text or "").lower()).split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute(docs, items, threshold=0.8):
    found = set()
    for d, text in docs:
        held = {size: runs(text, size) for size in range(1, 6)}
        for i, item in items:
            size = next((n for n in (5, 4, 3, 2, 1) if runs(item, n)), None)
            wanted = runs(item, size) if size else set()
            if wanted and len(wanted & held[size]) / len(wanted) >= threshold:
                found.add((d, i, round(len(wanted & held[size]) / len(wanted), 9)))
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)] + ["the", "of", "a", "and"] * 6
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 5, 6, 7, 9, 12, 15, 20, 33, 70, 150]))) for i in range(120)] + [(None, say(20)), (500, None), (501, " ")]
    docs = []
    for i in range(250):
        parts = [say(rng.choice([0, 2, 30, 400]))]
        for _ in range(i % 3):
            item = (rng.choice(items)[1] or "").split()
            if item and rng.random() < 0.5:
                item[rng.randrange(len(item))] = "changed"
            parts += [" ".join(item).upper() + "!", say(rng.choice([0, 10, 200]))]
        docs.append((i, "\n".join(parts)))
    docs += [(900, None), (901, ""), (902, items[3][1]), (903, say(60_000) + " " + items[9][1]), (None, items[8][1]), (904, items[8][1]), (904, items[8][1])]
    return docs, items


def test_matches_brute_force(spark, corpus):
    docs, items = corpus
    frame = spark.createDataFrame([(*d, "", 0) for d in docs], SCHEMA)
    bench = spark.createDataFrame(items, ITEMS)
    got = find_test_items(frame, bench).collect()
    expected = brute(docs, items)
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in got} == expected
    clean = without_test_items(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, *_ in expected}


def test_benchmark_in_several_passes(spark, corpus, monkeypatch):
    monkeypatch.setattr("amity.llm.decontaminate.ITEMS_PER_PASS", 50)
    docs, items = corpus
    got = find_test_items(spark.createDataFrame([(*d, "", 0) for d in docs], SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in got} == brute(docs, items)


def test_short_items_inside_a_long_text(spark):
    docs = spark.createDataFrame([(1, "Here is the secret, answer: forty-two", "", 0), (2, "the answer secret", "", 0)], SCHEMA)
    items = spark.createDataFrame([(1, "Secret answer"), (2, "forty two!"), (3, "two forty"), (4, "answer")], ITEMS)
    assert sorted((r.doc_id, r.item_id, r.containment) for r in find_test_items(docs, items).collect()) == [(1, 1, 1.0), (1, 2, 1.0), (1, 4, 1.0), (2, 4, 1.0)]


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(1, "some words of text here", "", 0)], SCHEMA)
    assert find_test_items(docs, spark.createDataFrame([], ITEMS)).collect() == []
    assert find_test_items(docs.limit(0), spark.createDataFrame(corpus[1], ITEMS)).collect() == []
    assert without_test_items(docs, spark.createDataFrame([], ITEMS)).count() == 1
