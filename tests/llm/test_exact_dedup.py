import hashlib
import re
from collections import defaultdict

import pyarrow as pa
from amity.llm.exact_dedup import exact_duplicates, merge_sorted, survivors
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, digest string, copies int"


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = []
    for plain, members in groups.items():
        keep = min(members)[1]
        sha = hashlib.sha256(plain.encode()).hexdigest()
        out += [(d, keep, len(members), d == keep, sha) for _, d in members]
    return sorted(out)


def test_matches_brute_force_on_odd_texts(spark):
    texts = ["a b", "ab", " a\tb ", None, "", "\n\n", "é x", "éx", "word " * 50_000, "word" * 50_000, "A b"]
    rows = [(i * 7 % 97, texts[i % len(texts)]) for i in range(97)]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA).repartition(7)
    got = sorted(tuple(r) for r in exact_duplicates(docs).collect())
    assert got == brute(rows)


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(5, "x", "", 0), (5, "x", "", 0), (None, "x", "", 0), (None, "y", "", 0)], SCHEMA)
    got = exact_duplicates(docs).collect()
    assert [r.group_size for r in got if r.doc_id == 5] == [3, 3]
    assert sum(r.kept for r in got) == 2
    assert all(r.keep_id == 5 for r in got if r.group_size == 3)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_merge_over_several_rounds(spark):
    rows = spark.range(3000, numPartitions=40).select(
        F.unhex(F.sha2((F.col("id") % 500).cast("string"), 256)).alias("digest"),
        F.lit(1).alias("chars"), "id", F.col("id").alias("row"), F.lit(1).cast("bigint").alias("copies"),
    )
    got = survivors(rows, 40).collect()
    assert len(got) == 500
    assert sorted(r.id for r in got) == list(range(500))
    assert {r.copies for r in got} == {6}


def test_merging_holds_one_entry_between_batches():
    names, parts, left = ["digest", "chars", "id", "row", "copies"], [[1, 1, 2], [2, 2], [2, 3], [4], [4, 5]], []

    def batches():
        for n, ids in enumerate(parts):
            known = {i for part in parts[:n] for i in part}
            assert len(left) == max(0, len(known) - 1)  # all but the last digest read so far have been given out
            yield pa.record_batch([[bytes([i]) * 32 for i in ids], ids, ids, ids, [1] * len(ids)], names)

    for batch in merge_sorted(batches()):
        left += zip(batch["id"].to_pylist(), batch["copies"].to_pylist())
    assert left == [(1, 2), (2, 4), (3, 1), (4, 2), (5, 1)]
