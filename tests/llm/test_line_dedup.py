import random
from collections import defaultdict

from amity.llm.line_dedup import repeated_line_bitmaps, unpacked_keep_bits, without_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, version string, line int"


def brute(rows, min_chars=40, min_docs=5):
    """(id, lines, dropped, text) of every (id, text), by the definition."""
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    for d, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((d is not None, d or 0, text or ""))
    out = []
    for d, text in rows:
        lines = (text or "").split("\n")
        me = (d is not None, d or 0)
        gone = [len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and max(holders[key(x)])[:2] != me for x in lines]
        out.append((d, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g)))
    return sorted(out, key=repr)


def run(docs, **options):
    kept = without_repeated_lines(docs, repeated_line_bitmaps(docs, **options))
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in kept.collect()), key=repr)


def frame(spark, rows):
    return spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA)


def test_matches_brute_force_on_odd_lines(spark):
    rng = random.Random(5)
    common = [f"{w} " + "a line that many documents hold, number " + w for w in ("one", "Två", "three", "İ", "five")]
    forms = [lambda x: x, str.upper, lambda x: f" \t{x}\r", lambda x: x.translate(UPPER) + "\x0b", lambda x: x + "\xa0"]
    rows = [(i, None if i % 41 == 0 else "\n".join(
        rng.choice([rng.choice(forms)(rng.choice(common)), "short", "", f"a line of its own that only document {i} holds {rng.random()}"])
        for _ in range(rng.choice([1, 3, 9, 200])))) for i in range(130)]
    assert run(frame(spark, rows).repartition(5)) == brute(rows)


def test_a_line_that_fills_many_partitions(spark):
    line = "this very common line stands in nearly all of the documents"
    rows = [(i, f"{line}\n{i}\n{line}") for i in range(400)] + [(1000 + i, f"another line that only four of the documents hold\n{i}") for i in range(4)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert run(frame(spark, rows)) == brute(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_exact_limits(spark):
    rows = [(i, "x" * 40 + "\n" + "y" * 39) for i in range(5)] + [(i, "z" * 40) for i in range(4)]
    got = {(d, text): dropped for d, _, dropped, text in run(frame(spark, rows))}
    assert sum(got.values()) == 4 and got[4, "x" * 40 + "\n" + "y" * 39] == 0


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "a line that is long enough to be looked at by the operator"
    rows = [(7, line)] * 6
    assert run(frame(spark, rows)) == brute(rows)  # one document, whose line is in no other
    rows = [(None, f"{line}\n{i}") for i in range(5)] + [(1, line), (1, line)]
    got = run(frame(spark, rows))
    assert [r[2] for r in got if r[0] == 1] == [0, 0] and [r[2] for r in got if r[0] is None] == [1] * 5
    assert run(frame(spark, [])) == []


def test_bitmaps_have_one_bit_for_each_line(spark):
    line = "a line that is long enough to be looked at by the operator"
    bitmaps = repeated_line_bitmaps(frame(spark, [(i, f"first\n{line}\nlast") for i in range(9)]))
    bits = bitmaps.select("doc_id", "n_dropped", unpacked_keep_bits("keep", "n_lines").alias("bits")).collect()
    assert sorted(r.doc_id for r in bits) == list(range(8))
    assert all(r.bits == [True, False, True] and r.n_dropped == 1 for r in bits)
