import os
import random

import corpus_pipeline
import pytest
from amity.llm import jobs
from amity.llm.source_mix import mixed_documents


def test_stages_on_the_small_tables(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    docs = jobs.table(spark, base, "documents")
    labels = {r.doc_id: r for r in jobs.table(spark, base, "labels").collect()}
    kept = [docs]
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, kept[-1], base)
        assert out.dtypes == docs.dtypes, name
        out.write.parquet(f"{tmp_dir}/{n}")
        kept.append(spark.read.parquet(f"{tmp_dir}/{n}"))
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    good = [i for i, r in labels.items() if r.quality == 1]
    assert sum(i in ids[1] for i in good) >= 0.99 * len(good)
    leaks = {r.doc_id for r in jobs.benchmark_leaks(spark, base).collect()}
    assert leaks and not leaks & ids[3]
    tokens = corpus_pipeline.encode(spark, kept[-1], base).collect()
    assert len(tokens) == kept[-1].count() and {r.doc_id for r in tokens} == ids[4]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_pass_every_stage(spark, data_root, tmp_dir, empty):
    base = os.path.join(data_root, "sf0.001")
    rng = random.Random(1)
    prose = " ".join(rng.choice(["stone", "river", "lamp", "quiet"]) + str(rng.randrange(99)) for _ in range(400))
    rows = [(1, None, None, None, None), (None, prose, "en", None, 5), (3, "", "en", "a", 0), (4, prose, "en", "a", 9), (4, prose, "en", "a", 9),
            (5, prose * 200, "en", "b", 1), (6, None, "en", "b", None)]
    docs = spark.createDataFrame([] if empty else rows, jobs.table(spark, base, "documents").schema)
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_dir}/{n}")
        docs = spark.read.parquet(f"{tmp_dir}/{n}")
    assert (docs.count() == 0) == empty


def test_one_row_of_each_group_stays_whatever_its_id(spark, data_root):
    rng = random.Random(3)
    one, two, three = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(3))
    rows = [(7, one), (7, one), (9, one), (None, two), (None, two), (None, three), (4, three), (5, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, data_root).collect()
    assert sorted((r.text or "", r.doc_id) for r in got) == sorted([(one, 7), (two, None), (three, 4), ("", 5)])


def test_columns_with_the_names_of_working_columns_come_through(spark, data_root):
    rows = [(i, f"word{i} " * 50, "a", -i, f"size {i}", "taken", 0.5) for i in (1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _row int, _SIZE string, _taken string, _reading double")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_root)
    assert sorted(tuple(r) for r in kept.collect()) == rows
    extra = {(r[0], *r[3:]) for r in rows}
    mixed = mixed_documents(docs)
    assert mixed.dtypes == docs.dtypes
    assert {(r.doc_id, *r[3:]) for r in mixed.collect()} == extra
