import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from amity.llm.warc import page_records, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, payload int"


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        if len(data) >= 100 and page_id is not None:
            first[data] = min(page_id, first.get(data, page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = first.get(data) if first.get(data) != page_id else None
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=repr)


def summary(records):
    out = []
    for r in records.collect():
        payload = r.payload
        if payload is not None:
            assert (len(payload), hashlib.sha256(payload).hexdigest()) == (r.full_length, r.full_digest)
        out.append((r.page_id, r.full_length, r.full_digest, r.record_type, r.refers_to))
    return sorted(out, key=repr)


def page_rows():
    rng = random.Random(6)
    noise = "".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(60_000))  # hardly compressible
    html = ["", "short", "x" * 99, "y" * 100, "é" * 50, "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 20, noise, "<p>a</p>\r\n\r\n" * 5000]
    rows = [(i * 13 % 307, f"http://a.net/{i}", rng.choice(html) + str(rng.randrange(3)) * (i % 2)) for i in range(300)]
    return rows + [(1000, None, None), (1001, "http://é.net/a b\r\nX: y", "z" * 200), (1002, "", "z" * 200)]


@pytest.mark.parametrize("range_bytes", [700, 50_000, 1 << 24])
def test_every_record_is_read_once_whatever_the_ranges(spark, tmp_dir, range_bytes):
    rows = page_rows()
    pages = spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(3)
    files = write_archives(page_records(pages), tmp_dir)
    assert summary(read_archives(files, tmp_dir, range_bytes)) == expected(rows)
    texts = [gzip.open(f"{tmp_dir}/{f.file}").read() for f in files.collect()]
    assert sum(t.count(b"\r\nWARC-Record-ID: ") for t in texts) == len(rows)


def test_null_ids_repeated_rows_and_empty_tables(spark, tmp_dir):
    same = "q" * 150
    rows = [(5, "u", same), (5, "u", same), (None, "u", same), (9, "u", same), (None, None, None)]
    files = write_archives(page_records(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)), tmp_dir)
    got = read_archives(files, tmp_dir).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "response", 0), (0, "response", 0), (5, "response", 0), (5, "response", 0), (9, "revisit", 5)]
    empty = write_archives(page_records(spark.createDataFrame([], SCHEMA)), tmp_dir)
    assert read_archives(empty, tmp_dir).collect() == []


def test_cut_archive_raises(spark, tmp_dir):
    files = write_archives(page_records(spark.createDataFrame([(1, "u", "text " * 500, "", 0)], SCHEMA)), tmp_dir)
    name = f"{tmp_dir}/{files.first().file}"
    data = open(name, "rb").read()
    open(name, "wb").write(data[:-20])
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(files, tmp_dir).collect()


def test_ranges_are_read_by_many_tasks(spark, tmp_dir):
    rows = [(i, f"http://x/{i}", f"page {i} " * 50) for i in range(400)]
    files = write_archives(page_records(spark.createDataFrame(rows, "page_id bigint, url string, html string")), tmp_dir)
    records = read_archives(files, tmp_dir, range_bytes=2_000)
    assert records.count() == 400
    assert records.select(F.spark_partition_id()).distinct().count() > 8
