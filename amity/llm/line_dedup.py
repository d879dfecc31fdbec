"""Lines that repeat across documents, found by sorting line hashes, not by moving text.

Every long line becomes a 128-bit hash with its document and position.  The hashes are range
partitioned and sorted, each line's documents from the largest id down, and streamed: the first
document of a line keeps it, and the others lose it if enough documents hold it.  A line so common
that its documents fill several partitions is counted over them first, from one small row per
partition and unfinished line.  What comes back is a compressed bitmap per document that loses
lines; the text itself is only read where the kept text is wanted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType
from xxhash import xxh3_128_digest

from amity.session import cut_lineage

BLANKS = b" \t\n\x0b\x0c\r"
_LINE = ["hash_a", "hash_b"]
_DOC = ["doc_id", "version"]


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(min_chars: int):
    """A function from texts to a row for each line whose key has ``min_chars`` characters or more."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, row, position, n_lines = [], [], [], []
            for n, text in enumerate(batch.column("text")):
                lines = (text.as_py() or "").encode("utf-8", "replace").lower().split(b"\n")  # bytes: only A-Z change
                for at, line in enumerate(lines):
                    key = line.strip(BLANKS)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        hashes.append(xxh3_128_digest(key))
                        row.append(n)
                        position.append(at)
                        n_lines.append(len(lines))
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            documents = batch.select(_DOC).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *documents.columns, pa.array(position, pa.int32()), pa.array(n_lines, pa.int32())],
                [*_LINE, *_DOC, "position", "n_lines"],
            )

    return stream


def _starts(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Whether each row differs from the one before it in any of these columns; the first one does."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for name in names:
        column = batch.column(name)
        for part in (column.fill_null(0), column.is_null().cast(pa.int8())):
            values = part.to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
    return new


def _last(batch: pa.RecordBatch, names: list[str]) -> tuple:
    return tuple(batch.column(name)[batch.num_rows - 1].as_py() for name in names)


def edge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold the first and the last line of a sorted partition."""
    counts: list[list] = []  # the first and the last line so far: hash, documents
    document = None
    for batch in batches:
        if not batch.num_rows:
            continue
        line_starts = np.flatnonzero(_starts(batch, _LINE))
        doc_starts = _starts(batch, _LINE + _DOC)
        doc_starts[0] = document != tuple(batch.column(n)[0].as_py() for n in _LINE + _DOC)
        per_line = np.add.reduceat(doc_starts.astype(np.int64), line_starts)
        for at in sorted({0, len(line_starts) - 1}):
            line = tuple(batch.column(n)[int(line_starts[at])].as_py() for n in _LINE)
            if counts and counts[-1][0] == line:
                counts[-1][1] += int(per_line[at])
            else:
                counts[1:] = [[line, int(per_line[at])]]
        document = _last(batch, _LINE + _DOC)
    part = TaskContext.get().partitionId()
    rows = [{"part": part, "hash_a": a, "hash_b": b, "docs": n} for (a, b), n in counts]
    yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int32(), "hash_a": pa.int64(), "hash_b": pa.int64(), "docs": pa.int64()}))


def surplus_lines(min_docs: int, elsewhere: dict[tuple[int, int, int], tuple[int, int]]):
    """A function that streams a sorted partition and yields the lines that their documents lose.

    ``elsewhere`` has, by partition and line, the documents in earlier and in all other partitions.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        line, document, seen, others = None, None, 0, 0
        waiting: list[pa.RecordBatch] = []  # rows of the open line that go once enough documents are seen
        for batch in batches:
            if not batch.num_rows:
                continue
            line_starts = np.flatnonzero(_starts(batch, _LINE))
            doc_starts = _starts(batch, _LINE + _DOC)
            doc_starts[0] = document != tuple(batch.column(n)[0].as_py() for n in _LINE + _DOC)
            ends = np.append(line_starts[1:], batch.num_rows)
            rank = np.cumsum(doc_starts)
            before = np.append(0, rank)[line_starts]
            # only the first and the last line of the batch can go on in other batches or partitions
            inner = rank[ends - 1] - before >= min_docs
            goes = np.repeat(inner, ends - line_starts) & (rank - np.repeat(before, ends - line_starts) > 1)
            for at in sorted({0, len(line_starts) - 1}):
                start, end = int(line_starts[at]), int(ends[at])
                key = tuple(batch.column(n)[start].as_py() for n in _LINE)
                if key != line:
                    earlier, others = elsewhere.get((part, *key), (0, 0))
                    line, seen, waiting = key, earlier, []
                    others -= earlier
                order = seen + rank[start:end] - before[at]
                surplus = batch.slice(start, end - start).filter(pa.array(order > 1))
                seen = int(order[-1])
                goes[start:end] = False
                waiting.append(surplus.select([*_DOC, "position", "n_lines"]))
                if seen + others >= min_docs:
                    yield from waiting
                    waiting = []
            if goes.any():
                yield batch.filter(pa.array(goes)).select([*_DOC, "position", "n_lines"])
            document = _last(batch, _LINE + _DOC)

    return stream


def lines_elsewhere(edges: list) -> dict[tuple[int, int, int], tuple[int, int]]:
    """By partition and line, the documents in earlier and in all other partitions, for lines in several."""
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for e in sorted(edges, key=lambda e: e["part"]):
        found.setdefault((e["hash_a"], e["hash_b"]), []).append((e["part"], e["docs"]))
    out = {}
    for line, parts in found.items():
        total, earlier = sum(n for _, n in parts), 0
        for part, n in parts if len(parts) > 1 else []:
            out[part, *line] = (earlier, total - n)
            earlier += n
    return out


@F.pandas_udf(BinaryType())
def packed_keep_bits(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    """A compressed bitmap of the lines to keep, one bit a line, from the positions of the others."""

    def pack(positions: np.ndarray, n: int) -> bytes:
        bits = np.ones(n, bool)
        bits[positions] = False
        return zlib.compress(np.packbits(bits).tobytes())

    return pd.Series([pack(positions, n) for positions, n in zip(dropped, n_lines)])


@F.pandas_udf(ArrayType(BooleanType()))
def unpacked_keep_bits(packed: pd.Series, n_lines: pd.Series) -> pd.Series:
    """Whether each line stays."""
    return pd.Series([None if p is None else np.unpackbits(np.frombuffer(zlib.decompress(p), np.uint8), count=n).astype(bool) for p, n in zip(packed, n_lines)])


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that lose lines: ``doc_id``, ``version`` (hash of the text), ``n_lines``, ``n_dropped``, ``keep``.

    Lines are equal if they are the same without white space at their ends and with A-Z in lower
    case.  A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold is
    dropped from all of them, wherever it stands, but not from the document with the largest id.
    ``keep`` is a compressed bitmap with a bit for each line.

    A repeated row, with the same id and text, is the same document and has the same bitmap.
    Different texts under one id are different documents; null ids sort below all others.  Null
    and empty texts have one empty line.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = texts.mapInArrow(long_lines(min_chars), "hash_a bigint, hash_b bigint, doc_id bigint, version bigint, position int, n_lines int")
    order = [*_LINE, F.col("doc_id").desc_nulls_last(), F.col("version").desc()]
    ordered = cut_lineage(lines.repartitionByRange(*order).sortWithinPartitions(*order, "position"))
    edges = ordered.mapInArrow(edge_lines, "part int, hash_a bigint, hash_b bigint, docs bigint").collect()  # two rows a partition
    surplus = ordered.mapInArrow(surplus_lines(min_docs, lines_elsewhere(edges)), "doc_id bigint, version bigint, position int, n_lines int")
    per_doc = surplus.groupBy(*_DOC, "n_lines").agg(F.collect_set("position").alias("dropped"))
    return per_doc.select(*_DOC, "n_lines", F.size("dropped").alias("n_dropped"), packed_keep_bits("dropped", "n_lines").alias("keep"))


def without_repeated_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without the lines that the bitmaps drop, ``n_lines`` (before) and ``n_dropped`` of every row."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "n_dropped", unpacked_keep_bits("keep", "n_lines").alias("keep"))
    joined = rows.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    lines = split_lines(F.col("text"))
    left = F.array_join(F.filter(lines, lambda line, i: F.get("keep", i)), "\n")
    return joined.select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(left).alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )
