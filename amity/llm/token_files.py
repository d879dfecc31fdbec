"""Token ids of a corpus in binary files, in ascending order of document ids.

A file holds chunks.  A chunk is a run of documents whose ids, with an end id after each document,
are packed as Simple-8b words; next to the words it has the start of every block of ids, the
escapes, and the documents' ids and lengths, all as little-endian 64-bit integers.  The chunks'
positions are at the end of the file, so a reader can start at any chunk and any block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.shared_files import new_file_name, open_folder
from amity.llm.simple8b import Packed, pack, unpack
from amity.llm.tokenize import text_encoder
from amity.session import cut_lineage

CHUNK_IDS = 1 << 20
ENCODE_DOCS = 100
NO_ID = -(2**63)
_FILES = "file string, part int, chunks int, ids bigint"


def chunk_bytes(doc_ids: list[int | None], tokens: list[bytes]) -> bytes:
    """One chunk: five sizes, then its arrays."""
    packed = pack(np.frombuffer(b"".join(tokens), "<u4").astype(np.uint64))
    docs = np.array([NO_ID if i is None else i for i in doc_ids], "<i8")
    lengths = np.array([len(t) // 4 for t in tokens], "<i8")
    sizes = struct.pack("<5q", packed.size, len(packed.words), len(packed.block_starts), len(packed.escapes), len(docs))
    arrays = [packed.words, packed.block_starts, packed.escapes, docs, lengths]
    return sizes + b"".join(a.astype("<i8" if a.dtype.kind == "i" else "<u8").tobytes() for a in arrays)


def read_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's token ids, document ids and document lengths."""
    size, *lengths = struct.unpack_from("<5q", data)
    arrays, at = [], 40
    for n, kind in zip(lengths[:3] + [lengths[3]] * 2, ("<u8", "<i8", "<u8", "<i8", "<i8")):
        arrays.append(np.frombuffer(data, kind, n, at))
        at += 8 * n
    words, block_starts, escapes, docs, counts = arrays
    return unpack(Packed(words, block_starts, escapes, size)), docs, counts


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and write them below ``folder``, one file per range of document ids.

    ``tokenizer`` is the definition (JSON) of a tokenizer.  ``end_id`` follows every document.
    Returns the written files: ``file``, ``part`` (their order), ``chunks`` and ``ids``.

    Null texts count as empty and consist of the end id.  Null document ids come first, and rows
    with equal ids stand next to each other.  An empty table gives no files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        fs, root = open_folder(folder)
        name, out, positions, total, held = new_file_name(".s8b"), None, [0], 0, 0
        doc_ids: list[int | None] = []
        tokens: list[bytes] = []

        def flush() -> None:
            data = chunk_bytes(doc_ids, tokens)
            out.write(data)
            positions.append(positions[-1] + len(data))
            doc_ids.clear()
            tokens.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, ENCODE_DOCS):
                part = batch.slice(at, ENCODE_DOCS)
                if out is None:
                    fs.create_dir(root, recursive=True)
                    out = fs.open_output_stream(f"{root}/{name}")
                texts = [t or "" for t in part["text"].to_pylist()]
                for doc_id, ids in zip(part["id"].to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    tokens.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= CHUNK_IDS:
                        flush()
                        total, held = total + held, 0
        if out is None:
            return
        if tokens:
            flush()
        out.write(np.array([*positions, len(positions)], "<i8").tobytes())
        out.close()
        yield pa.record_batch(
            [pa.array([name]), pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([len(positions) - 1], pa.int32()), pa.array([total + held])],
            ["file", "part", "chunks", "ids"],
        )

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    return cut_lineage(ordered.mapInArrow(write, _FILES))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and ``tokens``.

    ``files`` is what the writer returned.  ``tokens`` holds the document's ids, the end id
    included, as little-endian unsigned 32-bit integers.  A task reads one chunk at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder.cache_clear()  # the texts are encoded; frees the words that this Python worker still knows
        fs, root = open_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with fs.open_input_file(f"{root}/{row['file']}") as f:
                end = f.size() - 8
                entries = int(np.frombuffer(f.read_at(8, end), "<i8")[0])
                positions = np.frombuffer(f.read_at(8 * entries, end - 8 * entries), "<i8").tolist()
                start = row["before"]
                for at, until in zip(positions, positions[1:]):
                    ids, docs, lengths = read_chunk(f.read_at(until - at, at))
                    ends = np.cumsum(lengths)
                    data = ids.astype("<u4").tobytes()
                    yield pa.record_batch(
                        [pa.array(docs, mask=docs == NO_ID), pa.array(start + ends - lengths),
                         pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                        ["doc_id", "start", "tokens"],
                    )
                    start += int(ends[-1])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    tasks = max(1, files.count())
    return placed.repartitionById(tasks, F.pmod("part", F.lit(tasks))).select("file", "before").mapInArrow(read, "doc_id bigint, start bigint, tokens binary")
