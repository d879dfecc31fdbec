"""WARC archives of web pages: a writer with revisit records and a splittable reader.

Every record is a gzip member of its own.  The reader cuts archives into byte ranges.  A task
looks for the gzip magic in its range, accepts a place as a record if it decompresses to a WARC
header, and from there goes on from member to member.  A record belongs to the range in which it
starts, and its task reads on past the end of the range where needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.shared_files import new_file_name, open_folder
from amity.session import cut_lineage

MAGIC = b"\x1f\x8b\x08"
ARCHIVE_BYTES = 1 << 28
RANGE_BYTES = 1 << 24
BATCH_BYTES = 1 << 23
STEP = 1 << 14
MIN_REVISIT_BYTES = 100
DATE = "2024-01-01T00:00:00Z"
_GZIP = 31  # zlib's window bits for the gzip format
_RECORD = (
    "page_id bigint, record_type string, url string, refers_to bigint, payload binary, full_length bigint, full_digest string"
)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """What to store of each page: ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the page with the smallest id is
    stored, and the others refer to it.  Null payloads count as empty, and null urls stay null.
    Rows with a null id or with the stored page's id are stored too.  Other columns are not read; an empty table
    gives an empty result.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    stored = (
        rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("_digest")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    return rows.join(stored, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write the records of ``page_records`` to archives below ``folder``; returns ``file`` and ``size``.

    A record without a url has no target field, and one without an id has an empty page number.  No
    records give no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        out, done = None, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    fs.create_dir(root, recursive=True)
                    name, size = new_file_name(".warc.gz"), 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, payload, digest, refers_to = row
                member = zlib.compressobj(level, wbits=_GZIP)
                size += out.write(member.compress(record_bytes(page_id, url, payload.encode(), digest, refers_to)) + member.flush())
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((name, size))
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.record_batch([pa.array([n for n, _ in done], pa.string()), pa.array([s for _, s in done], pa.int64())], ["file", "size"])

    return cut_lineage(records.mapInArrow(write, "file string, size bigint"))


def member_at(data: memoryview, at: int, more: Iterator[bytes]) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at``, and where the next starts; None if there is none."""
    member, record, end = zlib.decompressobj(_GZIP), bytearray(), at
    while not member.eof:
        step = bytes(data[end : end + STEP]) or next(more, b"")
        try:
            record += member.decompress(step)
        except zlib.error:
            if record.startswith(b"WARC/"):
                raise
            return None
        if len(record) >= 5 and not record.startswith(b"WARC/"):
            return None
        if not step:
            if record:
                raise EOFError("the archive ends within a record")
            return None
        end += len(step)
    return bytes(record), end - len(member.unused_data)


def records_in_range(file: NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start at a byte from ``start`` up to, not including, ``end``."""
    data = memoryview(file.read_at(min(end + len(MAGIC) - 1, file.size()) - start, start))
    whole, at = bytes(data), 0
    while 0 <= (at := whole.find(MAGIC, at)) < end - start:
        after = range(start + len(data), file.size(), STEP)
        found = member_at(data, at, (file.read_at(STEP, a) for a in after))
        if found:
            yield found[0]
        at = found[1] if found else at + 1


def parse_record(record: bytes) -> tuple:
    """Page id, type, URL, page referred to, payload, and the full payload's length and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    http_fields = {k.lower(): v for k, _, v in (line.partition(":") for line in http.decode("latin-1").split("\r\n")[1:])}
    page = lambda name: int(i) if (i := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")).lstrip("-").isdigit() else None
    kind, length = fields.get("warc-type"), http_fields.get("content-length", "").strip()
    return (
        page("warc-record-id"), kind, fields.get("warc-target-uri"), page("warc-refers-to"), None if kind == "revisit" else payload,
        int(length) if length.isdigit() else None, fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
    )


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of archives given by ``file`` and ``size``, one row each, in no order.

    ``page_id``, ``record_type``, ``url`` (percent-encoded), ``refers_to``, ``payload`` (null for
    revisits), and ``full_length`` and ``full_digest`` as the record states them for the payload.
    An archive that ends within a record raises an error.  A gzip file with WARC records that is
    itself stored uncompressed as a payload can be taken for records of the archive.
    """
    names = [f.split()[0] for f in _RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for part in (r for b in batches for r in b.to_pylist()):
            rows, held = [], 0
            with fs.open_input_file(f"{root}/{part['file']}") as file:
                for record in records_in_range(file, part["start"], min(part["start"] + range_bytes, part["size"])):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    ranges = files.select("file", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, _RECORD)  # a fixed number, which is not merged for being few rows
