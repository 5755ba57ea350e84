"""Write web archives, normalise archives that were compressed as one stream, and read them back.

Readers jump to a record only if each is a gzip member of its own.  Some tools
compress a whole file as one stream instead.  ``normalise_archives`` inflates
such a file once, from start to end, writes every record as its own member and
notes where each begins in a sidecar index beside the archive.  After that,
``read_records`` needs no whole file: Spark deals out the index, and each task
reads the byte ranges it is given.

Tasks hold one record at a time.  A task writes under a fresh name and returns
that name, so a retried task leaves at most a file that nobody refers to.

Odd input: a null payload is empty; a missing address is left out of its record;
equal payloads may be stored once (see ``mark_revisits``); an empty table writes
nothing and reads back empty.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import materialise

DATE = "1970-01-01T00:00:00Z"
#: Compressed bytes that a task reads.
READ_BYTES = 8_000_000
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
READ_SCHEMA = (
    "record_id string, url string, record_type string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers of the response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.insert(3, "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def split_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(fields, head, block) of each record in a stream of inflated WARC bytes."""
    while True:
        line = stream.readline()
        while line and not line.strip():
            line = stream.readline()
        if not line:
            return
        head, fields = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, b"".join(head) + b"\r\n", stream.read(int(fields.get("content-length", 0)))


def _page(field: str | None) -> str | None:
    return field.removeprefix("<urn:page:").removesuffix(">") if field else None


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (record_id, url, payload) with ``refers_to``: of equal payloads of at least
    ``min_bytes``, the one with the greatest id is kept and the others refer to it.

    Payloads are compared by digest on narrow rows, and only pages that have a twin are
    joined, so a payload that a third of all pages share never meets in one task.
    """
    payload = F.coalesce("payload", F.lit(b""))
    digests = pages.filter(F.octet_length(payload) >= min_bytes).select("record_id", F.sha1(payload).alias("digest"))
    digests = materialise(digests, "digests")
    shared = digests.groupBy("digest").agg(F.max("record_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    revisits = (
        digests.join(shared.filter("n > 1"), "digest")
        .filter("record_id != owner")
        .select("record_id", F.col("owner").alias("refers_to"))
        .distinct()
    )
    return pages.join(revisits, "record_id", "left")


def write_archives(pages: DataFrame, folder: str, whole_stream: bool = False) -> DataFrame:
    """Write ``pages`` (record_id, url, payload, refers_to) as one archive per partition.
    ``whole_stream`` compresses each file as a single gzip stream.  Returns (archive, records)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, count, out, stream = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            for page, url, payload, refers_to in zip(*batch.columns):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    stream = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) if whole_stream else None
                record = format_record(page.as_py() or "", url.as_py(), payload.as_py() or b"", refers_to.as_py())
                (stream or out).write(record if stream else gzip.compress(record, 3, mtime=0))
                count += 1
        if out is not None:
            if stream:
                stream.close()
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"]), pa.array([count])], names=["archive", "records"]
            )

    columns = [F.col(c).cast("string") for c in ("record_id", "url")]
    rows = pages.select(*columns, F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
    return materialise(rows.mapInArrow(write, "archive string, records long"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file of ``archives`` (archive) with one gzip member per record, and write its
    index beside it (tab-separated: offset, length, record id, type).  Returns the index of all."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from _rewrite_one(path)

    def _rewrite_one(path: str) -> Iterator[pa.RecordBatch]:
        source, at = _store(path)
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name, offset, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
        with (
            source.open_input_stream(at, compression=None) as packed,
            gzip.GzipFile(fileobj=packed) as stream,
            store.open_output_stream(f"{root}/{name}", compression=None) as out,
            store.open_output_stream(f"{root}/{name}.idx", compression=None) as index,
        ):
            for fields, head, block in split_records(stream):
                member = gzip.compress(head + block + b"\r\n\r\n", 3, mtime=0)
                out.write(member)
                row = (f"{folder}/{name}", offset, len(member), _page(fields.get("warc-record-id")), fields.get("warc-type"))
                index.write(("\t".join(map(str, row[1:])) + "\n").encode())
                rows.append(row)
                offset += len(member)
                if len(rows) == 10_000:
                    yield _index_batch(rows)
                    rows = []
        if rows:
            yield _index_batch(rows)

    # one file is one unit of work, since a gzip stream can only be inflated from its start
    dealt = archives.select("archive").repartition(max(1, archives.count()))
    return materialise(dealt.mapInArrow(rewrite, INDEX_SCHEMA), "archive-index")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["archive", "offset", "length", "record_id", "record_type"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` points to.  A revisit has no payload but the length and digest of the
    payload it stands for; a response whose payload does not match its digest raises ``ValueError``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != path:
                    if source:
                        source.close()
                    store, at = _store(archive)
                    path, source = archive, store.open_input_file(at)
                rows.append(_parse_member(source.read_at(length, offset)))
                if len(rows) == 500:
                    yield _record_batch(rows)
                    rows = []
            if rows:
                yield _record_batch(rows)
        if source:
            source.close()

    size = index.agg(F.sum("length")).first()[0] or 0
    dealt = index.select("archive", "offset", "length").repartitionByRange(
        max(1, round(size / READ_BYTES)), "archive", "offset"
    )
    return dealt.sortWithinPartitions("archive", "offset").mapInArrow(read, READ_SCHEMA)


def _parse_member(member: bytes) -> tuple:
    fields, _, block = next(split_records(io.BytesIO(gzip.decompress(member))))
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    page, refers_to = _page(fields.get("warc-record-id")), _page(fields.get("warc-refers-to"))
    return page, fields.get("warc-target-uri"), fields["warc-type"], refers_to, digest, size, None if revisit else payload


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [f.split()[0] for f in READ_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archive_report(records: DataFrame, id_type: str = "long") -> DataFrame:
    """Length, digest, type and reference of each record, without payloads."""
    return records.select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (record_id, url, payload) as whole streams, normalise them and read all records."""
    archives = write_archives(mark_revisits(pages), f"{folder}/streams", whole_stream=True)
    return read_records(normalise_archives(archives, f"{folder}/records"))
