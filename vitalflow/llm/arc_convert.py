"""Converts legacy ARC web archives to WARC, and reads WARC archives back.

An ARC file names its version and the fields of its record lines in its first block.
Each record line then gives a URL, address, 14-digit time, type and the declared
length of the record that follows; version 2 adds result code, checksum, redirect,
offset and file name.  What WARC needs beyond that is made up from the record: an
identifier (from archive name and offset, so a rerun gives the same), an ISO time, a
record type and the SHA-1 of the payload.  Of large equal payloads one is kept as a
response and the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging

REVISIT_BYTES = 1000
FILE_BYTES = 64 << 20
RECORD = ("record_id string, url string, captured string, media_type string, kind string, capture_id long, "
          "http binary, payload binary, payload_bytes long, digest string")
# A record line has a URL, other fields, a 14-digit time among them, and ends in a length.
RECORD_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9]{14} [^\n]*[0-9]\r?$", re.MULTILINE)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """(offset, fields of the record line, record) of each record after the version block.

    Lengths count from the end of the record line, so a record may hold anything, and a
    URL may hold spaces.  The last record may be cut short.  Where a record line should be and
    none is, reading goes on at the next line that looks like one; what lies between
    is given with None for its fields.
    """
    at, fields = 0, []
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):  # records are set apart by a line end
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r") if end > 0 else ""
        parts = line.rsplit(" ", len(fields) - 1) if fields and not line.startswith("filedesc:") else line.split(" ")
        if len(parts) not in (5, 10) or not re.fullmatch("[0-9]+", parts[-1]):
            found = RECORD_LINE.search(content, end + 1) if end > 0 else None
            after = found.start() if found else len(content)
            yield at, None, content[at:after]
            at = after
            continue
        block = content[end + 1:end + 1 + int(parts[-1])]
        if parts[0].startswith("filedesc:"):
            lines = block.decode("utf-8", "replace").splitlines()
            fields = lines[1].split(" ") if len(lines) > 1 else []
            if len(fields) not in (5, 10):
                fields = []
        else:
            names = fields or ["URL", "IP-address", "Archive-date", "Content-type"] + (
                ["Result-code", "Checksum", "Location", "Offset", "Filename"] if len(parts) == 10 else []) + ["Archive-length"]
            yield at, dict(zip(names, parts)), block
        at = end + 1 + int(parts[-1])


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """(status line and headers, payload); a record that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, mark, payload = block.partition(b"\r\n\r\n")
    return head + mark, payload


def header(block: bytes, name: str) -> str | None:
    """First value of a header in a block of `name: value` lines."""
    for line in block.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def iso_time(digits: str) -> str:
    d = digits.ljust(14, "0") if digits.isdigit() else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _number(text: str | None) -> int | None:
    return int(text) if text and text.lstrip("-").isdigit() else None


def records(arcs: DataFrame, id_header: str) -> DataFrame:
    """One row per record of ARC archives (columns name, content); null content holds none.

    capture_id is the integer in the archived response's `id_header`, if any.  Bytes that belong to
    no record are left out; unread_parts lists them.
    """
    def parse(batches):
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for offset, fields, block in parse_arc(content or b""):
                    if fields is None:
                        continue
                    http, payload = split_http(block)
                    rows.append((
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}:{offset}')}", fields["URL"],
                        iso_time(fields["Archive-date"]), fields["Content-type"], "response" if http else "resource",
                        _number(header(http, id_header)), http, payload, len(payload), hashlib.sha1(payload).hexdigest()))
                if rows:
                    yield _batch(rows, batch_types)

    batch_types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.string()]
    return arcs.select("name", "content").mapInArrow(parse, RECORD)


def unread_parts(arcs: DataFrame) -> DataFrame:
    """(name, offset, n_bytes) of every part of ARC archives that has no readable record line."""
    def parse(batches):
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows = [(name, offset, len(block)) for offset, fields, block in parse_arc(content or b"") if fields is None]
                if rows:
                    yield _batch(rows, [pa.string(), pa.int64(), pa.int64()])

    return arcs.select("name", "content").mapInArrow(parse, "name string, offset long, n_bytes long")


def _batch(rows, types):
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [str(i) for i in range(len(types))])


def warc_record(r: dict) -> bytes:
    """One WARC 1.1 record, compressed on its own."""
    revisit = r["refers_to"] is not None
    block = r["http"] if revisit else r["http"] + r["payload"]
    media = "application/http;msgtype=response" if r["http"] else r["media_type"]
    lines = [f"WARC-Type: {'revisit' if revisit else r['kind']}", f"WARC-Record-ID: <{r['record_id']}>", f"WARC-Date: {r['captured']}",
             f"WARC-Target-URI: {r['url']}", f"WARC-Payload-Digest: sha1:{r['digest']}", f"Content-Type: {media}"]
    if revisit:
        lines += [f"WARC-Refers-To: <{r['refers_to']}>", f"WARC-Profile: {PROFILE}", f"WARC-Payload-Length: {r['payload_bytes']}"]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 1, mtime=0)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else f"file:///{folder.lstrip('/')}")


def write_warcs(found: DataFrame, folder: str) -> DataFrame:
    """Writes records (with refers_to) as WARC files below `folder`; returns (path, n_records).

    Every attempt of a task writes files of its own names and only finished ones are
    reported, so a lost executor leaves nothing half-written in the result.
    """
    def write(batches):
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        name, out, size, n = "", None, 0, 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                for row in batch[at:at + 100].to_pylist():
                    if out is None:
                        name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    packed = warc_record(row)
                    out.write(packed)
                    size, n = size + len(packed), n + 1
                    if size >= FILE_BYTES:
                        out.close()
                        out = None
                        yield _batch([(f"{folder}/{name}", n)], [pa.string(), pa.int64()])
        if out is not None:
            out.close()
            yield _batch([(f"{folder}/{name}", n)], [pa.string(), pa.int64()])

    return found.mapInArrow(write, "path string, n_records long")


def members(stream) -> Iterator[bytes]:
    """Gzip members of a file, one at a time."""
    unpack, out, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(1 << 20)):
        out.append(unpack.decompress(data))
        data = b""
        if unpack.eof:
            yield b"".join(out)
            data, unpack, out = unpack.unused_data, zlib.decompressobj(31), []


def read_warcs(files: DataFrame, id_header: str) -> DataFrame:
    """(record_id, record_type, capture_id, payload_bytes, payload_digest, refers_to) of every record in `path` files.

    Digest and size of a response are taken from its payload, those of a revisit from its headers.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = file_system(path)
                rows = []
                with store.open_input_stream(name, compression=None) as stream:
                    for record in members(stream):
                        head, _, block = record.partition(b"\r\n\r\n")
                        http, payload = split_http(block[:int(header(head, "Content-Length"))])
                        kind, refers = header(head, "WARC-Type"), header(head, "WARC-Refers-To")
                        whole = kind != "revisit"
                        rows.append((header(head, "WARC-Record-ID").strip("<>"), kind, _number(header(http, id_header)),
                                     len(payload) if whole else _number(header(head, "WARC-Payload-Length")),
                                     hashlib.sha1(payload).hexdigest() if whole else header(head, "WARC-Payload-Digest")[5:],
                                     refers and refers.strip("<>")))
                        if len(rows) == 1000:
                            yield _batch(rows, types)
                            rows = []
                if rows:
                    yield _batch(rows, types)

    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return files.select("path").mapInArrow(read, "record_id string, record_type string, capture_id long, payload_bytes long, "
                                                 "payload_digest string, refers_to string")


def convert(arcs: DataFrame, id_header: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Converts ARC archives (name, content) to WARC files in shared storage; returns (path, n_records).

    Of records with equal payloads of at least `revisit_bytes`, that with the largest
    capture_id (none is smallest; ties: record_id) stays a response.
    """
    staging = Staging(arcs.sparkSession, "warc")
    found = records(arcs, id_header)
    newest = F.max(F.struct(F.coalesce("capture_id", F.lit(-(1 << 63))).alias("c"), "record_id"))
    kept = (found.where(f"payload_bytes >= {revisit_bytes}").groupBy("digest")
            .agg(newest.alias("newest"), F.count("*").alias("n")).where("n > 1")
            .select("digest", F.col("newest.record_id").alias("response")))
    marked = (found.join(kept, "digest", "left")
              .withColumn("refers_to", F.when((F.col("payload_bytes") >= revisit_bytes) & (F.col("response") != F.col("record_id")),
                                              F.col("response"))))
    return staging.write(write_warcs(marked, f"{staging.root}/archives"))


def page_records(arcs: DataFrame, id_header: str) -> DataFrame:
    """What the converted archives of captured pages hold, read back: one row per page, refers_to as page id."""
    n = max(2, arcs.sparkSession.sparkContext.defaultParallelism)
    files = convert(arcs, id_header)
    read = read_warcs(files.repartition(n), id_header)
    names = read.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("capture_id").alias("target"))
    return read.join(names, "refers_to", "left").select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("target").alias("refers_to"))
