"""Web archives (WARC 1.0): write pages as records, and read archives back even where they are damaged.

Archives are read as streams. Each record is checked: its compressed member, its lengths and its
digests. After a failed check the reader looks for the next place at which a valid record
starts, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import ship_package

#: Payloads below this size are stored in full each time.
REVISIT_BYTES = 100
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 256 << 20
#: Parts into which records with one digest are split, since a third of all pages may be copies.
SALTS = 32
#: Bytes read at a time, bytes decompressed at a time, and the longest header of a plain record.
BLOCK, STEP, HEADER = 1 << 20, 1 << 14, 1 << 16
VERSION, MEMBER, END = b"WARC/1.", b"\x1f\x8b\x08", b"\r\n\r\n"
STARTS = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = ("archive string, start long, end long, problem string, record_id string, record_type string, url string, "
          "refers_to string, payload binary, payload_bytes long, payload_digest string")


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed record; a revisit names the record that holds its payload and leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and SAME_PAYLOAD, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + END) + packer.flush()


class Archive:
    """An archive opened for reading at any place, on any file system that pyarrow knows."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        self.size, self.at, self.held = self.file.size(), 0, b""

    def read(self, start: int) -> memoryview:
        """Some bytes from ``start`` on, at least a longest header if there are as many."""
        if not self.at <= start <= self.at + len(self.held) - min(HEADER, self.size - start):
            self.at, self.held = start, self.file.read_at(BLOCK, start)
        return memoryview(self.held)[start - self.at:]

    def next_start(self, start: int) -> int:
        """The next place from ``start`` on where a record may start, or the end of the archive."""
        while start < self.size:
            part = self.read(start)
            if hit := STARTS.search(part):
                return start + hit.start()
            start += max(len(part) - len(VERSION) + 1, 1)
        return self.size


class Damaged(Exception):
    """A record that fails a check; ``end`` is where it ends if that is certain."""

    def __init__(self, problem: str, end: int | None = None):
        super().__init__(problem)
        self.problem, self.end = problem, end


def unpack(archive: Archive, start: int) -> tuple[bytes, int]:
    """The content of the compressed member at ``start``, and its end."""
    member, parts, at = zlib.decompressobj(31), [], start
    while not member.eof:
        packed = archive.read(at)[:STEP]
        if not packed:
            raise Damaged("member is cut short")
        try:
            parts.append(member.decompress(packed))
        except zlib.error:
            raise Damaged("member cannot be decompressed") from None
        if at == start and not parts[0].startswith(VERSION):
            raise Damaged("member holds no record")
        at += len(packed)
    return b"".join(parts), at - len(member.unused_data)


def fields_of(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space goes on with the one before."""
    unfolded = lines.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in unfolded[1:])}


def length_of(fields: dict[str, str], problem: str) -> int:
    text = fields.get("content-length", "")
    if not (text.isascii() and text.isdigit()):
        raise Damaged(problem)
    return int(text)


def check(name: str, data: bytes, fields: dict[str, str]) -> str:
    """The SHA-256 of ``data``, once it agrees with the header if that names a SHA-256 in hexadecimal digits."""
    found = hashlib.sha256(data).hexdigest()
    method, _, told = fields.get(f"warc-{name}-digest", "").partition(":")
    if method.lower() in ("sha256", "sha-256") and len(told) == 64 and told.lower() != found:
        raise Damaged(f"{name} digest differs")
    return found


def parse(head: bytes, block: bytes) -> tuple:
    """The values of a record from its header and block, checked against its digests."""
    fields = fields_of(head)
    check("block", block, fields)
    kind, payload, size = fields.get("warc-type", ""), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        size = length_of(fields_of(http), "no payload length") if kind == "revisit" else len(payload)
    if kind == "revisit":
        payload, digest = None, fields.get("warc-payload-digest", "").partition(":")[2]
    else:
        digest = check("payload", payload, fields)
    names = [fields[n].strip("<>") if n in fields else None for n in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
    return *names, payload, size, digest


def packed_record(archive: Archive, start: int) -> tuple[tuple, int]:
    """The record of the member at ``start`` and the member's end."""
    data, end = unpack(archive, start)
    try:
        head, mark, rest = data.partition(END)
        size = length_of(fields_of(head), "no record length")
        if not mark or rest[size:] != END:
            raise Damaged("record length differs")
        return parse(head, rest[:size]), end
    except Damaged as bad:
        raise Damaged(bad.problem, end) from None


def plain_record(archive: Archive, start: int) -> tuple[tuple, int]:
    """The uncompressed record at ``start`` and its end."""
    head, mark, _ = bytes(archive.read(start)[:HEADER]).partition(END)
    if not mark:
        raise Damaged("header has no end")
    at = start + len(head) + len(END)
    end = at + length_of(fields_of(head), "no record length") + len(END)
    if end > archive.size:
        raise Damaged("record is cut short")
    if archive.file.read_at(len(END), end - len(END)) != END:
        raise Damaged("record length differs")
    return parse(head, archive.file.read_at(end - at - len(END), at)), end


def records(archive: Archive) -> Iterator[tuple]:
    """Records and gaps in order: start, end, problem (None for records) and the record's values."""
    at, gap, problem = 0, None, None
    while at < archive.size:
        sign = bytes(archive.read(at)[:len(VERSION)])
        try:
            if sign.startswith(MEMBER):
                found, end = packed_record(archive, at)
            elif sign == VERSION:
                found, end = plain_record(archive, at)
            else:
                raise Damaged("no record starts here")
        except Damaged as bad:
            gap, problem = (at, bad.problem) if gap is None else (gap, problem)
            at = bad.end or archive.next_start(at + 1)
            continue
        if gap is not None:
            yield gap, at, problem, *[None] * 7
            gap = None
        yield at, end, None, *found
        at = end
    if gap is not None:
        yield gap, archive.size, problem, *[None] * 7


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``archive`` (paths), and the gaps between them.

    Compressed and plain archives are known by their content. A record has its place (``start``,
    ``end``), id, type, url, payload with size and SHA-256, and the id it ``refers_to`` if it is a
    revisit, which has no payload of its own. A gap has its place and the first ``problem`` found in
    it, else null. A damaged record never takes its neighbours with it. Empty archives give no
    rows. Each archive is one task, which holds one record at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(archives.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in records(Archive(path)):
                    rows.append((path, *row))
                    size += row[1] - row[0]
                    if size > BLOCK:
                        yield batch_of(rows, schema)
                        rows, size = [], 0
                yield batch_of(rows, schema)

    names = archives.select("archive").where("archive is not null")
    return names.coalesce(1).repartition(max(names.count(), 1)).mapInArrow(run, RECORD)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (``record_id``, ``url``, ``html``) and list the archives.

    A null html is an empty payload. Of rows with equal payloads of at least ``REVISIT_BYTES``, that
    with the smallest id holds the payload and the others are revisits of it; rows that repeat
    that id hold it again. A null id is never referred to. Ids are compared by their own type and
    written as ``urn:page:<id>``. Each task writes archives of its own under ``folder``; the list
    (``archive, records, bytes``) names those of finished tasks only, so a task that is repeated
    adds nothing. Without rows the list is empty.
    """
    ship_package(pages.sparkSession)
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("record_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    copies = large.groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("record_id", "url"), F.lit(SALTS)).cast("int"))
    known = salted.join(copies, ["digest", "salt"], "left")
    date, refers_to = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), F.when(~F.col("first").eqNullSafe(F.col("record_id")), F.col("first"))

    def urn(record_id):
        return F.concat(F.lit("urn:page:"), record_id.cast("string"))

    def run(batches):
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(f"{base}/archives")
        out, done = None, []
        for batch in batches:
            for record_id, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, n = f"archives/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                data = record(record_id or f"urn:uuid:{uuid.uuid4()}", url, payload, digest, first, date)
                out.write(data)
                size, n = size + len(data), n + 1
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", n, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", n, size))
        yield batch_of(done, pa.schema([("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    written = known.select(urn(F.col("record_id")), "url", "payload", "digest", urn(refers_to)).mapInArrow(run, "archive string, records long, bytes long")
    written.write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")
