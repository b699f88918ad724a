"""Web archives (WARC) packaged in ZIP files: writing, and reading records by byte range.

An archive stores two members without compression: the WARC file, each record
compressed on its own, and an index with every record's offset and length.
Readers parse the ZIP directory, also in its 64-bit form, find where the members
lie and read just the ranges they need; nothing is extracted. Files are reached
through Arrow's file systems, so folders may be local, shared or in an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm.tables import checkpointed, read
from ticketscope.sources.catalog import run_folder

RANGES_A_TASK = 4
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; Spark's s3a:// and s3n:// name the same store as s3://."""
    local = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", path))
    return (fs.LocalFileSystem(), local) if "://" not in local else fs.FileSystem.from_uri(local)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Decide which pages repeat another's payload.

    `pages` has page_id, url and html. The payload is the html in UTF-8, null
    being empty. Of equal payloads of at least `least_bytes`, the one with the
    smallest page_id is a response and the others refer to it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    first = checkpointed(digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("digest", "first"))
    return (pages.withColumn("digest", F.sha2("html", 256)).join(first, "digest", "left")
            .select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = answer + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 1, mtime=0)


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", max_bytes: int = 1 << 28) -> DataFrame:
    """Write the rows of `with_revisits` as archives of about `max_bytes` under `folder`; (path, records) of each.

    Each attempt of a task writes files of its own names, and only those of the
    attempt that succeeded are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < max_bytes:
                        data = _record(row["page_id"], row["url"], row["html"].encode("utf-8", "surrogatepass"), row["digest"],
                                       row["refers_to"], date)
                        member.write(data)
                        index.append(f'{row["page_id"]} {json.dumps({"offset": at, "length": len(data)})}\n')
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX_MEMBER, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return checkpointed(records.mapInArrow(write, "path string, records long"))


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member, from the ZIP directory at the file's end."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            file.seek(header + 26)
            members[name] = header + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + n_name + n_extra + n_comment
    return members


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record; its digest is computed from the payload if it holds one.

    `url` is as archived, with blanks and control characters percent-encoded.
    """
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = fields["WARC-Type"] == "response"
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI"),
            "payload_bytes": len(payload) if full else int(re.search(rb"Content-Length: (\d+)", answer)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if full else None}


def read_archives(archives: DataFrame, with_payload: bool = True, batch_bytes: int = 4 << 20) -> DataFrame:
    """All records of the archives at `path`; a revisit has no payload of its own.

    Tasks share the ranges of the indexes, so one large archive is read by many.
    Their number grows with the bytes: `RANGES_A_TASK` ranges of `batch_bytes` each.
    """

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, name = open_folder(path)
            with system.open_input_file(name) as file:
                members = stored_members(file)
                at, length = members[INDEX_MEMBER]
                file.seek(at)
                index = [json.loads(line.split(" ", 1)[1]) for line in file.read(length).decode().splitlines()]
            first, group = members[WARC_MEMBER][0], []
            for k, entry in enumerate(index):
                group.append(entry["length"])
                if sum(group) >= batch_bytes or k == len(index) - 1:
                    yield pa.RecordBatch.from_pydict({"path": [path], "offset": [first + entry["offset"] + entry["length"] - sum(group)],
                                                      "lengths": pa.array([group], pa.list_(pa.int64()))})
                    group = []

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for piece in (row for batch in batches for row in batch.to_pylist()):
            system, name = open_folder(piece["path"])
            with system.open_input_file(name) as file:
                file.seek(piece["offset"])
                rows = [parse_record(file.read(n)) for n in piece["lengths"]]
            if not with_payload:
                rows = [row | {"payload": None} for row in rows]
            for k in range(0, len(rows), 256):
                yield pa.RecordBatch.from_pylist(rows[k:k + 256], kind)

    ranges = checkpointed(archives.select("path").mapInArrow(located, "path string, offset long, lengths array<long>"))
    return ranges.repartition(-(-ranges.count() // RANGES_A_TASK) or 1).mapInArrow(fetched, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report each record as read back."""
    archives = write_archives(with_revisits(read(spark, folder, "pages")), run_folder(spark, "archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
