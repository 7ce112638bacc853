"""Web archives (WARC): writing them, giving every record its own gzip member, and reading records by offset.

Archives are read and written by the tasks themselves, through the file system that the path names
(local, HDFS or an object store).
"""

from __future__ import annotations

import base64
import datetime as _dt
import gzip
import json
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored

_CHUNK = 1 << 20
_ID = "<urn:record:{}>"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = pa.schema([("archive", pa.string()), ("n_records", pa.int64())])
_RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
_INDEX = "record_id string, record_type string, offset bigint, length bigint"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def _head(fields: dict[str, object]) -> bytes:
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def _record(record_id: str, url: str | None, payload: bytes, sha1: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The bytes of a response, or of a revisit, which has the header of the page but not its payload."""
    http = _HTTP.format(len(payload)).encode()
    yield _head({
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": _ID.format(quote(record_id)),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Profile": _SAME_PAYLOAD if refers_to is not None else None,
        "WARC-Refers-To": None if refers_to is None else _ID.format(quote(refers_to)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if refers_to is not None else len(payload)),
    })
    yield http
    if refers_to is None:
        yield payload
    yield b"\r\n\r\n"


def _write(folder: str, date: str, most: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = _open(folder)
        system.create_dir(at)
        rows = (row for batch in slices(batches, 2) for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            # A repeated task writes files of new names; only those it reports are ever read.
            name, count, size = f"{uuid4().hex}.warc.gz", 0, 0
            with system.open_output_stream(f"{at}/{name}", compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0) as stream:
                while row is not None and size < most:
                    payload = row["payload"] or b""
                    for part in _record(row["record_id"], row["url"], payload, row["sha1"], row["refers_to"], date):
                        stream.write(part)
                    count, size = count + 1, size + len(payload)
                    row = next(rows, None)
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "n_records": count}], _FILES)

    return write


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, archive_bytes: int = 256 << 20, date: str | None = None) -> DataFrame:
    """Write a record for every page into gzip-compressed archives under ``folder``.

    ``pages`` has record_id (any type that can be ordered), url and payload (binary; NULL is empty). Of the pages with equal
    payloads of ``least_revisit`` bytes or more, the one with the smallest id is written as a response
    and the others as revisits of it; rows with that same id are responses, too. Other columns are
    ignored. Each archive is one gzip stream of about ``archive_bytes`` before compression. Returns the
    archives with their numbers of records; an empty table gives none.
    """
    date = date or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("payload", F.lit(b""))
    hashed = pages.select("record_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = hashed.where(F.octet_length("payload") >= least_revisit).groupBy("sha1").agg(
        F.min("record_id").alias("first"), F.count("*").alias("copies")
    )
    repeated = stored(repeated.where("copies > 1").drop("copies"))
    if repeated.count() <= 100_000:  # about 10 MB; the pages then stay where they are
        repeated = F.broadcast(repeated)
    revisit = (F.octet_length("payload") >= least_revisit) & (F.col("first") != F.col("record_id"))
    records = hashed.join(repeated, "sha1", "left").select(
        F.col("record_id").cast("string"), "url", "payload", "sha1", F.when(revisit, F.col("first").cast("string")).alias("refers_to")
    )
    return stored(records.mapInArrow(_write(folder, date, archive_bytes), "archive string, n_records bigint"))


def _fields(stream) -> dict[str, str] | None:
    """The header fields of the next record, with lower-case names; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("no record starts where the last one ends")
    fields = {":version": line.decode().strip()}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _normalise(folder: str):
    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, at = _open(folder)
        target.create_dir(at)
        for source in (path for batch in batches for path in batch.column("archive").to_pylist()):
            name, count, offset = f"{uuid4().hex}.warc.gz", 0, 0
            system, path = _open(source)
            with (
                system.open_input_stream(path, compression=None) as packed,
                gzip.GzipFile(fileobj=packed) as stream,
                target.open_output_stream(f"{at}/{name}", compression=None) as out,
                target.open_output_stream(f"{at}/{name}.index.json", compression=None) as index,
            ):
                while (fields := _fields(stream)) is not None:
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    version = fields.pop(":version")
                    start, left = offset, int(fields["content-length"])
                    head = "".join([version, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()
                    offset += out.write(member.compress(head))
                    while left:
                        data = stream.read(min(left, _CHUNK))
                        if not data:
                            raise ValueError(f"{source} ends within a record")
                        left -= len(data)
                        offset += out.write(member.compress(data))
                    offset += out.write(member.compress(b"\r\n\r\n") + member.flush())
                    entry = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "offset": start, "length": offset - start}
                    index.write(json.dumps(entry).encode() + b"\n")
                    count += 1
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "n_records": count}], _FILES)

    return rewrite


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own and can be read alone.

    ``archives`` names files in its column archive. Each is inflated once, from start to end, by one
    task, which holds no more than a piece of a record. The new archives lie under ``folder``, each
    beside an index (``.index.json``) with the id, type, offset and length of every record. Header names
    become lower-case; their values and the content stay. A file that ends within a record raises an error.
    Returns the new archives with their numbers of records.
    """
    tasks = max(archives.count(), 1)
    spread = archives.select("archive").repartition(tasks)
    return stored(spread.mapInArrow(_normalise(folder), "archive string, n_records bigint"))


def _bare_id(value: str | None) -> str | None:
    return value and unquote(value.removeprefix("<urn:record:").removesuffix(">"))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, source = None, None
    for batch in batches:
        out, held = [], 0
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
            if archive != opened:
                system, path = _open(archive)
                opened, source = archive, system.open_input_file(path)
            source.seek(offset)
            record = gzip.decompress(source.read(length))
            head, _, body = record.partition(b"\r\n\r\n")
            fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
            http, _, payload = body[: int(fields["content-length"])].partition(b"\r\n\r\n")
            sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            out.append({
                "record_id": _bare_id(fields["warc-record-id"]),
                "record_type": fields["warc-type"],
                "url": fields.get("warc-target-uri"),
                "refers_to": _bare_id(fields.get("warc-refers-to")),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "payload_bytes": int(sizes[0]) if sizes else len(payload),
                "payload": None if fields["warc-type"] == "revisit" else payload,
            })
            held += len(payload)
            if held > 8 << 20:
                yield pa.RecordBatch.from_pylist(out, _RECORDS)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, _RECORDS)


def read_archives(archives: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """Read all records of normalised archives, each by its offset in the index.

    Tasks share the records by place, about ``task_bytes`` of compressed data each, so one archive can be
    read by many tasks. Returns record_id, record_type, url, refers_to, payload_digest, payload_bytes
    (of the full payload, also for a revisit) and payload (NULL for a revisit).
    """
    spark = archives.sparkSession
    files = [r.archive for r in archives.select("archive").collect()]  # one name per archive
    if not files:
        return spark.createDataFrame([], "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary")
    index = spark.read.schema(_INDEX).json([f"{name}.index.json" for name in files])
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.index\.json$", 1)
    folder = files[0].rpartition("/")[0]
    places = index.select(F.concat(F.lit(folder + "/"), name).alias("archive"), "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-size // task_bytes), spark.sparkContext.defaultParallelism)
    spread = places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return spread.mapInArrow(
        _read, "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
    )
