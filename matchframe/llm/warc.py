"""Web pages as Zstandard-compressed WARC archives, written and read back.

An archive starts with a skippable frame that holds a compression dictionary.
Then each record is a frame of its own, so a reader can start at any record.
Pages with equal contents are stored once; the others revisit that record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import zstandard as zstd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from matchframe.session import cut_lineage, run_dir

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
LEAST = 100  # bytes from which equal payloads are stored once
SAMPLE = 1 << 20  # bytes of an archive's first payloads that its dictionary learns from
SIZE = 64 << 20  # payload bytes after which the next archive begins
CHUNK = 1 << 20


def _store(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _dictionary(samples: list[bytes]) -> zstd.ZstdCompressionDict:
    try:
        return zstd.train_dictionary(16 << 10, samples)
    except zstd.ZstdError:  # too few samples: their own bytes serve
        raw = b"".join(samples)[: 16 << 10].ljust(8, b" ")
        return zstd.ZstdCompressionDict(raw, dict_type=zstd.DICT_TYPE_RAWCONTENT)


def record(page: dict, date: str) -> bytes:
    """A page's WARC record.  A revisit has the response's header and no payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    line, *fields = head.split(b"\r\n")
    if not re.match(first, line):
        raise ValueError(f"a record starts with {line[:40]!r}")
    text = lambda b: b.strip().decode(errors="replace")
    return {text(k).lower(): text(v) for k, _, v in (f.partition(b":") for f in fields)}, rest


def _has_digest(payload: bytes, digest: str) -> bool:
    """Whether ``digest`` is that of the payload; one of an unknown kind can't be told and passes."""
    kind, _, value = digest.partition(":")
    if kind.lower() == "sha256":
        return value.lower() == hashlib.sha256(payload).hexdigest()
    if kind.lower() == "sha1" and len(value) == 32:
        return value.upper() == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return True


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes] | None:
    """WARC headers, HTTP headers and payload of a page's record; None for records of other types.

    Raises ValueError if lengths or digest disagree.  A response without an HTTP length
    or a digest isn't checked for it, nor is one that was cut or sent in chunks.
    """
    warc, rest = _headers(data, rb"WARC/1\.[01]$")
    length = int(warc["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc.get('warc-record-id')}: the block doesn't end after {length} bytes")
    kind = warc["warc-type"]
    if kind not in ("response", "revisit") or (length and not warc.get("content-type", "").startswith("application/http")):
        return None
    http, payload = _headers(rest[:length], rb"HTTP/\d") if length else ({}, b"")
    if kind == "response" and "warc-truncated" not in warc and "transfer-encoding" not in http:
        if len(payload) != int(http.get("content-length", len(payload))):
            raise ValueError(f"{warc['warc-record-id']}: {len(payload)} bytes of payload, not {http['content-length']}")
        if not _has_digest(payload, warc.get("warc-payload-digest", "")):
            raise ValueError(f"{warc['warc-record-id']}: the payload has another digest")
    return warc, http, payload


def read_archive(file) -> Iterator[bytes]:
    """The records of an archive, one at a time.  One that starts with a record has no dictionary."""
    rest = file.read(8)
    if rest.startswith(ZSTD_MAGIC):
        reader = zstd.ZstdDecompressor()
    else:
        magic, length = struct.unpack("<II", rest)
        if magic != DICTIONARY_MAGIC:
            raise ValueError("the archive doesn't start with a dictionary frame")
        raw, rest = file.read(length), b""
        if raw.startswith(ZSTD_MAGIC):
            raw = zstd.ZstdDecompressor().decompress(raw)
        reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(raw))
    while rest := rest or file.read(CHUNK):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``; returns their ``path`` and ``records``.

    The first page (smallest id) of each payload of at least ``LEAST`` bytes is a
    response that the others revisit.  Smaller payloads are all responses.  A null
    html is empty.  Rows that repeat an id are each written.  Tasks that run twice
    leave archives that the returned list doesn't name.  ``folder`` is a URI that all
    executors reach through pyarrow.
    """
    pages = pages.select("page_id", "url", "html")
    digest = F.unhex(F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))
    long = F.octet_length("html") >= LEAST
    shared = (
        pages.where(long)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    rows = pages.withColumn("digest", F.when(long, digest)).join(shared, "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    rows = rows.select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        pages = (page for batch in batches for one in range(0, batch.num_rows, 64) for page in batch.slice(one, 64).to_pylist())
        ahead = next(pages, None)
        while ahead:
            first, size = [], 0
            while ahead and size < SAMPLE:
                first.append(record(ahead, date))
                size += len(first[-1])
                ahead = next(pages, None)
            learned = _dictionary(first)
            packer = zstd.ZstdCompressor(dict_data=learned, write_content_size=True)
            name, count = f"pages-{uuid4().hex}.warc.zst", 0
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                head = learned.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(head)) + head)
                for data in first:
                    out.write(packer.compress(data))
                    count += 1
                del first
                while ahead and size < SIZE:
                    data = record(ahead, date)
                    out.write(packer.compress(data))
                    count, size = count + 1, size + len(data)
                    ahead = next(pages, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return rows.mapInArrow(write, "path string, records long")


def read_records(archives: DataFrame) -> DataFrame:
    """Every page's record of the archives at ``path``, checked: one row each, in any order.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of the
    full payload, also for a revisit), ``record_type``, ``refers_to`` and ``html``
    (null for a revisit).  A damaged record ends the job with an error.

    Archives from elsewhere are read too: records of other types are left out, ids that
    aren't those of pages are null, and so are a revisit's length and digest if the
    record doesn't state them.  Bytes that aren't UTF-8 are replaced in ``html``.
    """

    def page(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def row(warc: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
        if warc["warc-type"] == "response":
            size, digest, html = len(payload), hashlib.sha256(payload).hexdigest(), payload.decode(errors="replace")
        else:
            stated = re.fullmatch("sha256:(.*)", warc.get("warc-payload-digest", ""))
            size, digest, html = http.get("content-length"), stated and stated[1], None
        return (
            page(warc.get("warc-record-id")), warc.get("warc-target-uri"), None if size is None else int(size), digest,
            warc["warc-type"], page(warc.get("warc-refers-to")), html,
        )

    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    fields += [("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column("path").to_pylist():
                store, name = _store(path)
                with store.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for data in read_archive(file):
                        if found := parse(data):
                            rows.append(row(*found))
                            size += len(data)
                        if size > 4 << 20:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return archives.select("path").mapInArrow(read, schema)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` to archives in the shared folder and reads all records back."""
    spark = pages.sparkSession
    folder = run_dir(spark, "warc")
    store, base = _store(folder)
    store.create_dir(base)
    archives = cut_lineage(write_archives(pages, folder), "archives")
    # one task for each archive
    return read_records(archives.repartition(max(1, archives.count()), "path"))
