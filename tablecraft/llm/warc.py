"""Writing and reading web archives (.warc.zst) with Zstandard.

An archive starts with a skippable frame that holds a compression dictionary; each record
follows as a frame of its own. Repeated payloads are stored once: the other records only
point to the one that has the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import new_folder, stage
from tablecraft.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
DICTIONARY_BYTES = 16 << 10
TRAINED_ON = 100  # payloads that an archive's dictionary is trained on
ARCHIVE_BYTES = 64 << 20  # a new archive begins beyond this size
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, n_records long, n_bytes long"
RECORDS = (
    "record_type string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}/{digest}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit has the headers of the payload but not the payload."""
    digest = payload_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if revisit else _record_id(page_id, digest),
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record; ValueError if version, headers or lengths are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not found:
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"malformed header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"missing headers: {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the record says {length} bytes but has {len(rest) - 4}")
    return headers, rest[:length]


def join_chunks(body: bytes) -> bytes:
    """An HTTP body sent in chunks, put together; one that isn't in chunks comes back as it is."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?", body[at:end]) if end >= 0 else None
        if not size:
            return body
        start, length = end + 2, int(size[1], 16)
        if not length:
            return b"".join(parts)
        if body[start + length : start + length + 2] != b"\r\n":
            return body
        parts.append(body[start : start + length])
        at = start + length + 2


def describe_record(record: bytes) -> tuple:
    """The values of ``RECORDS``, and the payload; checks a response's against length and digest.

    The payload is what follows the HTTP headers, if there are any. Where a record doesn't give
    its length or digest, they are those of the payload it has.
    """
    headers, block = parse_record(record)
    kind, http, sent = headers["warc-type"].lower(), {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, _, sent = block.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
        http = {name.strip().lower(): value.strip() for name, _, value in pairs}
    chunked = "chunked" in http.get("transfer-encoding", "").lower()
    payload = join_chunks(sent) if chunked else sent
    stated = http.get("content-length", "") if not chunked else ""
    length = int(stated) if stated.isdigit() else len(payload)
    method, _, digest = headers.get("warc-payload-digest", "").partition(":")
    digest = digest.upper() if method.lower() == "sha1" and len(digest) == 32 else None
    if kind == "response" and "warc-truncated" not in headers:
        # Some writers take the digest of the chunks as they were sent.
        if len(payload) != length or digest not in (None, payload_digest(payload), payload_digest(sent)):
            raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
        digest = payload_digest(payload)
    number = lambda name: int(headers[name]) if name in headers else None
    url = headers.get("warc-target-uri")
    url = url and url.removeprefix("<").removesuffix(">")
    return (kind, number("page-id"), url, length, digest or payload_digest(payload), number("refers-to-page-id")), payload


def write_archive_head(out, samples: list[bytes]) -> zstandard.ZstdCompressor:
    """Train a dictionary, write it as the leading frame, and return a compressor that uses it."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few or too uniform samples
        return zstandard.ZstdCompressor(write_checksum=True)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    return zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)


def read_records(source) -> Iterator[bytes]:
    """The records of an archive, one frame after the other; ``source`` is an open file."""
    data = source.read(CHUNK)
    decompressor = zstandard.ZstdDecompressor()
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size:
            more = source.read(CHUNK)
            if not more:
                raise ValueError("the archive ends within its dictionary")
            data += more
        dictionary, data = data[8 : 8 + size], data[8 + size :]
        if struct.unpack("<I", dictionary[:4])[0] == FRAME:
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while data := data or source.read(CHUNK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder`` and list these.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    page_id is a response and the others revisit it. Rows that share this page_id are all
    responses, and so are rows without a page_id if no equal page has one. A null html is an
    empty payload. Archives of failed task attempts are not in the returned list (archive,
    n_records, n_bytes).
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long_enough = F.length("payload") >= min_revisit_bytes
    groups = rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    joined = rows.join(groups.where("n > 1").drop("n").withColumn("repeats", F.lit(True)), "digest", "left")
    is_revisit = F.coalesce("repeats", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("first"))
    planned = joined.select(
        F.col("page_id").cast("string"), "url", "payload", F.col("first").cast("string"), is_revisit.alias("revisit")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, written = None, []
        number = lambda text: int(text) if isinstance(text, str) else None
        for batch in batches:
            for page_id, url, payload, first, revisit in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                    compressor = write_archive_head(out, [bytes(p) for p in batch["payload"][:TRAINED_ON]])
                    written.append([f"{folder}/{name}", 0, 0])
                url = url if isinstance(url, str) else None
                record = build_record(number(page_id), url, bytes(payload), number(first), revisit)
                out.write(compressor.compress(record))
                written[-1][1:] = written[-1][1] + 1, out.tell()
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame(written, columns=["archive", "n_records", "n_bytes"])

    return stage(planned.mapInPandas(write, MANIFEST), "archives")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of all ``archives`` (column archive), each file read by one task as a stream.

    Columns as in ``RECORDS`` and, with ``payloads``, the payload (empty for revisits). Records
    of all types are read, also those that other programs wrote, which have no page_id. A
    damaged record fails the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"] * payloads
        for batch in batches:
            for archive in batch["archive"]:
                files, path = FileSystem.from_uri(archive)
                rows = []
                with files.open_input_stream(path, compression=None) as source:
                    for record in read_records(source):
                        values, payload = describe_record(record)
                        rows.append((*values, payload) if payloads else values)
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows = []
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    spread = archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInPandas(read, RECORDS + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to archives and read back.

    Columns: page_id, payload_bytes, payload_digest, record_type (response or revisit) and
    refers_to (for revisits, the page that has the payload), then url.
    """
    archives = write_archives(read_table(spark, tables, "pages"), new_folder(spark, "warc"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return read_archives(archives).select(*columns)
