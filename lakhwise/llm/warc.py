"""Web archives: write pages as WARC files and read such files back.

Each record is a gzip member of its own, so a reader can start at any record. Pages with
the same payload are stored once; the others become revisit records that point to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakhwise.llm.shared import written

#: Smallest payload that is worth a revisit record.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """``headers`` have lower-case names."""

    headers: dict[str, str]
    block: bytes


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    content = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return packer.compress(content) + packer.flush()


def header_fields(lines: bytes) -> dict[str, str]:
    """Fields by lower-case name. A line that starts with white space continues the one before."""
    joined = re.sub(rb"\r\n[ \t]+", b" ", lines).decode(errors="replace")
    fields = (line.partition(":") for line in joined.split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_digest(label: str | None) -> tuple[str, str] | None:
    """Algorithm and lower-case hex digits of a ``sha1:...`` label, which may be in base 32 or hex;
    None if it is missing or of an unknown algorithm."""
    algorithm, _, value = (label or "").partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    value = value.strip()
    if len(value) != 2 * hashlib.new(algorithm).digest_size:
        try:
            value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
        except ValueError:
            pass  # neither form: it will equal no digest
    return algorithm, value.lower()


def read_records(stream) -> Iterator[Record]:
    """Every record of an open archive, in order, holding one record at a time."""
    data = stream.read(READ_BYTES)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise EOFError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(READ_BYTES)
        data = data or stream.read(READ_BYTES)
        content = b"".join(parts)
        head, _, rest = content.partition(b"\r\n\r\n")
        version, _, lines = head.partition(b"\r\n")
        version, headers = version.decode(errors="replace"), header_fields(lines)
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
            raise ValueError("the record's length does not match its content")
        yield Record(headers, rest[:length])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", max_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page under ``folder`` and return the archives' ``path``s.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the smallest id
    is stored whole. A null ``html`` is an empty payload and a null url leaves the target
    out; control characters in urls are percent-encoded. A task that runs again writes new
    files, and only those of finished tasks are returned.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    firsts = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("uses")).filter("uses > 1").drop("uses"))
    today = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder_path = fs.FileSystem.from_uri(folder)
        files.create_dir(folder_path, recursive=True)
        out, size = None, 0
        for batch in batches:
            for page, url, data, digest, first in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = files.open_output_stream(f"{folder_path}/{name}", compression=None), 0
                data, page, first = data.as_py(), page.as_py(), first.as_py()
                revisit = first is not None and first != page
                headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": today,
                           "WARC-Record-ID": f"<{_PAGE}{'' if page is None else page}>",
                           "WARC-Payload-Digest": f"sha256:{digest.as_py()}",
                           "Content-Type": "application/http; msgtype=response"}
                if url.is_valid:
                    headers["WARC-Target-URI"] = "".join(c if c.isprintable() else "%" + c.encode().hex("%") for c in url.as_py())
                if revisit:
                    headers |= {"WARC-Refers-To": f"<{_PAGE}{first}>", "WARC-Profile": _PROFILE}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n"
                content = record_bytes(headers, http.encode() + (b"" if revisit else data))
                out.write(content)
                size += len(content)
                if size >= max_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"]})

    return written(rows.join(firsts, "digest", "left").select("id", "url", "payload", "digest", "first")
                   .mapInArrow(scan, "path string"), "archives")


def read_archives(paths: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per response or revisit record of the archives in column ``path``.

    ``record_id`` and ``refers_to_record`` are the record ids in the headers; ``page_id`` and
    ``refers_to`` are the page ids in them, null in archives that others wrote.
    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload; for a revisit
    they are what its headers say, or null. ``digest_ok`` tells whether a stored payload has the
    length and the digest (MD5, SHA-1, SHA-256 or SHA-512) that its headers claim, and is null
    if they name no digest. ``payload`` is null for a revisit. Other kinds of records are passed
    over; a damaged archive raises an error; no paths give no rows. One record at a time is held.
    """
    kind = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
            "digest_ok boolean, record_id string, refers_to_record string")
    names = [c.split()[0] for c in kind.split(", ")] + ["payload"] * with_payload

    def rows(path: str) -> Iterator[tuple]:
        files, name = fs.FileSystem.from_uri(path)
        with files.open_input_stream(name, compression=None) as stream:
            for record in read_records(stream):
                head = record.headers
                record_type = head.get("warc-type", "").lower()
                if record_type not in ("response", "revisit"):
                    continue
                http, payload = {}, record.block
                if head.get("content-type", "").lower().startswith("application/http"):
                    status, _, payload = record.block.partition(b"\r\n\r\n")
                    http = header_fields(status)
                length = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
                claimed = parse_digest(head.get("warc-payload-digest"))
                if record_type == "revisit":
                    payload, ok = None, True
                    digest = claimed[1] if claimed and claimed[0] == "sha256" else None
                else:
                    whole = length in (None, len(payload)) or "transfer-encoding" in http
                    ok = whole and hashlib.new(claimed[0], payload).hexdigest() == claimed[1] if claimed else None
                    length, digest = len(payload), hashlib.sha256(payload).hexdigest()
                own, other = head.get("warc-record-id"), head.get("warc-refers-to")
                yield (_page(own), head.get("warc-target-uri"), record_type, _page(other), length, digest, ok, own, other,
                       *([payload] * with_payload))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string(),
                 pa.binary()]
        pack = lambda held: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += 200 + (len(row[-1] or b"") if with_payload else 0)
                    if size >= READ_BYTES:
                        yield pack(held)
                        held, size = [], 0
                if held:
                    yield pack(held)

    paths = paths.select("path")
    return (paths.repartition(max(1, paths.count()))
            .mapInArrow(scan, kind + ", payload binary" * with_payload))


def _page(uri: str | None) -> int | None:
    number = re.fullmatch(rf"<?{_PAGE}(-?\d+)>?", uri or "")
    return int(number[1]) if number else None
