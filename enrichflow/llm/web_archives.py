"""Web pages written as WARC archives, and a splittable reader for such archives.

Every record is a gzip member of its own.  A reading task gets a byte range of an archive,
looks for the first gzip header in it whose content decodes to a record, and reads record
after record until one starts beyond its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators.enrich import stored_side
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table

#: A task reads ranges of about this many compressed bytes.
RANGE_BYTES = 32_000_000
#: Bytes fetched at once, and bytes unpacked at once.
_READ_BYTES, _UNPACK_BYTES = 1 << 20, 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_GZIP = 16 + zlib.MAX_WBITS
_EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, _GZIP).flush()

RECORD = ("archive string, position long, type string, record_id string, url string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary, intact boolean")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member; headers without a value are left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = False
        for batch in batches:
            out = []
            if batch.num_rows and not opened:
                opened = True
                out.append(_member({"WARC-Type": "warcinfo", "WARC-Date": date, "Content-Type": "application/warc-fields"},
                                   b"format: WARC File Format 1.1\r\n"))
            for page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                page_id, refers_to, payload = page_id.as_py(), refers_to.as_py(), payload.as_py() or b""
                url = url.as_py() and re.sub(r"[\0- \x7f]", lambda c: f"%{ord(c[0]):02X}", url.as_py())
                digest, revisit = _digest(payload), refers_to is not None
                name = f"urn:page:{page_id}" if page_id is not None else f"urn:sha1:{_digest(f'{url} {digest}'.encode())}"
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                out.append(_member({
                    "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
                    "WARC-Target-URI": url or None, "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                }, http.encode() + (b"" if revisit else payload)))
            # The last byte of a member is the top byte of its length, 0 below 16 MB; the
            # writer adds that byte.  Longer records are followed by an empty member.
            out = [m if m[-1] == 0 else m + _EMPTY_MEMBER for m in out]
            yield pa.record_batch({"member": pa.array([m[:-1] for m in out], pa.binary())})
    return run


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest
    ``page_id`` is written as response; the others become revisit records, which name it and
    leave the payload out.  Rows that repeat that ``page_id`` are responses too, and so are
    all pages without an id whose payload no page with an id has.  A null payload is empty, a
    null address is left out, and blanks and control characters in addresses are escaped.

    Spark commits the files, so a lost task leaves no half record behind.  They carry Spark's
    names (``part-*.txt``), and each is a complete WARC file.  ``date`` is the time of all records
    (``2026-01-31T00:00:00Z``), by default now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = stored_side(rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1 and latest is not null").drop("copies"))
    linked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.expr("if(page_id <=> latest, null, latest)").alias("refers_to"))
    members = linked.mapInArrow(_members(date), "member binary")
    members.select(F.col("member").cast("string")).write.mode("errorifexists").option("lineSep", "\0").text(folder)


class _Archive:
    """Bytes of an archive from a position on, read in pieces."""

    def __init__(self, path: str):
        if path.startswith("file:"):
            system, name = pa.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        elif "://" in path:
            system, name = pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
        else:
            system, name = pa.fs.LocalFileSystem(), path
        self.file = system.open_input_file(name)
        self.start, self.data = 0, b""

    def _fetch(self, at: int) -> int:
        """Have the bytes from position ``at`` on at hand; returns where they are in ``data``."""
        if not self.start <= at < self.start + len(self.data) - len(_MAGIC):
            self.file.seek(at)
            self.start, self.data = at, self.file.read(_READ_BYTES)
        return at - self.start

    def piece(self, at: int) -> bytes:
        """Some bytes from position ``at`` on; none at the end."""
        first = self._fetch(at)
        return self.data[first:first + _UNPACK_BYTES]

    def find_magic(self, at: int, end: int) -> int | None:
        """Position of the first gzip header that starts in ``[at, end)``."""
        while at < end:
            first = self._fetch(at)
            found = self.data.find(_MAGIC, first)
            if found >= 0:
                return self.start + found if self.start + found < end else None
            if len(self.data) <= len(_MAGIC):
                return None
            at = self.start + len(self.data) - len(_MAGIC) + 1
        return None

    def member(self, at: int) -> tuple[bytes, int | None]:
        """Content of the gzip member at ``at`` and where it ends; no end if it is none or damaged."""
        unpacker, content, position = zlib.decompressobj(_GZIP), [], at
        while not unpacker.eof:
            piece = self.piece(position)
            try:
                content.append(unpacker.decompress(piece))
            except zlib.error:
                return b"".join(content), None
            if not piece or (len(content) == 1 and not b"WARC/".startswith(content[0][:5])):
                return b"".join(content), None
            position += len(piece) - len(unpacker.unused_data)
        return b"".join(content), position


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(archive: str, position: int, content: bytes, whole: bool) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind, declared, length = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
    payload = block[:int(fields["content-length"])] if fields.get("content-length", "").isdigit() else block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length", "")
    digest = declared
    if kind == "revisit":
        payload, length = None, int(length) if length and length.isdigit() else None
    else:
        digest, length = _digest(payload), len(payload)
    return {"archive": archive, "position": position, "type": kind, "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": length, "payload": payload, "intact": whole and declared in (None, digest)}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), *[(n, pa.string()) for n in ("type", "record_id", "url", "refers_to", "payload_digest")],
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])
    for batch in batches:
        for row in batch.to_pylist():
            archive, at, found, held = _Archive(row["path"]), row["start"], [], 0
            while (at := archive.find_magic(at, row["end"])) is not None:
                content, end = archive.member(at)
                if content.startswith(b"WARC/"):
                    found.append(_record(row["path"], at, content, end is not None))
                    held += len(content)
                at = end or at + 1
                if held > 16_000_000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all gzip-compressed WARC archives under ``path``, one row each.

    ``payload`` is the body without its HTTP headers; a revisit has none, and its
    ``payload_bytes`` and ``payload_digest`` are those of the page it repeats.  ``intact`` is
    false for records that are cut short, damaged or not as their digest says; they do not
    hide the records after them.  An archive stored without compression inside another's
    record may be read as records of its own where a range starts inside it.

    Spark lists the files; the tasks open them by their address (local or mounted folders, HDFS,
    S3 and Google storage).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length").where("length > 0")
    total = files.agg(F.sum("length")).first()[0] or 0
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"), "length").select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    return ranges.repartition(max(1, -(-total // range_bytes))).mapInArrow(_scan, RECORD)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and describe them as read back: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and, for revisits, the page that ``refers_to`` names."""
    folder = work_dir(spark, "web_archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)

    def page(name: str):
        return F.expr(f"try_cast(regexp_extract({name}, '^urn:page:(.*)$', 1) as long)")
    return read_archives(spark, folder).where("type in ('response', 'revisit')").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
