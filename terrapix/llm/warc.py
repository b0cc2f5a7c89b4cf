"""Web archives: a writer that stores repeated payloads once, and a reader that salvages damaged files.

Every record is written as a gzip member of its own; the reader also takes
members that hold many records.  It checks each record
(compression checksum, headers, length, payload digest).  After a failure it
searches for the next member or version line that yields a valid record,
goes on there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.files import AtomicFile, read_file
from terrapix.llm.tables import read_text_table
from terrapix.session import scratch_folder

MIN_REVISIT_BYTES = 100
FILE_BYTES = 64 << 20
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
DIGESTS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("file string, offset bigint, length bigint, problem string, page_id bigint, url string, record_type string, "
           "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")
"""A record, or a gap if ``problem`` is set; ``payload`` is NULL for revisits and gaps."""


def format_record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record; with ``first``, a revisit of that page's payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def digest_fits(labelled: str, data: bytes) -> bool:
    """Whether ``data`` has the digest ``algorithm:value``; True if the algorithm or the encoding is unknown."""
    name, _, value = labelled.partition(":")
    name, value = name.strip().lower().replace("-", ""), value.strip().rstrip("=")
    if name not in DIGESTS:
        return True
    found = hashlib.new(name, data, usedforsecurity=False).digest()
    forms = {len(form): (form, change) for form, change in (
        (found.hex(), str.lower), (base64.b32encode(found).decode().rstrip("="), str.upper),
        (base64.b64encode(found).decode().rstrip("="), str))}
    form, change = forms.get(len(value), (None, str))
    return form is None or change(value) == form


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` and the position after it; ValueError if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head < 0:
        raise ValueError("no record header")
    headers = {}
    for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("damaged header line")
        headers[name.lower()] = value.strip()
    if not headers.get("warc-record-id") or not headers.get("warc-type"):
        raise ValueError("a mandatory header is missing")
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    start = head + 4
    end = start + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("content length does not fit")
    http, payload = b"", data[start:end]
    if headers.get("content-type", "application/http" if payload.startswith(b"HTTP/") else "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "")
    if kind == "response" and not digest_fits(digest, payload):
        raise ValueError("payload digest does not fit")
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))
        return int(found[1]) if found else None

    return {"page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"), "payload_digest": digest.removeprefix("sha256:"),
            "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
            "payload": payload if kind != "revisit" else None}, end + 4


def _records_at(data: bytes, at: int, packed: bool) -> tuple[list[tuple[str | None, dict | None]], int]:
    """The (problem, record) pairs of the member or record at ``at`` and the position after it; ValueError if none is valid."""
    if not packed or not data.startswith(MEMBER, at):
        record, end = parse_record(data, at)
        return [(None, record)], end
    member = zlib.decompressobj(31)
    try:
        content = member.decompress(memoryview(data)[at:])
    except zlib.error as e:
        raise ValueError(str(e)) from e
    if not member.eof:
        raise ValueError("cut-off member")
    found = [(problem, record) for _, _, problem, record in salvage_records(content, packed=False)]
    if not any(record for _, record in found):
        raise ValueError(found[0][0] if found else "empty member")
    return found, len(data) - len(member.unused_data)


def salvage_records(data: bytes, packed: bool = True):
    """(offset, length, problem, record) for every record and every gap of an archive's bytes, in order.

    What shares a gzip member has the member's offset, and only the first its
    length.  With ``packed=False`` gzip members are not looked for.
    """
    at = 0
    while at < len(data):
        try:
            found, end = _records_at(data, at, packed)
        except ValueError as e:
            problem, end = str(e), at
            while end < len(data):
                marks = (MEMBER, VERSION) if packed else (VERSION,)
                end = min((p for p in (data.find(mark, end + 1) for mark in marks) if p >= 0), default=len(data))
                try:
                    _records_at(data, end, packed)
                    break
                except ValueError:
                    continue
            yield at, end - at, problem, None
        else:
            for i, (problem, record) in enumerate(found):
                yield at, 0 if i else end - at, problem, record
        at = end


def _write(folder: str):
    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part, files, out = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                page_id, url, html, digest, first = (v.as_py() for v in row)
                if out is None:
                    out = AtomicFile(f"{folder}/part-{part:06d}-{len(files):04d}.warc.gz")
                    files.append(out)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = format_record(page_id, url, (html or "").encode("utf-8", "replace"), digest, first)
                out.write(packer.compress(record) + packer.flush())
                if out.size >= FILE_BYTES:
                    out.close()
                    out = None
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f.size for f in files], pa.int64())], names=["bytes"])
    return run


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; return the bytes written.

    Of rows with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` keeps its payload and the others refer to it.  NULL
    html is an empty payload.  Repeated rows are written as often as they
    occur; an empty table gives no record.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    long = digests.where(F.col("size") >= MIN_REVISIT_BYTES)
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = long.join(first, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()
    rows = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest")).join(
        revisits, ["page_id", "digest"], "left")
    return rows.select("page_id", "url", "html", "digest", "first").mapInArrow(_write(folder), "bytes bigint").agg(
        F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]


def _read(with_payload: bool):
    def run(batches):
        import pyarrow as pa

        names = [f.split()[0] for f in RECORDS.split(", ")]
        kinds = dict(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(),
                                 pa.int64(), pa.int64(), pa.string(), pa.binary()]))

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds[n]) for n in names], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for offset, length, problem, record in salvage_records(read_file(path)):
                    row = {"file": path, "offset": offset, "length": length, "problem": problem} | (record or {})
                    size += len(row.get("payload") or b"")
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    if len(rows) >= 5000 or with_payload and size >= 16 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)
    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives (``*.warc`` and ``*.warc.gz``) below ``folder``.

    Records are returned as often as they are stored.  Empty files and an empty folder give no row.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    return files.select("path").mapInArrow(_read(with_payload), RECORDS)


def page_archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record.

    What was read is stored in the work folder, with the gaps that the reader quarantined.
    """
    folder, report = scratch_folder(spark, "archives"), scratch_folder(spark, "archive-report")
    write_archives(read_text_table(spark, root, "pages"), folder)
    found = read_archives(spark, folder, with_payload=False).drop("payload")
    found.write.parquet(report)
    return spark.read.schema(found.schema).parquet(report).where("problem IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
