"""Converter from legacy ARC web archives to WARC archives.

An ARC file opens with a version block that names the fields of its header lines; each record is such a
line and as many bytes as it declares. The converter keeps the bytes and synthesises what WARC wants
besides: record ids, types, ISO timestamps and digests. Of large equal payloads only one is stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.common import new_folder

# Fields of the header lines, by the version that the archive's first record states.
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "code", "checksum", "location", "offset", "file", "length"),
}
ID_HEADER = re.compile(rb"^x-page-id:[ \t]*(-?\d+)[ \t]*\r?$", re.I | re.M)
RECORD_END = "\r\n\r\n"
SMALLEST_REVISIT = 1000
RECORD = "url string, date string, type string, id long, head binary, payload binary, payload_bytes long, digest string"


def arc_records(data: bytes) -> Iterator[dict[str, bytes]]:
    """Header fields and ``body`` of each record of an ARC file.

    Blank lines between records are passed over. A header line with a wrong number of fields or no
    length, or a record cut short by the end of the file, raises ValueError.
    """
    at, fields = 0, FIELDS[b"1"]
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        values = data[at : end if end >= 0 else len(data)].rstrip(b"\r").split(b" ")
        first = at == 0 and values[0].startswith(b"filedesc:")
        if first:  # its own line has the old form or the new one
            fields = next((f for f in FIELDS.values() if len(f) == len(values)), fields)
        if end < 0 or len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"no header line of an ARC record at byte {at}")
        size = int(values[-1])
        body = data[end + 1 : end + 1 + size]
        if len(body) < size:
            raise ValueError(f"the ARC record at byte {at} is cut short")
        yield dict(zip(fields, values)) | {"body": body}
        if first:
            fields = FIELDS.get(body.split(b" ", 1)[0], fields)
        at = end + 1 + size


def read_arc(archives: DataFrame, column: str = "archive") -> DataFrame:
    """One row per captured page of the ARC files in a binary column; null and empty files have none.

    ``head`` is the HTTP header, ``payload`` what follows it, ``digest`` the payload's SHA-1 in hex. ``id``
    comes from a header line ``X-Page-Id``, if there is one. Records of other protocols are left out.
    """

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame[column]:
                rows = []
                for r in arc_records(data or b""):
                    if not r["url"].startswith((b"http:", b"https:")):
                        continue
                    head, _, payload = r["body"].partition(b"\r\n\r\n")
                    found = ID_HEADER.search(head)
                    rows.append((
                        r["url"].decode("utf-8", "replace"), r["date"].decode(), r["type"].decode(), int(found[1]) if found else None,
                        head, payload, len(payload), hashlib.sha1(payload).hexdigest(),
                    ))
                out = pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD.split(", ")])
                yield out.astype({"id": "Int64"})

    return archives.select(column).mapInPandas(parse, RECORD)


def _record(url: str, date: str, kind: str, number: int | None, head: bytes, payload: bytes, size: int, digest: str, refers: int | None) -> bytes:
    """A WARC record without the line ends that close it."""
    name = lambda n: f"<urn:page:{n}>" if n is not None else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest}')}>"
    block = head + b"\r\n\r\n" + (payload if refers is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: {name(number)}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z", f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", f"WARC-Identified-Payload-Type: {kind}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {name(refers)}", f"X-Payload-Length: {size}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(archives: DataFrame, folder: str, column: str = "archive", records_per_file: int = 5000) -> None:
    """Convert ARC files to gzipped WARC files in ``folder``.

    Of equal payloads of at least 1000 bytes, the record with the largest id is the response and the
    others revisit it. Rows that repeat that id are responses too; records without an id never revisit.
    The text writer does the writing, as a WARC record ends with a fixed separator.
    """
    pages = read_arc(archives, column)
    large = pages.select("id", "digest").where((F.col("payload_bytes") >= SMALLEST_REVISIT) & F.col("id").isNotNull())
    shared = large.groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("least")).where("first <> least").select("digest", "first")

    @F.pandas_udf("binary")
    def record(*columns: pd.Series) -> pd.Series:
        number = lambda n: None if pd.isna(n) else int(n)
        return pd.Series([_record(u, d, t, number(i), h, p, n, x, number(r)) for u, d, t, i, h, p, n, x, r in zip(*columns)])

    # Ids travel as text, since pandas would turn a column of integers with nulls into floats.
    refers = F.when((F.col("first") != F.col("id")) & (F.col("payload_bytes") >= SMALLEST_REVISIT), F.col("first")).cast("string")
    columns = ["url", "date", "type", F.col("id").cast("string"), "head", "payload", "payload_bytes", "digest", refers]
    (
        pages.join(shared, "digest", "left").select(record(*columns).cast("string"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)
    )


def warc_records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of an open WARC file."""
    while line := data.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        fields = {}
        while (line := data.readline().strip()):
            key, _, value = line.partition(b":")
            fields[key.decode().lower()] = value.strip().decode("utf-8", "replace")
        yield fields, data.read(int(fields["content-length"]))


def read_warc(archives: DataFrame) -> DataFrame:
    """One row per record of gzipped WARC files, as the source ``binaryFile`` reads them.

    ``payload`` is null for revisits; length and digest are those of the full payload, and a stored
    payload that does not match its digest raises ValueError.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda name: int(name[10:-1]) if name.startswith("<urn:page:") else None
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for fields, block in warc_records(gzip.open(io.BytesIO(content))):
                    payload = block.partition(b"\r\n\r\n")[2]
                    digest = base64.b32decode(fields["warc-payload-digest"][5:]).hex()
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['warc-record-id']} does not match its digest")
                    rows.append((
                        page(fields["warc-record-id"]), fields["warc-target-uri"], int(fields["x-payload-length"]) if revisit else len(payload),
                        digest, fields["warc-type"], page(fields["warc-refers-to"]) if revisit else None, None if revisit else payload,
                    ))
                    if len(rows) == 500:
                        yield _typed(rows, schema)
                        rows = []
                yield _typed(rows, schema)

    return archives.select("content").mapInPandas(parse, schema)


def _typed(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})


def convert(archives: DataFrame, column: str = "archive") -> DataFrame:
    """Write the WARC files for ``archives`` to the session's shared folder and read them back."""
    folder = new_folder(archives.sparkSession, "warc")
    write_warc(archives, folder, column)
    return read_warc(archives.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder))
