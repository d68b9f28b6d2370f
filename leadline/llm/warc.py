"""Web archives: WARC files with an index from which selected records are read back.

Records are written first with an index row each: file, offset, length, URL
and digest.  A reader sorts the index rows it wants by place and joins those
that lie close together into single reads, so picking records from large
archives costs few requests and no scan.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.files import open_file, write_file
from leadline.llm.shared import new_folder, stored

#: Bytes between two records that are read rather than skipped, and the most read at once.
GAP, SPAN = 1 << 16, 1 << 23
#: Bytes of records that one task reads, unless there are task slots to spare.
READ = 1 << 27
#: Capture time of all records, as the pages carry none.
DATE = "1970-01-01T00:00:00Z"
_ID = re.compile(r"<urn:page:(-?\d+)>")


def _record_id(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = _ID.fullmatch(record_id or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           revisit: bool) -> bytes:
    """A gzip member with one WARC record; a revisit leaves out the payload but not its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&%*+,;=()~' + chr(39))}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(refers_to)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(member: bytes) -> dict:
    """The headers, HTTP headers and payload of one gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sent = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(sent["Content-Length"]), "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "payload": None if fields["WARC-Type"] == "revisit" else payload}


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for each page and return the index: path, offset, length, page_id, url, digest.

    ``pages`` needs page_id, url and html; other columns are ignored and a NULL
    html is an empty payload.  Of pages with equal payloads the one with the
    smallest page_id is a response and the others are revisits that refer to it.
    Rows that repeat that page_id are all responses.  If all page_ids of a
    payload are NULL, its records are responses too.
    """
    folder = new_folder(pages.sparkSession, "warc")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn(
        "sha1", F.sha1("payload"))
    copied = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("sha1", "first_id")
    rows = rows.join(copied, "sha1", "left").select("page_id", "url", "payload", "sha1", "first_id")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at, index = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0, []

        def fill(out) -> None:
            nonlocal at
            for batch in batches:
                for page_id, url, payload, sha1, first in zip(*(batch[c] for c in batch.schema.names), strict=True):
                    page_id, url, first = page_id.as_py(), url.as_py(), first.as_py()
                    digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                    revisit = first is not None and first != page_id
                    data = record(page_id, url, payload.as_py(), digest, first, revisit)
                    out.write(data)
                    index.append((path, at, len(data), page_id, url, digest))
                    at += len(data)

        write_file(path, fill)
        if index:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*index, strict=True), schema.types, strict=True)], schema=schema)

    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                        ("url", pa.string()), ("digest", pa.string())])
    return stored(rows.mapInArrow(
        each, "path string, offset long, length long, page_id long, url string, digest string"), "warc-index")


def joined_reads(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Start, size and members of the reads that cover sorted ``places`` (offset, length)."""
    members: list[tuple[int, int]] = []
    for offset, length in places:
        if members and (offset - sum(members[-1]) > GAP or offset + length - members[0][0] > SPAN):
            yield members[0][0], sum(members[-1]) - members[0][0], members
            members = []
        members.append((offset, length))
    if members:
        yield members[0][0], sum(members[-1]) - members[0][0], members


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to, with their payloads (NULL for revisits)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for path, *place in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length")), strict=True):
                places.setdefault(path, []).append(tuple(place))
            for path, wanted in places.items():
                with open_file(path) as file:
                    for start, size, members in joined_reads(wanted):
                        data = file.read_at(size, start)
                        yield pa.RecordBatch.from_pylist(
                            [parse(data[a - start:a - start + n]) for a, n in members], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // READ))
    places = index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset").sortWithinPartitions(
        "path", "offset")
    return places.mapInArrow(each, "page_id long, url string, record_type string, payload_digest string, "
                                   "payload_bytes long, refers_to long, payload binary")
