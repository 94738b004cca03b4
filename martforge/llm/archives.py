"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a version block. Version 1 describes a record in five
fields (URL, IP address, date, type, length), version 2 in ten; after this line
come as many bytes as it declares. From these the converter makes the WARC fields
that ARC lacks: a record identifier, a date in ISO form, a record type and
digests. Of records with the same payload one is a response and the others are
revisits that refer to it.

Spark reads every file as one value and writes through its own file formats, so
archives may lie in any store it can reach; a file must be under 2 GB.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import stored

#: Records that a task passes on together.
TOGETHER = 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Names of the fields in a record's line, by version.
FIELDS = {
    b"1": "url ip date type length",
    b"2": "url ip date type status checksum location offset file length",
}
_INDEX = "path string, offset bigint, id string, url string, key string, digest string, bytes bigint"


def _inflated(content: bytes) -> bytes:
    """The bytes of an archive, of all its gzip members if it is compressed."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, fields, block) of the records of an ARC file, without its version block."""
    content, at, names = _inflated(content), 0, FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        stop = content.index(b"\n", at)
        line = content[at:stop].rstrip(b"\r")
        first = line.startswith(b"filedesc://")
        if first:
            names = FIELDS[content[stop + 1 : stop + 2]]
            size = int(line.rsplit(b" ", 1)[1])
        else:
            # A URL may hold blanks; the fields after it are counted from the end.
            values = line.decode("utf-8", "replace").rsplit(" ", len(names.split()) - 1)
            fields = dict(zip(names.split(), values, strict=True))
            size = int(fields["length"])
            yield at, fields, content[stop + 1 : stop + 1 + size]
        at = stop + 1 + size


def http_parts(block: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields in lower case, the header with its closing line, and the payload of an HTTP response."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/") or not gap:
        return {}, b"", block
    pairs = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, head + gap, body


def _record_id(path: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rpartition("/")[2]}#{offset}')}>"


def _iso(date: str) -> str:
    """14 digits of an ARC date as an ISO date; shorter ones are filled up."""
    date = date[:14] + "00000101000000"[min(len(date), 14) :]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(path: str, offset: int, fields: dict[str, str], block: bytes, refers: tuple[str, str] | None) -> bytes:
    """A WARC record, without the two line ends that close it, for an ARC record."""
    _, head, body = http_parts(block)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers else 'response' if head else 'resource'}",
        f"WARC-Record-ID: {_record_id(path, offset)}",
        f"WARC-Date: {_iso(fields['date'])}",
        f"WARC-Target-URI: {fields['url']}",
        f"WARC-IP-Address: {fields['ip']}",
        f"WARC-Payload-Digest: sha256:{sha256(body).hexdigest()}",
    ]
    if refers:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {refers[0]}", f"WARC-Refers-To-Target-URI: {refers[1]}"]
        block = head
    lines += [
        f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
        f"Content-Type: {'application/http; msgtype=response' if head else fields['type']}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def convert_arc(spark: SparkSession, arc: str, warc: str, key_header: str | None = None, least: int = 100) -> None:
    """Write the records of the ARC files in ``arc`` as WARC files to the new folder ``warc``.

    Of HTTP responses with equal payloads of at least ``least`` bytes the first
    stays a response: the one with the smallest whole number in the response
    header ``key_header``, or else with the first URL, file and offset.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for offset, fields, block in arc_records(content.as_py()):
                    header, head, body = http_parts(block)
                    if head and len(body) >= least:
                        key = header.get((key_header or "").lower())
                        digest = sha256(body).hexdigest()
                        rows.append((path, offset, _record_id(path, offset), fields["url"], key, digest, len(body)))
                columns = zip(*rows, strict=True) if rows else [[]] * 7
                kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], "path offset id url key digest bytes".split())

    files = spark.read.format("binaryFile").load(arc).select("path", "content")
    found = stored(files.mapInArrow(index, _INDEX))
    place = F.struct(F.coalesce(F.expr("try_cast(key as bigint)"), F.lit(2**63 - 1)).alias("key"), "url", "path", "offset", "id")
    first = found.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    again = (
        found.join(first, "digest")
        .where("id != first.id")
        .groupBy("path")
        .agg(F.collect_list(F.struct("offset", "first.id", "first.url")).alias("again"))
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, revisits in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                refers = {r["offset"]: (r["id"], r["url"]) for r in revisits or []}
                records = (warc_record(path, at, *rest, refers.get(at)) for at, *rest in arc_records(content.as_py()))
                while some := list(islice(records, TOGETHER)):
                    yield pa.record_batch([pa.array(some, pa.binary())], ["value"])

    records = files.join(again, "path", "left").mapInArrow(convert, "value binary")
    write_records(records, warc, "\r\n\r\n")


def write_records(records: DataFrame, folder: str, end: str) -> None:
    """Write the binary column ``value`` to compressed files, each record followed by ``end``."""
    (
        records.select(F.col("value").cast("string"))
        .write.option("lineSep", end)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(folder)
    )


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of the records of a WARC file."""
    content, at = _inflated(content), 0
    while (at := content.find(b"WARC/", at)) >= 0:
        stop = content.index(b"\r\n\r\n", at)
        pairs = (line.partition(":") for line in content[at:stop].decode("utf-8", "replace").split("\r\n")[1:])
        header = {name.lower(): value.strip() for name, _, value in pairs}
        at = stop + 4 + int(header["content-length"])
        yield header, content[stop + 4 : at]


def read_warc(spark: SparkSession, folder: str, headers: tuple[str, ...] = ()) -> DataFrame:
    """The records of the WARC files in ``folder``.

    Returns (record_id, record_type, url, date, payload_digest, payload_bytes,
    refers_to, payload) and a column for each of the HTTP ``headers``. A
    revisit has no payload; its size is what its HTTP header declares.
    """
    names = ["record_id", "record_type", "url", "date", "payload_digest", "payload_bytes", "refers_to", "payload"]
    wanted = [f"h{i}" for i in range(len(headers))]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.string(), pa.binary(), *[pa.string()] * len(headers)]

    def row(record: tuple[dict[str, str], bytes]) -> list:
        header, block = record
        http, _, body = http_parts(block)
        revisit = header["warc-type"] == "revisit"
        return [
            *(header.get(f"warc-{name}") for name in ("record-id", "type", "target-uri", "date")),
            header.get("warc-payload-digest", "").removeprefix("sha256:"),
            int(http.get("content-length", 0)) if revisit else len(body),
            header.get("warc-refers-to"),
            None if revisit else body,
            *(http.get(name.lower()) for name in headers),
        ]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = map(row, warc_records(content.as_py()))
                while some := list(islice(rows, TOGETHER)):
                    columns = zip(zip(*some, strict=True), kinds, strict=True)
                    yield pa.record_batch([pa.array(column, kind) for column, kind in columns], names + wanted)

    schema = "record_id string, record_type string, url string, date string, payload_digest string, payload_bytes bigint, refers_to string, payload binary"
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(read, ", ".join([schema, *(f"{name} string" for name in wanted)]))
    return records.withColumnsRenamed(dict(zip(wanted, headers, strict=True)))
