"""Legacy ARC archives converted to WARC, with revisit records for repeated payloads.

An ARC file opens with a version block that names the fields of all later header lines; each
record is such a line and as many bytes as its last field declares. The converter reads both
versions, takes HTTP headers apart from the payload, and makes up what WARC asks for: record
identifiers, timestamps, types and digests. Identifiers follow from the archive and the place in it,
so a repeated run writes the same ones.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.storage import read_raw, stored, write_raw

#: Payloads of at least this many bytes are written once and revisited afterwards.
REVISIT_BYTES = 1000
RECORD = "record_id string, url string, ip string, date string, mime string, http binary, payload binary"
WRITTEN = "record_id string, url string, date string, record_type string, refers_to_id string, http binary, payload_bytes long, payload_digest string"
#: Header fields by version, where a version block doesn't list them.
FIELDS = {"1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"), "2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length")}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each document in an ARC file.

    Raises ValueError where a header line has too few fields or a block is shorter than declared.
    """
    fields, at = (), 0
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else None].decode("utf-8", "replace").rstrip("\r")
        # A URL may hold spaces; the other fields don't.
        names = fields or ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length")
        values = line.rsplit(" ", len(names) - 1)
        if end < 0 or len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}: {line[:80]!r}")
        block = content[end + 1 : end + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"the record at byte {at} is cut off")
        if not fields:
            version, _, listed = block.decode("utf-8", "replace").partition("\n")
            fields = tuple(listed.split("\n")[0].split()) or FIELDS[version.split(" ")[0]]
        else:
            yield at, dict(zip(names, values, strict=True)), block
        at = end + 1 + len(block)


def _parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, if the block has them, and the payload."""
    if block.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", block)):
        return block[: end.end()], block[end.end() :]
    return b"", block


def parse_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as (path, content); gzipped files are unpacked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data = content.as_py() or b""
                rows = []
                for at, head, block in arc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    d = head["Archive-date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    record = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at}").urn
                    rows.append((record, head["URL"], head["IP-address"], date, head["Content-type"], *_parts(block)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 7, [pa.string()] * 5 + [pa.binary()] * 2, strict=True)], names=RECORD.replace(" string", "").replace(" binary", "").split(", "))

    return archives.select("path", "content").mapInArrow(run, RECORD)


def with_revisits(records: DataFrame, prefer: str, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``records`` with ``refers_to_id``: the record that holds the same payload, null for that record itself.

    Of equal payloads of ``least_bytes`` or more, the record with the largest ``prefer`` keeps its
    payload (ties: the largest record id; a null is least). Only digests are grouped, and the
    join that brings the answer back can split a payload that most records share.
    """
    digest = F.sha1("payload")
    key = F.struct(F.col(prefer).alias("prefer"), F.col("record_id"))
    held = records.where(F.length("payload") >= least_bytes).select(digest.alias("digest"), key.alias("key"))
    groups = held.groupBy("digest").agg(F.max("key").alias("kept"), F.count(F.lit(1)).alias("n"))
    shared = stored(groups.where("n > 1").select("digest", F.col("kept.record_id").alias("kept")), "payloads")
    joined = records.withColumn("digest", digest).join(shared, "digest", "left")
    return joined.withColumn("refers_to_id", F.when(F.col("kept") != F.col("record_id"), F.col("kept"))).drop("kept")


def warc_record(record_id: str, url: str, ip: str, date: str, mime: str, http: bytes, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record without the empty lines that end it. A revisit keeps the HTTP headers alone."""
    kind = "revisit" if refers_to else "response" if http else "resource"
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response" if http else mime,
    }
    if refers_to:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{refers_to}>", "X-Payload-Length": str(len(payload))}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def write_warc(records: DataFrame, folder: str) -> None:
    """Gzipped WARC files of ``records`` (with ``digest`` and ``refers_to_id``)."""
    columns = ["record_id", "url", "ip", "date", "mime", "http", "payload", "digest", "refers_to_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in columns), strict=True)
            yield pa.RecordBatch.from_pydict({"record": pa.array([warc_record(*row) for row in rows], pa.binary())})

    write_raw(records.select(*columns).mapInArrow(run, "record binary"), "record", folder, "\r\n\r\n", "gzip")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record in a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(head["Content-Length"])
        yield head, content[end + 4 : at]
        at += 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC files. Payloads are checked against their digests; a revisit reports its target's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                data = content.as_py()
                for head, block in warc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    http, payload = _parts(block)
                    digest, target = head["WARC-Payload-Digest"].removeprefix("sha1:"), head.get("WARC-Refers-To")
                    if not target and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                    size = int(head["X-Payload-Length"]) if target else len(payload)
                    rows.append((head["WARC-Record-ID"][1:-1], head["WARC-Target-URI"], head["WARC-Date"], head["WARC-Type"], target and target[1:-1], http, size, digest))
                types = [pa.string()] * 5 + [pa.binary(), pa.int64(), pa.string()]
                names = [c.split(" ")[0] for c in WRITTEN.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 8, types, strict=True)], names=names)

    return read_raw(spark, folder).select("content").mapInArrow(run, WRITTEN)
