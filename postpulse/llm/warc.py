"""WARC archives of web pages, written and read as a table of payload chunks.

A payload longer than a chunk becomes several rows, each with its record's identifier and its chunk
number, and stands in the archive as a segmented record.  Reading goes through these rows in order and
carries length and digest along, so no task ever holds a whole oversized record.  Pages with equal
payloads are stored once; the others are ``revisit`` records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.word_hashes import text_bytes

VERSION = "WARC/1.1\r\n"
CHUNK_BYTES = 1 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time


def chunk_bounds(payload: memoryview, most: int) -> list[int]:
    """Where to cut a UTF-8 payload: between characters, and within every record separator it holds."""
    cuts = {m.start() + 4 for m in re.finditer(re.escape(VERSION.encode()), payload)}
    at = most
    while at < len(payload):
        while payload[at] & 0xC0 == 0x80:
            at -= 1
        cuts.add(at)
        at += most
    return [0, *sorted(cuts), len(payload)]


def _segments(page: dict, payload: memoryview, most: int) -> Iterator[str]:
    """The archive records of one page, each without the separators around it."""
    name = f"urn:page:{page['id']}"
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()
    fields = [("WARC-Type", "revisit" if page["refers_to"] is not None else "response"), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", _RECORD_DATE)]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", page["url"])))
    fields += [("WARC-Payload-Digest", digest), ("X-Payload-Length", len(payload)), ("Content-Type", "application/http; msgtype=response")]
    if page["refers_to"] is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        bounds = [0, 0]
    else:
        bounds = chunk_bounds(payload, most)
    for number, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        block = bytes(payload[a:b])
        if number > 1:
            fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{number}>"), ("WARC-Date", _RECORD_DATE), ("WARC-Segment-Origin-ID", f"<{name}>")]
        else:
            block = _HTTP_HEAD + block
        if len(bounds) > 2:
            fields.append(("WARC-Segment-Number", number))
            if number == len(bounds) - 1:
                fields.append(("WARC-Segment-Total-Length", len(payload) + len(_HTTP_HEAD)))
        head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
        yield f"{VERSION}{head}\r\n{block.decode()}"


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page with a higher id stores."""
    long = pages.where(F.octet_length("html") >= least_bytes).select("id", "digest").distinct()
    stored = long.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return long.join(stored, "digest").where("id < refers_to").select("id", "digest", "refers_to")


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a WARC record for every page to gzip files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest ``id`` is a
    ``response`` and the others revisit it; smaller payloads are always stored.  A null payload is
    empty, a null url is left out, and repeated rows are written once each.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    pages = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["html"])
            rows = batch.drop_columns(["html"]).to_pylist()
            for row, a, b in zip(rows, offsets, offsets[1:]):
                for record in _segments(row, memoryview(data[a:b]), chunk_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.string())], names=["value"])

    records = pages.join(_revisits(pages, least_bytes), ["id", "digest"], "left").mapInArrow(write, "value string")
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


CHUNKS = "record_id string, chunk int, record_type string, url string, refers_to string, bytes long, sha1 string, last boolean"


class _Reader:
    """Goes through an archive's records in order and keeps the running digest of the open payload."""

    def read(self, text: str) -> dict:
        head, _, block = text.partition("\r\n\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.split("\r\n"))}
        block = block.encode()[: int(fields["content-length"])]
        number = int(fields.get("warc-segment-number", 1))
        if number == 1:
            self.first, self.length, self.digest = fields, 0, hashlib.sha1()
            block = block.partition(b"\r\n\r\n")[2]  # what follows the HTTP head is payload
        elif fields["warc-segment-origin-id"] != self.first["warc-record-id"]:
            raise ValueError(f"segment {number} of {fields['warc-segment-origin-id']} doesn't follow its record")
        self.length += len(block)
        self.digest.update(block)
        first = self.first
        found = {
            "record_id": first["warc-record-id"].strip("<>"),
            "chunk": number,
            "record_type": first["warc-type"],
            "url": first.get("warc-target-uri"),
            "refers_to": first["warc-refers-to"].strip("<>") if "warc-refers-to" in first else None,
            "bytes": self.length,
            "sha1": self.digest.hexdigest(),
            "last": "warc-segment-number" not in fields or "warc-segment-total-length" in fields,
        }
        declared = base64.b32decode(first["warc-payload-digest"].partition(":")[2]).hex()
        if found["record_type"] == "revisit":
            found |= {"bytes": int(first["x-payload-length"]), "sha1": declared}
        elif found["last"] and found["sha1"] != declared:
            raise ValueError(f"{found['record_id']} is damaged: its payload doesn't have the declared digest")
        return found


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """One row per payload chunk of the archives in ``path``.

    ``bytes`` and ``sha1`` cover the payload up to and with this chunk, so the row marked ``last`` has
    those of the whole payload.  Revisits have one row, with the figures of the payload they refer to.
    A damaged payload fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader()
        for batch in batches:
            rows = [reader.read(v.as_py()) for v in batch["value"] if len(v.as_py()) > 4]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()), ("url", pa.string())]
        + [("refers_to", pa.string()), ("bytes", pa.int64()), ("sha1", pa.string()), ("last", pa.bool_())]
    )
    return spark.read.option("lineSep", VERSION).text(path).mapInArrow(read, CHUNKS)
