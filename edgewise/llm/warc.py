"""Web archives (WARC) whose records are compressed one by one with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.expressions import hashed_sample

#: Skippable frame that carries the dictionary at the start of a file.
DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame, which Spark's text writer puts after each record as its line separator.
BETWEEN_RECORDS = struct.pack("<II", 0x184D2A50, 0)

#: Field of records whose URL could not be stored as given: the URL with its percent signs escaped too.
GIVEN_URL = "X-Given-URI"

#: Bytes of an archive that are decompressed at a time, and of payloads that are handed on at a time.
_READ_BYTES, _BATCH_BYTES = 1 << 14, 1 << 24

_RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def train_dictionary(samples: list[bytes], size: int = 112_640) -> bytes:
    """Zstandard dictionary of sample records, or nothing if they are too few or too small to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def _escaped(url: str, more: str = "") -> str:
    """The URL with white space, control characters and those of `more` as percent escapes of their UTF-8 bytes."""
    return re.sub(rf"[\s\x00-\x20\x7f-\x9f{more}]", lambda c: quote(c.group(), safe=""), url)


def build_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit that refers to the record first_id.

    A revisit keeps the HTTP header, whose Content-Length tells the size of the payload it stands for.  The URL is
    stored as given.  Only white space and control characters in it are escaped, and an additional field then keeps the URL
    in a form that reads back exactly.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if first_id is None else b"")
    target = _escaped(url) if url is not None else None
    fields = [
        ("WARC-Type", "response" if first_id is None else "revisit"),
        ("WARC-Record-ID", _uri(page_id)),
        ("WARC-Date", date),
        *([("WARC-Target-URI", target)] if target is not None else []),
        *([(GIVEN_URL, _escaped(url, "%"))] if target != url else []),
        ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
        *([("WARC-Refers-To", _uri(first_id)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")] if first_id is not None else []),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "replace") + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload of one WARC record.

    The digest of a response is computed from its payload and must match the one in its header.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda uri: None if uri is None or "unknown" in uri else int(uri.strip("<>").rpartition(":")[2])
    url = unquote(fields[GIVEN_URL]) if GIVEN_URL in fields else fields.get("WARC-Target-URI")
    return number(fields["WARC-Record-ID"]), url, fields["WARC-Type"], size, digest, number(fields.get("WARC-Refers-To")), payload if response else None


def write_archives(pages: DataFrame, folder: str, sample_rows: int = 2000, sample_chars: int = 8192, file_bytes: int = 1 << 25, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row of pages (page_id, url, html) to compressed archives in a new folder.

    Of rows with equal payloads of at least min_revisit_bytes, that with the smallest page_id is a response
    and the others revisit it.  A null html is an empty payload.  Rows that repeat page_id and html are
    written as often as they occur.

    Each file starts with a skippable frame that holds the dictionary, then has one Zstandard frame per
    record.  A file ends with the record that brings it to file_bytes.  The dictionary is learnt from the start of about
    sample_rows pages, chosen by a hash.  Files are written by Spark's own writer, so a lost task leaves nothing behind and
    any file system that Spark knows will do.  Each task's n-th file lies in the subfolder archive=n.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    keyed = rows.withColumn("sha", F.sha2("payload", 256)).withColumn("revisits", F.octet_length("payload") >= min_revisit_bytes)
    first = keyed.where("revisits").groupBy(F.col("sha").alias("first_sha")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    known = keyed.join(first.where("copies > 1"), keyed["revisits"] & (keyed["sha"] == F.col("first_sha")), "left")
    ready = known.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id"))

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = hashed_sample(pages.select("page_id", "url", F.left("html", F.lit(sample_chars)).alias("html")), sample_rows, "page_id")
    dictionary = train_dictionary([build_record(r["page_id"], r["url"], (r["html"] or "").encode(), None, date) for r in sample.collect()])

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        archive, at, size = 0, 0, 0
        for frame in frames:
            out = []
            for page_id, url, payload, first_id in frame.itertuples(index=False):
                if size >= file_bytes:
                    archive, size = archive + 1, 0
                if size == 0:
                    out.append((archive, at, lead))
                known_id = None if pd.isna(page_id) else int(page_id)
                refers_to = None if pd.isna(first_id) else int(first_id)
                record = compressor.compress(build_record(known_id, url, payload, refers_to, date))
                out.append((archive, at + 1, record))
                at, size = at + 2, size + len(record)
            yield pd.DataFrame(out, columns=["archive", "at", "frame"])

    # Ids travel as text, as pandas would turn a column with nulls into floats.
    frames = ready.select(F.col("page_id").cast("string"), "url", "payload", F.col("first_id").cast("string")).mapInPandas(compress, "archive long, at long, frame binary")
    ordered = frames.sortWithinPartitions("archive", "at").select("archive", F.col("frame").cast("string").alias("value"))
    ordered.write.partitionBy("archive").text(folder, lineSep=BETWEEN_RECORDS.decode("ascii"))


def records_of(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive file."""
    shared, at = None, 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic == DICTIONARY_MAGIC and size:
            shared = zstandard.ZstdCompressionDict(archive[at + 8 : at + 8 + size])
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
        while not reader.eof:
            if at >= len(archive):
                raise ValueError("archive ends within a record")
            parts.append(reader.decompress(archive[at : at + _READ_BYTES]))
            at += _READ_BYTES
        at = min(at, len(archive)) - len(reader.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    Size and digest are those of the full payload, for revisits too, whose own payload is null.
    """

    def table(records: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        return pd.DataFrame(records, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["content"]:
                records, size = [], 0
                for record in records_of(archive):
                    records.append(parse_record(record))
                    size += len(record)
                    if size >= _BATCH_BYTES:
                        yield table(records)
                        records, size = [], 0
                yield table(records)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, _RECORD)
