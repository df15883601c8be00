"""WARC archives of web pages, each record compressed with a shared dictionary.

A file begins with a skippable Zstandard frame that holds the dictionary,
itself compressed, followed by one frame per record, so any record can be read
by its offset.  The dictionary is trained on a bounded sample of the records.

Pages with equal payloads are stored once: the one with the largest page_id is
a ``response`` and the others are ``revisit`` records that refer to it.

Defined cases: a null html is an empty payload; a null url is written as the
record's own id; rows that repeat the largest page_id are all responses; rows
with a null page_id are responses unless an equal payload has an id; an empty
table gives no file.
"""

from __future__ import annotations

import base64
import io
import re
import struct
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.joins import sent_if_small
from signalframe.llm.shards import create, opened, shared
from signalframe.session import materialize

DICTIONARY_MAGIC = 0x184D2A5D
ID = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit carries the payload's length and digest but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"{ID}{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def train(records: list[bytes], size: int) -> bytes:
    """A dictionary from sample records; too few to train on serve as its content."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, sample_rows: int = 1000,
                   dictionary_bytes: int = 112_640, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as .warc.zst files with a ``manifest`` table into a new folder.

    Payloads shorter than ``min_revisit_bytes`` are never revisits.  The
    dictionary sees up to about ``sample_rows`` records and 64 KB of each.
    """
    spark = pages.sparkSession
    files = shared(spark, folder)
    html = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    total = pages.count()
    rate = min(1.0, sample_rows / max(1, total))
    drawn = (own.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(rate * (1 << 30)) + 1)
             .select("page_id", "url", F.substring("html", 1, 1 << 16).alias("html")).limit(2 * sample_rows).collect())
    dictionary = train([record(r.page_id, r.url, r.html.encode(), None, date) for r in drawn], dictionary_bytes)

    def write(batches):
        out = path = None
        count = 0
        for batch in batches:
            if out is None:
                path, out = create(files, ".warc.zst")
                stored = zstandard.ZstdCompressor().compress(dictionary)
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(stored)) + stored)
                press = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            for page_id, url, page, first in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(press.compress(record(page_id, url, page.encode(), first if first != page_id else None, date)))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    # few payloads repeat, so this table is mostly small enough to spare the pages a shuffle
    repeated = materialize(own.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
                           .agg(F.max("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"), "repeated")
    (own.join(sent_if_small(repeated, 80), "sha1", "left")
     .select("page_id", "url", "html", "first")
     .mapInArrow(write, "path string, records bigint").write.parquet(f"{folder}/manifest"))


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a file."""
    with opened(path) as file:
        _, size = struct.unpack("<II", file.read(8))
        dictionary = zstandard.ZstdDecompressor().decompress(file.read(size))
        frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        with frames.stream_reader(file, read_across_frames=True) as stream:
            lines = io.BufferedReader(stream, 1 << 18)
            while lines.readline():
                fields = {}
                while m := FIELD.fullmatch(lines.readline()):
                    fields[m[1].decode()] = m[2].decode()
                yield fields, lines.read(int(fields["Content-Length"]))
                lines.read(4)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, url and payload (null for revisits)."""
    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
                      + [("payload", pa.binary())] * with_payload)

    def number(field: str | None) -> int | None:
        text = (field or "").strip("<>").removeprefix(ID)
        return int(text) if text else None

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for fields, block in read_records(path):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind, stated = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and digest(payload) != stated:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} in {path} does not match its digest")
                    row = [number(fields["WARC-Record-ID"]), int(head.rpartition(b": ")[2]), stated, kind,
                           number(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"]]
                    rows.append(row + [payload if kind == "response" else None] * with_payload)
                    held += len(block) * with_payload + 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    files = materialize(spark.read.parquet(f"{folder}/manifest").select("path"), "archives")
    return files.repartition(max(1, files.count()), "path").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"
        + ", payload binary" * with_payload)
