"""Read and write web archives in the WARC 1.1 format, with one gzip member per record.

Payloads are deduplicated: each is stored once, and other captures become ``revisit`` records.
Three extension fields hold metadata that the format doesn't define: ``Page-ID``,
``Payload-Length`` and ``Refers-To-Page-ID``.
"""

import gzip
import hashlib
import string
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from planledger.functions.times import timestamp_literal
from planledger.llm.batches import slice_batches
from planledger.llm.subsets import broadcast_if_small
from planledger.llm.text import null_to_empty
from planledger.operators.keyed import lookup, get_shuffle_partitions
from planledger.sources.files import qualify_path
from planledger.sources.scratch import materialize
from planledger.sources.task_files import new_file, open_file

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
NO_URL = "about:blank"

_BUFFER_BYTES = 4 << 20
_CHUNK_BYTES = 64 << 10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_RECORD_FIELDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The record date is the row's ``captured_at`` in UTC, falling back to ``crawled_at``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id (nulls last)
    becomes the response and the others become revisits. Duplicates with the same id, URL and date
    as the response are also written as responses. Null html becomes an empty payload, and a null
    URL becomes ``about:blank``.

    Returns the manifest of ``archive`` files, which is also saved as ``manifest`` in the directory.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    captures = _prepare_captures(pages, crawled_at)
    capture_key = F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", "url", "date"
    )
    by_digest = captures.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min(capture_key).alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    records = lookup(
        captures, broadcast_if_small(materialize(duplicates.drop("n"))), ["digest"]
    )
    records = records.withColumn("original", F.nullif("original", capture_key))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, _BUFFER_BYTES)
        )
        for first_row in rows:
            with new_file(f"{output_dir}/archives", "pages", ".warc.gz") as (
                uri,
                stream,
            ):
                for row in chain([first_row], rows):
                    stream.write(gzip.compress(_serialize_record(row), 4, mtime=0))
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [uri]})

    records.mapInArrow(write_partition, "archive string").write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema("archive string").parquet(f"{output_dir}/manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the response and revisit records of each ``archive``, with ``offset`` and ``length``.

    Revisit records have the size and digest of the full payload, but no ``payload``. The read
    fails if an archive is truncated or a payload doesn't match its digest.
    """
    schema = pa.schema(f for f in _RECORD_FIELDS if with_payload or f.name != "payload")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            rows, buffered_bytes = [], 0
            for offset, length, data in _iter_gzip_members(archive):
                if row := _parse_record(data):
                    rows.append(
                        row | {"archive": archive, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(data)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    repartitioned = manifest.repartitionByRange(
        get_shuffle_partitions(manifest.sparkSession), "archive"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def _prepare_captures(pages: DataFrame, crawled_at: datetime) -> DataFrame:
    captured_at = (
        F.col("captured_at") if "captured_at" in pages.columns else F.lit(None)
    )
    timestamp = F.coalesce(
        captured_at.cast("string").try_cast("timestamp_ntz"),
        timestamp_literal(crawled_at),
    )
    text = F.make_valid_utf8(null_to_empty("html"))
    return pages.select(
        "page_id",
        F.coalesce(F.nullif("url", F.lit("")), F.lit(NO_URL)).alias("url"),
        F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        text.alias("text"),
        F.octet_length(text).alias("payload_bytes"),
        F.sha2(text, 256).alias("digest"),
    )


def _serialize_record(row: dict) -> bytes:
    original = row["original"]
    block = _HTTP_HEAD.format(row["payload_bytes"]).encode() + _BLANK_LINE
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(row, row["digest"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": _quote_url(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
        "Payload-Length": row["payload_bytes"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": _quote_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += row["text"].encode()
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _make_record_id(capture: dict, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record without reading it."""
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _quote_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    with open_file(archive) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_CHUNK_BYTES):
            decompressor = zlib.decompressobj(wbits=31)
            parts = [decompressor.decompress(pending)]
            while not decompressor.eof:
                if not (chunk := stream.read(_CHUNK_BYTES)):
                    raise ValueError(f"{archive} ends inside the record at {offset}.")
                parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            end = stream.tell() - len(pending)
            yield offset, end - offset, b"".join(parts)
            offset = end


def _parse_record(record: bytes) -> dict | None:
    header, _, body = record.partition(_BLANK_LINE)
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if fields["warc-type"] not in ("response", "revisit"):
        return None

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    row = {
        "page_id": get_int_field("page-id"),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "refers_to": get_int_field("refers-to-page-id"),
        "payload_bytes": get_int_field("payload-length"),
        "payload_digest": (
            digest if algorithm == "sha256" and len(digest) == 64 else None
        ),
    }
    if fields["warc-type"] == "revisit":
        return row
    payload = body[: get_int_field("content-length")].partition(_BLANK_LINE)[2]
    actual_digest = hashlib.sha256(payload).hexdigest()
    if row["payload_digest"] not in (None, actual_digest):
        raise ValueError(
            f"The payload of {fields['warc-record-id']} doesn't match its digest."
        )
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
    }
