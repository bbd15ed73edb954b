"""Read and write token ids in the Zstandard seekable format, one frame per document.

A file contains the document frames, a skippable frame of document ids, and a seek table with each
frame's compressed size, decompressed size and checksum. Any Zstandard tool can decompress it to raw
little-endian token ids. Selective reads load the trailing tables, then only the requested frames.
"""

import struct
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.llm.batches import sizes_to_offsets
from planledger.llm.text import DOCUMENT_KEY, text_hash
from planledger.llm.tokenizing import Encoder
from planledger.operators.keyed import get_shuffle_partitions
from planledger.operators.ordered import with_window_columns, sum_preceding
from planledger.sources.files import qualify_path
from planledger.sources.scratch import materialize
from planledger.sources.task_files import new_file, open_file

FILE_BYTES = 128 << 20

# Magic numbers and binary layouts for the seekable format and the document id frame.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DOCUMENTS_MAGIC = 0x184D2A50
_FRAME_HEAD, _FOOTER = "<II", "<IBI"
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_FILE_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, sequence bigint, n_tokens bigint"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Encode each ``text``, append ``end_id``, and write to a new folder in ``doc_id`` order.

    Null text is treated as empty. Every row is written: null ids sort first, and duplicate ids are
    ordered by text hash. The ``manifest`` table lists each file with its starting token
    offset.
    """
    folder = qualify_path(documents.sparkSession, folder)
    id_type = np.dtype("<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4")
    end_bytes = np.array(end_id, id_type).tobytes()

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch, ids in encoder.encode(batches):
            flat_ids = ids.values.to_numpy().astype(id_type)
            offsets = ids.offsets.to_pylist()
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, flat_ids[start:stop].tobytes() + end_bytes

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = encode_documents(batches)
        for sequence, first in enumerate(rows, TaskContext.get().partitionId() << 32):
            with new_file(f"{folder}/files", "tokens", ".zst") as (uri, stream):
                doc_ids, n_tokens = _write_token_file(
                    stream, chain([first], rows), id_type, file_bytes
                )
            metadata = {"first_id": doc_ids[0], "last_id": doc_ids[-1]}
            metadata |= {"sequence": sequence, "n_tokens": n_tokens}
            columns = {
                name: pa.array([value], pa.int64()) for name, value in metadata.items()
            }
            yield pa.record_batch({"file": [uri], **columns})

    input_df = documents.select(F.col("doc_id").cast("bigint"), text_hash(), "text")
    sorted_df = input_df.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    files = materialize(sorted_df.mapInArrow(write, _FILE_MANIFEST_SCHEMA))
    manifest = with_window_columns(
        files, [], ["sequence"], start=sum_preceding(F.col("n_tokens"))
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, global ``start`` offset and ``token_ids`` for the given or all documents.

    Token ids are returned as an array, or as little-endian int32 bytes if ``packed``. Only the
    relevant files are opened and the requested frames decompressed. A corrupt frame fails the read.
    """
    files = spark.read.schema(f"{_FILE_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    target_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            if target_ids is None or _may_contain_ids(file, target_ids):
                yield from _read_file(file["file"], file["start"], target_ids, packed)

    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    partitioned = files.repartitionByRange(get_shuffle_partitions(spark), "start")
    return partitioned.sortWithinPartitions("start").mapInArrow(read, schema)


def _write_token_file(
    stream: pa.NativeFile,
    rows: Iterator[tuple[int | None, bytes]],
    id_type: np.dtype,
    size: int,
) -> tuple[list[int | None], int]:
    """Write frames until ``size`` is reached, then the tables. Return doc ids and token count."""
    compressor = zstandard.ZstdCompressor()
    doc_ids, entries = [], []
    for doc_id, raw in rows:
        doc_ids.append(doc_id)
        entries.append(
            (stream.write(compressor.compress(raw)), len(raw), _checksum(raw))
        )
        if stream.tell() + len(entries) * _SEEK_ENTRY.itemsize >= size:
            break
    doc_table = np.array(
        [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOCUMENT_ENTRY
    )
    doc_table_frame = _build_skippable_frame(
        _DOCUMENTS_MAGIC, bytes([id_type.itemsize]) + doc_table.tobytes()
    )
    seek_table = np.array(
        [*entries, (stream.write(doc_table_frame), 0, _checksum(b""))], _SEEK_ENTRY
    )
    footer = struct.pack(_FOOTER, len(seek_table), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    stream.write(
        _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
    )
    return doc_ids, int(seek_table["plain"].sum()) // id_type.itemsize


def _may_contain_ids(file: dict, target_ids: np.ndarray) -> bool:
    first = (
        0 if file["first_id"] is None else np.searchsorted(target_ids, file["first_id"])
    )
    return file["last_id"] is not None and first < np.searchsorted(
        target_ids, file["last_id"], "right"
    )


def _read_file(
    uri: str, start: int, target_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    with open_file(uri) as stream:
        seek_table = _read_seek_table(stream, uri)
        offsets = sizes_to_offsets(seek_table["stored"])

        def read_frame(index: int) -> bytes:
            return stream.read_at(seek_table["stored"][index], offsets[index])

        metadata = read_frame(len(seek_table) - 1)[struct.calcsize(_FRAME_HEAD) :]
        id_bytes = metadata[0]
        doc_table = np.frombuffer(metadata, _DOCUMENT_ENTRY, offset=1)

        def read_token_ids(index: int) -> bytes | np.ndarray:
            raw = decompressor.decompress(read_frame(index))
            if _checksum(raw) != seek_table["checksum"][index]:
                raise ValueError(f"Frame {index} of {uri} doesn't match its checksum.")
            ids = np.frombuffer(raw, f"<u{id_bytes}").astype("<i4")
            return ids.tobytes() if packed else ids

        sizes = seek_table["plain"] // id_bytes
        starts = start + sizes_to_offsets(sizes)
        selected = np.arange(len(doc_table))
        if target_ids is not None:
            selected = selected[
                np.isin(doc_table["doc_id"], target_ids) & ~doc_table["is_null"]
            ]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[selected]) // _TOKENS_PER_BATCH)) + 1
        )
        for indices in filter(len, np.split(selected, split_points)):
            doc_ids = pa.array(
                doc_table["doc_id"][indices], mask=doc_table["is_null"][indices]
            )
            ids = list(map(read_token_ids, indices))
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts[indices], "token_ids": ids}
            )


def _read_seek_table(stream: pa.NativeFile, uri: str) -> np.ndarray:
    footer_start = stream.seek(stream.size() - struct.calcsize(_FOOTER))
    n_frames, flags, magic = struct.unpack(_FOOTER, stream.read())
    if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
        raise ValueError(f"{uri} doesn't end in a seek table with checksums.")
    size = n_frames * _SEEK_ENTRY.itemsize
    return np.frombuffer(stream.read_at(size, footer_start - size), _SEEK_ENTRY)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_FRAME_HEAD, magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
