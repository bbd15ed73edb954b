"""Read and write spreadsheet exports as UTF-8 CSV, preserving cell values exactly.

Tasks parse the files directly because Spark's CSV source skips file names that start with an
underscore, normalizes line endings inside cells, and can't take a DataFrame of input paths.
"""

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from planledger.model import CELL_TO_HEADER
from planledger.operators.keyed import get_shuffle_partitions
from planledger.sources.files import is_folder, qualify_path
from planledger.sources.task_files import walk_files, open_stream

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Multiline CSV files aren't splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000
MAX_CELL_CHARACTERS = 1 << 24

_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_ROWS_PER_BATCH = 5000
# Success markers and checksum files that Hadoop writes alongside the data.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc")
_FILE_STRUCT = pa.struct(
    {"file": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us", "UTC")}
)
_RECORD_STRUCT = pa.struct(
    {"record": pa.int64(), "cells": pa.list_(pa.string()), "problem": pa.string()}
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files as ``file``, ``size`` and ``modified_at`` columns."""
    folder = qualify_path(spark, folder)

    def iter_file_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data_files = (
            (uri, info.size, info.mtime)
            for uri, info in walk_files(folder)
            if not _METADATA_FILE_PATTERN.fullmatch(info.base_name)
        )
        for chunk in batched(data_files, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _FILE_STRUCT))

    return spark.range(1, numPartitions=1).mapInArrow(
        iter_file_batches, from_arrow_type(_FILE_STRUCT)
    )


def with_headers(files: DataFrame) -> DataFrame:
    """Add a ``headers`` column to a file listing. Executors read only each file's first record."""

    @F.udf("array<string>", useArrow=True)
    def read_header(uri: str) -> list[str]:
        return next((cells for _, cells, _ in _iter_records(uri)), [])

    return _repartition_by_file(files).withColumn("headers", read_header("file"))


def read_records(files: DataFrame) -> DataFrame:
    """Expand each row of ``files`` into one row per record in its ``file``, skipping the header.

    Adds ``record`` (the record number), ``cells`` and ``problem``, which is ``malformed`` for
    invalid quoting, ``encoding`` for invalid UTF-8, ``too_many_cells``, or null if there is none.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, uri in enumerate(batch["file"].to_pylist()):
                for chunk in batched(
                    islice(_iter_records(uri), 1, None), _ROWS_PER_BATCH
                ):
                    file_info = batch.take([index] * len(chunk))
                    records = pa.array(chunk, _RECORD_STRUCT)
                    yield pa.record_batch(
                        file_info.columns + records.flatten(), schema.names
                    )

    schema = StructType([*files.schema, *from_arrow_type(_RECORD_STRUCT)])
    return (
        _repartition_by_file(files)
        .sortWithinPartitions("file")
        .mapInArrow(parse_files, schema)
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a spreadsheet file or folder of part files as string columns named by its headers.

    Any invalid record fails the read.
    """
    path = qualify_path(spark, path)
    single_file = spark.range(1, numPartitions=1).select(F.lit(path).alias("file"))
    files = (
        list_files(spark, path).select("file")
        if is_folder(spark, path)
        else single_file
    )
    headers = with_headers(files).agg(F.max("headers")).first()[0] or []
    message = F.format_string("Record %d of %s: %s", "record", "file", "problem")
    records = read_records(files).where(
        F.assert_true(F.isnull("problem"), message).isNull()
    )
    return records.select(
        *(F.get("cells", i).alias(name or "") for i, name in enumerate(headers))
    )


def write_sheet(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new folder with the required headers. Missing columns are empty."""
    columns = (
        (F.col(cell) if cell in df.columns else F.lit(None).cast("string")).alias(
            header
        )
        for cell, header in CELL_TO_HEADER.items()
    )
    writer = df.select(*columns).write.options(
        **_CSV_QUOTE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def _repartition_by_file(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(get_shuffle_partitions(files.sparkSession), "file")


def _iter_records(uri: str) -> Iterator[tuple[int, list[str | None], str | None]]:
    """Yield the number, cells and parse error (if any) of each record. The header is record 0."""
    csv.field_size_limit(MAX_CELL_CHARACTERS)
    undecodable_lines = []

    def decode_lines(lines: Iterator[str]) -> Iterator[str]:
        for line in lines:
            decoded_line = line.encode(errors="surrogateescape").decode(
                errors="replace"
            )
            if decoded_line != line:
                undecodable_lines.append(line)
            yield decoded_line

    with open_stream(uri) as stream:
        text = io.TextIOWrapper(
            stream, "utf-8-sig", errors="surrogateescape", newline=""
        )
        reader = csv.reader(decode_lines(text), quoting=csv.QUOTE_NOTNULL, strict=True)
        record_number, column_count = 0, None
        while True:
            undecodable_lines.clear()
            try:
                cells = next(filter(None, reader), None)
            except csv.Error:
                cells = []
            if cells is None:
                return
            column_count = column_count or len(cells)
            if not cells:
                yield record_number, cells, "malformed"
            elif any(cells[column_count:]):
                yield record_number, cells, "too_many_cells"
            else:
                yield record_number, cells, "encoding" if undecodable_lines else None
            record_number += 1
