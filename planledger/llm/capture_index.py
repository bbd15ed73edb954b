"""Build and query an index of web archive captures, sorted by URL key and then oldest first.

Index lines use the CDXJ format (URL key, 14-digit timestamp, remaining fields as JSON) and sort
lexicographically. Each task sorts the entries of its own archives, then the sorted runs are merged.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.sorted_runs import (
    BLOCK_LINES,
    BLOCK_SCHEMA,
    BLOCKS_PER_MERGE,
    FAN_IN,
    merge_runs,
    read_lines,
    write_run,
)
from planledger.llm.warc import read_archives
from planledger.operators.keyed import lookup
from planledger.sources.files import qualify_path
from planledger.sources.scratch import materialize

_ENTRY_FIELDS = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "archive": "string",
    "offset": "bigint",
    "length": "bigint",
}
_URL_PREFIX_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
_URL_PARTS_PATTERN = (
    _URL_PREFIX_PATTERN + r"([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)([^?#]*)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT key (``com,example)/path?a=1&b=2``) so pages sort by site.

    Ignores case, scheme, user info, ``www``, ports 80 and 443, trailing slashes, query parameter
    order and the fragment.
    """
    normalized = F.regexp_replace(F.lower(url), r"[\x00-\x20]", "%20")
    host, port, path = (
        F.regexp_extract(normalized, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    query_params = F.split(F.regexp_extract(normalized, r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.sort_array(F.array_remove(query_params, "")), "&")
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    base_key = F.concat(reversed_host, port, F.lit(")/"), F.btrim(path, F.lit("/")))
    return F.concat_ws("?", base_key, F.nullif(query, F.lit("")))


def build_index(
    manifest_df: DataFrame,
    index_dir: str,
    fan_in: int = FAN_IN,
    block_lines: int = BLOCK_LINES,
    blocks_per_merge: int = BLOCKS_PER_MERGE,
) -> DataFrame:
    """Index archives into a new directory and return the block metadata saved under ``blocks``."""
    spark = manifest_df.sparkSession
    index_dir = qualify_path(spark, index_dir)
    timestamp = F.left(F.regexp_replace("date", r"\D", ""), F.lit(14))
    line = F.concat_ws(
        " ", url_key(F.col("url")), timestamp, F.to_json(F.struct(*_ENTRY_FIELDS))
    )
    entries_df = read_archives(manifest_df, with_payload=False).select(
        line.alias("line")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        for first_line in lines:
            run_id = TaskContext.get().partitionId()
            all_lines = chain([first_line], lines)
            yield from write_run(
                all_lines, run_id, f"{index_dir}/runs", block_lines
            ).to_batches()

    runs_df = entries_df.sortWithinPartitions("line").mapInArrow(
        write_partition, BLOCK_SCHEMA
    )
    blocks_df = merge_runs(
        materialize(runs_df), f"{index_dir}/runs", fan_in, block_lines, blocks_per_merge
    )
    blocks_df.write.parquet(f"{index_dir}/blocks")
    return spark.read.schema(blocks_df.schema).parquet(f"{index_dir}/blocks")


def read_index(blocks_df: DataFrame) -> DataFrame:
    """Read entries from the given blocks with their index ``position``, ``url_key`` and ``time``."""
    parts = F.split("line", " ", 3)
    entry = F.from_json(
        parts[2], ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_FIELDS.items())
    )
    parsed_df = read_lines(blocks_df).select(
        "position",
        parts[0].alias("url_key"),
        parts[1].alias("time"),
        entry.alias("entry"),
    )
    return parsed_df.select("position", "url_key", "time", "entry.*")


def read_capture_histories(blocks_df: DataFrame) -> DataFrame:
    """Read all entries, adding ``capture_number`` and ``n_captures`` within each URL key."""
    entries_df = materialize(read_index(blocks_df))
    url_stats_df = entries_df.groupBy("url_key").agg(
        F.min("position").alias("oldest"), F.count("*").alias("n_captures")
    )
    joined_df = lookup(entries_df, url_stats_df, ["url_key"])
    return joined_df.withColumn("capture_number", F.expr("position - oldest + 1")).drop(
        "oldest"
    )


def lookup_capture_history(blocks_df: DataFrame, url: str) -> DataFrame:
    """Return the entries for one URL, reading only blocks whose key range covers it."""
    key = url_key(F.lit(url))
    first_key, last_key = (
        F.substring_index(bound, " ", 1) for bound in ("first", "last")
    )
    return read_index(blocks_df.where(key.between(first_key, last_key))).where(
        F.col("url_key") == key
    )
