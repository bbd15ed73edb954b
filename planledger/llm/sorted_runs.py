"""External merge sort of text lines that keeps only a few blocks in memory per task.

A run is a sorted sequence of lines, stored as gzip blocks in files. Its metadata table has one row
per block (:data:`BLOCK_SCHEMA`). Spark uses that table to partition each merge into key ranges,
and each range's task streams the overlapping blocks through a loser tree.
"""

import gzip
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from planledger.operators.keyed import get_shuffle_partitions
from planledger.operators.ordered import with_window_columns, sum_preceding
from planledger.sources.scratch import materialize
from planledger.sources.task_files import new_file, open_file

FAN_IN = 64
BLOCK_LINES = 500
BLOCKS_PER_MERGE = 128

_BLOCK_FIELDS = pa.schema(
    {
        "run": pa.int64(),
        "first": pa.string(),
        "last": pa.string(),
        "n_lines": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_FIELDS)


def loser_tree_merge(runs: Iterable[Iterable[str]]) -> Iterator[str]:
    """Merge k sorted runs with a loser tree, using one comparison per tree level for each line.

    Node ``n`` stores the run that lost the match between nodes ``2n`` and ``2n + 1``, and run ``r``
    is leaf ``k + r``. The winner's next line is only compared with losers on its path to the root.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    k = len(sources)
    if not k:
        return

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def write_run(
    lines: Iterable[str], run: int, folder: str, block_lines: int
) -> pa.Table:
    """Write sorted lines from a task and return block metadata. Lines must not contain newlines."""
    blocks = []
    with new_file(folder, f"run-{run:05d}", ".cdxj.gz") as (uri, stream):
        for block in batched(lines, block_lines):
            data = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 1, mtime=0
            )
            values = (
                run,
                block[0],
                block[-1],
                len(block),
                uri,
                stream.tell(),
                len(data),
            )
            blocks.append(dict(zip(_BLOCK_FIELDS.names, values)))
            stream.write(data)
    return pa.Table.from_pylist(blocks, _BLOCK_FIELDS)


def merge_runs(
    blocks: DataFrame,
    folder: str,
    fan_in: int = FAN_IN,
    block_lines: int = BLOCK_LINES,
    blocks_per_merge: int = BLOCKS_PER_MERGE,
) -> DataFrame:
    """Merge stored runs, ``fan_in`` at a time, into a single run and return its block metadata.

    The result includes ``lines_before``, the total number of lines in all preceding blocks.
    """

    def merge(key: tuple, inputs: pa.Table) -> pa.Table:
        rows = sorted(inputs.to_pylist(), key=itemgetter("run", "first", "last"))
        low, high = rows[0]["low"], rows[0]["high"]
        runs = [
            _iter_block_lines(list(run)) for _, run in groupby(rows, itemgetter("run"))
        ]
        in_range = [
            (x for x in run if low <= x and (high is None or x < high)) for run in runs
        ]
        return write_run(
            loser_tree_merge(in_range), key[0].as_py(), folder, block_lines
        )

    while blocks.agg(F.min("run") < F.max("run")).first()[0]:
        merges = _assign_blocks_to_ranges(
            blocks.withColumn("into", F.expr(f"run DIV {fan_in}")), blocks_per_merge
        )
        merges = merges.repartition(
            get_shuffle_partitions(blocks.sparkSession), "into", "low"
        )
        blocks = materialize(
            merges.groupBy("into", "low").applyInArrow(merge, BLOCK_SCHEMA)
        )
    sort_keys = ["first", "last", "file", "offset"]
    return with_window_columns(
        blocks, [], sort_keys, lines_before=sum_preceding(F.col("n_lines"))
    )


def read_lines(blocks: DataFrame) -> DataFrame:
    """Read each ``line`` and its zero-based global ``position`` from blocks of a merged run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                positions = range(
                    block["lines_before"], block["lines_before"] + block["n_lines"]
                )
                yield pa.record_batch(
                    {"position": positions, "line": list(_iter_block_lines([block]))}
                )

    partitioned = blocks.repartitionByRange(
        get_shuffle_partitions(blocks.sparkSession), "lines_before"
    )
    sorted_blocks = partitioned.sortWithinPartitions("lines_before")
    return sorted_blocks.mapInArrow(read, "position bigint, line string")


def _assign_blocks_to_ranges(blocks: DataFrame, blocks_per_merge: int) -> DataFrame:
    """Return one row per block and overlapping key range ``[low, high)``.

    A new range begins every ``blocks_per_merge`` distinct block start keys. A running count of
    start keys over the blocks' sorted first and last lines assigns each endpoint to its range.
    """
    endpoints = blocks.selectExpr("*", "stack(2, first, 0, last, 1) AS (line, closes)")
    is_start = 1 - F.col("closes")
    distinct = endpoints.groupBy("into", "line").agg(F.max(is_start).alias("opens"))
    ranked = with_window_columns(
        distinct, ["into"], ["line"], opened=sum_preceding(F.col("opens"))
    )
    endpoint_ranges = materialize(
        ranked.selectExpr(
            "into", "line", f"(opened + opens - 1) DIV {blocks_per_merge} AS part"
        )
    )
    lower_bounds = endpoint_ranges.groupBy("into", "part").agg(
        F.min("line").alias("low")
    )
    upper_bounds = lower_bounds.selectExpr("into", "part - 1 AS part", "low AS high")
    by_block = endpoints.join(endpoint_ranges, ["into", "line"]).groupBy(
        *blocks.columns
    )
    overlaps = by_block.agg(
        F.explode(F.sequence(F.min("part"), F.max("part"))).alias("part")
    )
    return overlaps.join(
        lower_bounds.join(upper_bounds, ["into", "part"], "left"), ["into", "part"]
    )


def _iter_block_lines(blocks: list[dict]) -> Iterator[str]:
    for file, file_blocks in groupby(blocks, itemgetter("file")):
        with open_file(file) as stream:
            for block in file_blocks:
                data = gzip.decompress(stream.read_at(block["length"], block["offset"]))
                yield from data.decode().split("\n")[:-1]
