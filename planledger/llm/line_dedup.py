"""Cross-document line deduplication using line hashes and bitmaps.

Only hashes and positions are sorted. This produces a small bitmap per affected document, which is
joined back to the text once, in the final step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.subsets import broadcast_if_small, find_skewed_keys, with_salt
from planledger.llm.text import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    ascii_lower,
    let,
    lines,
    text_hash,
    total,
)
from planledger.operators.keyed import get_shuffle_partitions
from planledger.sources.scratch import materialize

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ["high", "low"]
_SAMPLED_LINES_PER_TASK = 200


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = MIN_LINE_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points that appears in at least ``min_documents`` documents is kept only in
    the newest one (largest id). Rows sharing an id count as one document, and a null id is treated
    as the oldest.

    Line ``n`` maps to bit ``n % 64`` of ``keep[n // 64]``. Words with all 64 bits set are omitted.
    """
    occurrences = materialize(_hash_lines(documents, min_chars))
    salted = with_salt(occurrences, _find_skewed_lines(occurrences), _HASH_COLUMNS)
    sort_order = [F.desc("doc_id"), "position"]
    sorted_lines = salted.repartitionByRange(
        *_HASH_COLUMNS, "stripe"
    ).sortWithinPartitions(*_HASH_COLUMNS, "stripe", *sort_order)

    line_window = Window.partitionBy(*_HASH_COLUMNS, "stripe")
    rank_window = line_window.orderBy(F.desc("doc_id"))
    ranked = sorted_lines.withColumn("rank", F.dense_rank().over(rank_window))
    # A skewed line is split across salt buckets, so use its precomputed global aggregates.
    is_newest = F.when(F.isnull("stripes"), F.col("rank") == 1).otherwise(
        F.col("doc_id").eqNullSafe(F.col("newest"))
    )
    doc_count = F.coalesce("holders", F.max("rank").over(line_window))
    dropped = ranked.withColumn(
        "drop", (doc_count >= min_documents) & ~is_newest
    ).where("drop")

    bitmap_words = dropped.groupBy(
        *DOCUMENT_KEY, F.shiftright("position", 6).alias("word")
    ).agg(F.expr("~bit_or(shiftleft(1L, position & 63))").alias("bits"))
    entries = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return materialize(
        bitmap_words.groupBy(*DOCUMENT_KEY).agg(
            F.map_from_entries(entries).alias("keep")
        )
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter the lines of ``text`` by bitmap, optionally setting ``n_lines`` and ``n_dropped``.

    No rows are removed. A null text stays null and, like an empty text, counts as one empty line.
    """
    bitmaps = broadcast_if_small(bitmaps)
    bitmap = bitmaps["keep"]
    columns = {name: documents[f"`{name}`"] for name in documents.columns}
    columns["text"] = F.when(bitmap.isNull(), F.col("text")).otherwise(
        _filter_text_by_bitmap(bitmap)
    )
    if with_counts:
        drop_counts = F.transform(
            F.map_values(bitmap), lambda bits: F.bit_count(F.bitwise_not(bits))
        )
        columns["n_lines"] = F.size(lines("text")).cast("bigint")
        columns["n_dropped"] = F.coalesce(total(drop_counts), F.lit(0))
    same_id = documents["doc_id"].eqNullSafe(bitmaps["doc_id"])
    joined = documents.join(
        bitmaps, same_id & (text_hash() == bitmaps["text_hash"]), "left"
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def dedup_lines(
    documents: DataFrame,
    min_chars: int = MIN_LINE_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents by building and applying the keep bitmaps."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents), with_counts
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, ``position`` and 128-bit hash of each line meeting ``min_chars``."""
    with_lines = documents.select(
        "doc_id", text_hash(), lines(ascii_lower("text")).alias("lines")
    )
    exploded = with_lines.select(
        *DOCUMENT_KEY, F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    hashes = (F.xxhash64(F.lit(name), trimmed).alias(name) for name in _HASH_COLUMNS)
    return exploded.where(F.length(trimmed) >= min_chars).select(
        *hashes, *DOCUMENT_KEY, "position"
    )


def _find_skewed_lines(occurrences: DataFrame) -> DataFrame:
    """Return skewed lines with their exact document count (``holders``) and max id (``newest``)."""
    sample_size = _SAMPLED_LINES_PER_TASK * get_shuffle_partitions(
        occurrences.sparkSession
    )
    sample = occurrences.sample(
        sample_size / max(sample_size, occurrences.count()), seed=0
    )
    skewed = occurrences.join(
        F.broadcast(find_skewed_keys(sample, _HASH_COLUMNS)), _HASH_COLUMNS
    )
    docs_by_line = (
        skewed.select(*_HASH_COLUMNS, "stripes", "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS, "stripes")
    )
    return materialize(
        docs_by_line.agg(F.count("*").alias("holders"), F.max("doc_id").alias("newest"))
    )


def _filter_text_by_bitmap(bitmap: Column) -> Column:
    def filter_lines(all_lines: Column) -> Column:
        word_indices = F.sequence(F.lit(0), F.shiftright(F.size(all_lines), 6))
        dense_bitmap = F.transform(
            word_indices, lambda i: F.coalesce(F.try_element_at(bitmap, i), F.lit(-1))
        )
        return let(
            dense_bitmap,
            lambda bitmap_words: F.filter(
                all_lines,
                lambda _, i: F.getbit(bitmap_words[F.shiftright(i, 6)], i % 64) == 1,
            ),
        )

    return F.array_join(let(lines("text"), filter_lines), "\n")
