"""Similarity joins that use signature-based blocking to avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.aggregates import set_fingerprint
from planledger.operators.keyed import lookup, get_shuffle_partitions, tiled_join
from planledger.operators.ordered import get_max_group_rows, number_rows
from planledger.sources.scratch import materialize

MAX_EDITS = 2
# Blocks with more known names than this are split using finer-grained signatures.
_MAX_BLOCK_SIZE = 64

# Two sets with Jaccard similarity 0.8 share at least one LSH band with 99.8% probability.
MIN_SIMILARITY = 0.8
_BANDS = 16
_HASHES_PER_BAND = 5


def fuzzy_match_names(
    typed_names: DataFrame, known_names: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all ``typed_name``/``known_name`` pairs with an ``edit_distance`` of at most two.

    Both inputs must be deduplicated. Names only match within the same ``scope`` column values,
    and the result may contain duplicate pairs.
    """
    distance = F.levenshtein("typed_name", "known_name", MAX_EDITS)
    pairs = find_candidate_name_pairs(typed_names, known_names, scope).withColumn(
        "edit_distance", distance
    )
    return pairs.where("edit_distance >= 0")


def find_candidate_name_pairs(
    typed_names: DataFrame,
    known_names: DataFrame,
    scope: Sequence[str] = (),
    num_segments: int = 8,
) -> DataFrame:
    """Return name pairs that differ in at most two segments, including all pairs within two edits.

    Known names are indexed by one signature per pair of masked segments. Typed names probe the
    index with the same masks, for every length change the edits could have caused. Names in
    oversized blocks, such as numbered names, are matched recursively with shorter segments.
    """
    join_key = ["signature", *scope]
    indexed = _with_signatures(known_names, "known_name", num_segments, growths=[0])
    probes = _with_signatures(
        typed_names, "typed_name", num_segments, growths=[-1, 0, 1]
    )
    block_sizes = (
        indexed.where(F.length("known_name") > num_segments).groupBy(*join_key).count()
    )
    oversized = materialize(block_sizes.where(F.col("count") > _MAX_BLOCK_SIZE))
    # Prevent a broadcast join: Spark's size estimates ignore the number of signatures per name.
    pairs = probes.join(
        indexed.join(oversized, join_key, "left_anti").hint("merge"), join_key
    ).drop("signature")
    if oversized.isEmpty():
        return pairs
    typed_names, known_names = (
        materialize(
            side.join(oversized, join_key, "left_semi").drop("signature").distinct()
        )
        for side in (probes, indexed)
    )
    return pairs.unionByName(
        find_candidate_name_pairs(typed_names, known_names, scope, 2 * num_segments)
    )


def find_similar_sets(
    entries: DataFrame, owner_column: str, entry_columns: Sequence[str], min_size: int
) -> DataFrame:
    """Return pairs ``owner`` < ``other`` whose sets of distinct entries have Jaccard index >= 0.8.

    Identical sets are collapsed to one representative owner until the final join, so duplicates
    are always found and only cost their output rows. Other pairs come from
    :func:`find_candidate_set_pairs` and are verified by computing ``shared`` and ``similarity``
    exactly.
    """
    entries = materialize(
        entries.select(
            F.col(owner_column).alias("owner"), F.struct(*entry_columns).alias("entry")
        )
    )
    fingerprints = entries.groupBy("owner").agg(set_fingerprint("entry").alias("print"))
    fingerprints = materialize(fingerprints.where(F.col("print.size") >= min_size))
    # Fingerprints don't compress, so identify each set by its size and minimum owner from here on.
    set_id = F.struct(F.col("print.size").alias("size"), F.min("owner").alias("owner"))
    copy_count = F.count("*").alias("copies")
    distinct_sets = materialize(
        fingerprints.groupBy("print").agg(set_id.alias("kind"), copy_count)
    )
    set_owners = fingerprints.join(distinct_sets, "print").select("owner", "kind")
    entries = materialize(
        entries.join(distinct_sets.select("kind", "kind.owner"), "owner").drop("owner")
    )

    overlap_counts = (
        find_candidate_set_pairs(entries)
        .join(entries, "kind")
        .join(
            entries.withColumnRenamed("kind", "other_kind"),
            ["other_kind", "entry"],
            "left_semi",
        )
        .groupBy("kind", "other_kind")
        .agg(F.count("*").alias("shared"))
    )
    identical_sets = distinct_sets.where("copies > 1").select(
        "kind", "kind", "kind.size"
    )
    similar_sets = materialize(
        overlap_counts.union(identical_sets)
        .withColumn(
            "similarity", F.expr("shared / (kind.size + other_kind.size - shared)")
        )
        .where(F.col("similarity") >= MIN_SIMILARITY)
    )
    other_owners = set_owners.toDF("other", "other_kind")
    pairs = tiled_join(
        similar_sets.join(set_owners, "kind"), other_owners, ["other_kind"]
    )
    return pairs.where("kind <> other_kind OR owner < other").select(
        F.least("owner", "other").alias("owner"),
        F.greatest("owner", "other").alias("other"),
        "shared",
        "similarity",
    )


def find_candidate_set_pairs(entries: DataFrame) -> DataFrame:
    """Return candidate pairs of distinct sets, ``kind`` < ``other_kind``, for exact comparison.

    Candidates must share both a MinHash band and one of their rarest entries (prefix filtering).
    Similar sets always pass the prefix filter, which prunes the many pairs that only share
    frequent entries.
    """
    hashed = entries.select("kind", F.xxhash64("entry").alias("hash"))

    def hash_band(band_index: int) -> Column:
        seeds = range(
            band_index * _HASHES_PER_BAND, (band_index + 1) * _HASHES_PER_BAND
        )
        return F.xxhash64(*(F.expr(f"min(xxhash64({seed}, hash))") for seed in seeds))

    # Repartition by set first, since each task shuffles all partial minima for every set it sees.
    num_buckets = F.ceil(F.col("kind.size") / get_max_group_rows(entries.sparkSession))
    partitioned = hashed.repartition("kind", F.pmod("hash", num_buckets))
    bands = partitioned.groupBy("kind").agg(
        F.array(*map(hash_band, range(_BANDS))).alias("bands")
    )
    bands = materialize(bands.select("kind", F.explode("bands").alias("band")))
    # Bands unique to one set produce no pairs, so sets without a shared band can skip ranking.
    shared_bands = lookup(
        bands, bands.groupBy("band").count().where("count > 1"), ["band"], "left_semi"
    )
    shared_bands = materialize(
        shared_bands.groupBy("kind").agg(F.collect_list("band").alias("bands"))
    )

    candidate_entries = lookup(
        hashed, shared_bands.select("kind"), ["kind"], "left_semi"
    )
    entry_frequencies = lookup(
        candidate_entries, hashed.groupBy("hash").count(), ["hash"], "inner"
    )
    ranked = number_rows(
        entry_frequencies, ["kind"], ["count", "hash"], "rank", sized_by=entries
    )
    prefix_entries = ranked.where(
        f"count > 1 AND rank <= kind.size - ceil({MIN_SIMILARITY} * kind.size) + 1"
    )
    signatures = materialize(
        lookup(prefix_entries, shared_bands, ["kind"], "inner")
        .withColumn("band", F.explode("bands"))
        .select("kind", F.xxhash64("hash", "band").alias("signature"))
    )
    # The kind struct sorts by size first, so the first set of a pair is the smaller one.
    return (
        tiled_join(
            signatures, signatures.toDF("other_kind", "signature"), ["signature"]
        )
        .where(f"kind < other_kind AND kind.size >= {MIN_SIMILARITY} * other_kind.size")
        .drop("signature")
        .distinct()
    )


def _with_signatures(
    rows: DataFrame, name_column: str, num_segments: int, growths: list[int]
) -> DataFrame:
    """Explode each row into signatures, each a hash of its name with two segments masked.

    ``growths`` lists the possible length changes of each masked segment.
    """
    mask_options = {
        "_second": F.expr(f"sequence(1, {num_segments - 1})"),
        "_first": F.expr("sequence(0, _second - 1)"),
        "_second_growth": F.lit(growths),
        "_first_growth": F.lit(growths),
    }
    variants = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *rows.columns
    )
    for column, values in mask_options.items():
        variants = variants.withColumn(column, F.explode(values))
    second, first, second_growth, first_growth = map(F.col, mask_options)
    original_length = F.length(name_column) - first_growth - second_growth

    def segment_start(segment: Column) -> Column:
        return (original_length * segment / num_segments).cast("int")

    prefix = F.left(name_column, segment_start(first))
    middle_length = segment_start(second) - segment_start(first + 1)
    middle = F.substring(
        name_column, segment_start(first + 1) + first_growth + 1, middle_length
    )
    suffix = F.right(name_column, original_length - segment_start(second + 1))
    signature = F.xxhash64(original_length, first, second, prefix, middle, suffix)
    return variants.select(*rows.columns, signature.alias("signature"))
