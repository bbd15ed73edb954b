"""Near-duplicate detection via an exact Jaccard join on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket the representatives by the rarest blocks of their sketches.
3. Prune bucket members that have too many unique shingles to match any other member.
4. Verify the remaining members against their bucket's most central member. This resolves a cluster
   of near-duplicates with one comparison per document.
5. For buckets that still span several components, compare cross-component pairs in bounded tiles.

No step drops a pair that could connect two components. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.batches import slice_batches, sizes_to_offsets
from planledger.llm.parity_sketches import JaccardSimilarity
from planledger.llm.subsets import (
    DocumentSet,
    broadcast_if_small,
    is_in_sample,
    find_skewed_keys,
    with_salt,
)
from planledger.operators.graphs import connected_components
from planledger.operators.keyed import (
    keep_latest_per_key,
    lookup,
    get_shuffle_partitions,
)
from planledger.sources.scratch import keeping_only_result, materialize

TILE_SHINGLES = 1 << 18

_SLICE_BYTES = 2 << 20
_SAMPLED_DOCUMENTS_PER_TASK = 20
# Fixed overhead added to each set's shingle count when sizing tiles.
_SET_OVERHEAD = 256


@keeping_only_result
def similarity_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text that is null or has no words
    matches nothing. Rows sharing an id are treated as one document that can match on any of its
    texts. Rows with a null id are excluded from matching and get a null component.
    """
    fingerprints, classes, shingle_sets, members = _generate_candidates(
        documents, similarity
    )
    star_edges = materialize(
        _verify_pairs(members.select("doc_id", "centre"), shingle_sets, similarity)
    )
    non_centres = members.where("doc_id <> centre").select("signature", "doc_id")
    unresolved = _find_unresolved_members(_with_component(non_centres, star_edges))
    tile_edges = _find_edges_in_tiles(
        unresolved, shingle_sets, similarity, tile_shingles
    )

    edges = classes.union(star_edges).union(tile_edges)
    return _with_component(fingerprints.select("doc_id", "n_shingles"), edges)


def find_similar_pairs(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to ``class_id`` mapping and all pairs of similar classes.

    A class holds documents with identical shingle sets and is identified by its minimum id. Rows
    are handled as in :func:`similarity_groups`. Prefer that function for deduplication, since the
    number of pairs grows quadratically with cluster size.
    """
    _, classes, shingle_sets, members = _generate_candidates(documents, similarity)
    singletons = _find_unresolved_members(
        members.selectExpr("signature", "doc_id", "doc_id AS component_id")
    )
    edges = _find_edges_in_tiles(
        singletons, shingle_sets, similarity, tile_shingles, every_link=True
    )
    pairs = edges.select(F.least(*edges.columns), F.greatest(*edges.columns)).distinct()
    return classes.distinct().toDF("doc_id", "class_id"), pairs.toDF(
        "class_id", "other_class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one full row for the minimum id in each component, plus all rows with a null id."""
    components = similarity_groups(documents, similarity).where(F.isnotnull("doc_id"))
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids = materialize(id_counts.where("doc_id <> component_id OR count > 1"))
    unique_docs = DocumentSet(duplicate_ids).drop(documents)
    repeated_ids = duplicate_ids.where("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = DocumentSet(repeated_ids).keep(documents)
    return unique_docs.unionByName(
        keep_latest_per_key(repeated_docs, ["doc_id"], F.to_json(F.struct("*")))
    )


def _generate_candidates(
    documents: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, ...]:
    """Return row fingerprints and sizes, id-to-class pairs, candidate sets and bucket members."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    fingerprints = materialize(_fingerprint_documents(texts, similarity))
    eligible = fingerprints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    min_ids = eligible.groupBy("fingerprint").agg(F.min("doc_id").alias("dest"))
    classes = materialize(
        lookup(eligible, min_ids, ["fingerprint"]).select("doc_id", "dest")
    )
    representatives = classes.where("doc_id = dest")

    sample_size = _SAMPLED_DOCUMENTS_PER_TASK * get_shuffle_partitions(
        documents.sparkSession
    )
    sample_fraction = sample_size / max(sample_size, fingerprints.count())
    buckets = _build_buckets(
        DocumentSet(representatives).keep(texts), similarity, sample_fraction
    )
    shingle_sets = materialize(
        _build_shingle_sets(DocumentSet(buckets).keep(texts), similarity)
    )
    return (
        fingerprints,
        classes,
        shingle_sets,
        _prune_bucket_members(buckets, shingle_sets, similarity),
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield batch["doc_id"], [
            similarity.shingles(text) for text in batch["text"].to_pylist()
        ]


def _to_list_array(hash_arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = sizes_to_offsets(np.array([len(hashes) for hashes in hash_arrays]))
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


def _fingerprint_documents(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _shingle_batches(batches, similarity):
            sizes = list(map(len, shingle_sets))
            fingerprints = list(map(xxhash.xxh3_128_digest, shingle_sets))
            yield pa.record_batch(
                {"doc_id": ids, "n_shingles": sizes, "fingerprint": fingerprints}
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, n_shingles bigint, fingerprint binary"
    )


def _build_shingle_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _shingle_batches(batches, similarity):
            sizes = list(map(len, shingle_sets))
            yield pa.record_batch(
                {"doc_id": ids, "size": sizes, "shingles": _to_list_array(shingle_sets)}
            )

    shingle_sets = texts.mapInArrow(
        extract_shingles, "doc_id bigint, size bigint, shingles array<bigint>"
    )
    return shingle_sets.where("size > 0")


def _compute_signatures(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _shingle_batches(batches, similarity):
            bands_by_row = enumerate(map(similarity.signatures, shingle_sets))
            if records := [
                (row, *band) for row, bands in bands_by_row for band in bands
            ]:
                rows, bands, spare_counts, signatures = map(list, zip(*records))
                columns = {
                    "doc_id": ids.take(rows),
                    "band": bands,
                    "spare": spare_counts,
                }
                yield pa.record_batch(
                    {**columns, "signatures": _to_list_array(signatures)}
                )

    schema = "doc_id bigint, band bigint, spare bigint, signatures array<bigint>"
    sketches = texts.mapInArrow(sketch_batches, schema)
    return sketches.select(
        "doc_id", "band", "spare", F.explode("signatures").alias("signature")
    )


def _build_buckets(
    texts: DataFrame, similarity: JaccardSimilarity, sample_fraction: float
) -> DataFrame:
    """Return ``signature`` and ``doc_id`` for the shared signatures that pass prefix filtering.

    Each sketch drops its ``spare`` most frequent signatures. The ordering only has to be consistent
    across documents, so skewed signatures are ranked by estimated frequency and never shuffled to
    a single task.
    """
    sample = _compute_signatures(texts.where(is_in_sample(sample_fraction)), similarity)
    salted = with_salt(
        _compute_signatures(texts, similarity),
        find_skewed_keys(sample, ["signature"]),
        ["signature"],
    )
    counted = salted.withColumn(
        "n", F.count("*").over(Window.partitionBy("signature", "stripe"))
    )
    shared = counted.where("n > 1 OR stripes IS NOT NULL")

    sketch_window = Window.partitionBy("doc_id", "band")
    rank = F.dense_rank().over(
        sketch_window.orderBy(F.desc(_signature_frequency()), "signature")
    )
    required = shared.withColumn(
        "needed", rank > F.min("spare").over(sketch_window)
    ).where("needed")
    return materialize(required.select("signature", "doc_id"))


def _signature_frequency() -> Column:
    return F.coalesce(F.shiftleft("stripes", 40), "n")


def _prune_bucket_members(
    buckets: DataFrame, shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the members that could match within their bucket, with the bucket's ``centre``.

    A shingle unique to one candidate is in its symmetric difference with every other candidate. A
    set's slack is its half of the allowed difference minus these unique shingles, and two sets can
    only match if their slacks sum to at least zero. This avoids pairing documents that merely share
    a long passage.
    """
    by_shingle = shingle_sets.select(
        F.explode("shingles").alias("shingle"), "doc_id"
    ).groupBy("shingle")
    frequencies = by_shingle.agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        frequencies.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    sizes = shingle_sets.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.count("*").alias("texts")
    )
    min_unique = F.when(F.col("texts") == 1, F.coalesce("own", F.lit(0))).otherwise(0)
    slack = F.col("size") * (100 - similarity.percent) - min_unique * (
        100 + similarity.percent
    )
    slacks = sizes.join(unique_counts, "doc_id", "left").select(
        "doc_id", slack.alias("slack")
    )

    members = materialize(lookup(buckets, slacks, ["doc_id"], "inner"))
    centres = members.groupBy("signature").agg(
        F.max(F.struct("slack", "doc_id")).alias("best")
    )
    candidates = lookup(members, centres, ["signature"], "inner").where(
        "slack + best.slack >= 0"
    )
    return materialize(
        candidates.select("signature", "doc_id", F.col("best.doc_id").alias("centre"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the distinct (``doc_id``, ``centre``) pairs that meet the similarity threshold."""
    pairs = materialize(pairs.where("doc_id <> centre").distinct())
    centres = DocumentSet(pairs.selectExpr("centre AS doc_id")).keep(shingle_sets)
    centres = centres.toDF("centre", "centre_size", "centre_shingles")
    joined = lookup(
        shingle_sets.join(broadcast_if_small(pairs), "doc_id"),
        centres,
        ["centre"],
        "inner",
    )
    total_size = F.col("size") + F.col("centre_size")
    difference = total_size - 2 * F.size(
        F.array_intersect("shingles", "centre_shingles")
    )
    return joined.where(similarity.may_link(difference, total_size)).select(
        "doc_id", "centre"
    )


def _with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.toDF("source", "dest")).toDF(
        "doc_id", "component_id"
    )
    joined = lookup(rows, components, ["doc_id"])
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, keyed by ``neighbourhood``.

    Similar documents share many buckets, so these are merged and compared together. Each bucket is
    mapped to its minimum id, and then to the minimum id across all buckets containing that member.
    """
    members = materialize(members)
    bucket_stats = members.groupBy("signature").agg(
        F.min("doc_id").alias("least"),
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
    )
    unresolved = lookup(members, bucket_stats.where("is_mixed"), ["signature"], "inner")
    unresolved = materialize(
        unresolved.select("least", "doc_id", "component_id").distinct()
    )
    neighbourhoods = (
        unresolved.groupBy("doc_id").agg(F.min("least")).toDF("least", "neighbourhood")
    )
    return (
        lookup(unresolved, neighbourhoods, ["least"], "inner").drop("least").distinct()
    )


def _tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each member to every tile, or (``low``, ``high``) slice pair, it is compared in.

    A neighbourhood's largest component by weight is assigned the last slices, which are never
    paired with each other.
    """
    weights = members.groupBy("neighbourhood", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    layouts = weights.groupBy("neighbourhood").agg(
        F.max(F.struct("weight", "component_id")).component_id.alias("heaviest"),
        F.ceil(F.max("weight") / tile_shingles).alias("n_heavy"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_light"),
    )
    id_hash = F.xxhash64("doc_id")
    is_heavy = F.col("component_id") == F.col("heaviest")
    heavy_slice = F.col("n_light") + F.pmod(id_hash, "n_heavy")
    slice_id = F.when(is_heavy, heavy_slice).otherwise(F.pmod(id_hash, "n_light"))
    n_partners = F.col("n_light") + F.when(is_heavy, 0).otherwise(F.col("n_heavy"))
    slice_pairs = lookup(members, layouts, ["neighbourhood"], "inner").select(
        *members.columns,
        slice_id.alias("slice"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    return slice_pairs.withColumns(
        {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
    )


def _find_edges_in_tiles(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    every_link: bool = False,
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids, component_ids, slice_ids, low, high = (
            tile[name].to_numpy()
            for name in ("doc_id", "component_id", "slice", "low", "high")
        )
        shingles = [
            hashes.values.to_numpy().view(np.uint64) for hashes in tile["shingles"]
        ]
        left = np.flatnonzero(slice_ids == low)
        right = np.flatnonzero(slice_ids == high)
        edges = similarity.links(shingles, component_ids, left, right, every_link)
        edges = np.array(list(edges), int).reshape(-1, 2)
        return pa.table({"source": ids[edges[:, 0]], "dest": ids[edges[:, 1]]})

    weights = shingle_sets.groupBy("doc_id").agg(
        F.sum(F.col("size") + _SET_OVERHEAD).alias("weight")
    )
    members = materialize(lookup(unresolved, weights, ["doc_id"], "inner"))
    tile_rows = _tiles(members, tile_shingles).join(
        DocumentSet(members).keep(shingle_sets), "doc_id"
    )
    tiles = tile_rows.groupBy("neighbourhood", "low", "high")
    return tiles.applyInArrow(find_tile_edges, "source bigint, dest bigint")
