"""Skew-tolerant lookups, last-write-wins deduplication and upserts by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target number of left rows per key in each salt bucket (tile) of a salted join.
TILE_ROWS = 1000

# Number of hash buckets, which caps the size of a key summary regardless of key cardinality.
_HASH_SLOTS = 1 << 19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the left side's key columns.

    Targets need the null-safe comparison, since two of the levels have no procedure. It also
    forces a separate shuffle on each side, which adaptive query execution (AQE) needs to split a
    skewed key. AQE can't do so when a join shares its partitioning with an upstream or downstream
    aggregate. For the same reason, combine two tables with the same key first instead of chaining
    lookups.
    """
    renamed = {column: f"_other_{column}" for column in key}
    condition = F.expr(
        " AND ".join(f"{left} <=> {right}" for left, right in renamed.items())
    )
    return rows.join(other.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def with_bloom_filter_flag(
    rows: DataFrame, other: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose key may be in ``other``, using a Bloom filter to avoid shuffling ``rows``.

    There are no false negatives, but the filter's size is bounded, so false positives increase
    with the number of keys. Use it only to prefilter for an exact step. Equal keys get equal flags.
    """
    if not _is_auto_broadcast_enabled(rows.sparkSession):
        return rows.withColumn(flag_column, F.lit(True))
    key_hash = _key_hash(key, rows)
    slot = F.pmod(key_hash, F.lit(_HASH_SLOTS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    first, second, third = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    )
    bitmask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = other.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = rows.withColumn("_slot", slot).join(
        F.broadcast(bloom_filter), "_slot", "left"
    )
    may_match = bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask)
    return joined.select(*rows.columns, may_match.alias(flag_column))


def sparse_lookup(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a :func:`lookup` optimized for few matches. Rows are read twice, but most skip the shuffle."""
    flagged = with_bloom_filter_flag(rows, other, key, "_may_match")
    matched = lookup(flagged.where("_may_match"), other, key)
    return matched.unionByName(flagged.where("NOT _may_match"), True).drop("_may_match")


def with_exists_flag(
    rows: DataFrame, other: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose key exists in ``other``, which may contain duplicate keys."""
    existing_keys = other.select(*key).distinct().withColumn(flag_column, F.lit(True))
    return lookup(rows, existing_keys, key).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def with_counts(
    rows: DataFrame, rows_to_count: DataFrame, key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Add a column per condition with the per-key count of matching ``rows_to_count``, or 0."""
    counts = rows_to_count.groupBy(*key).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return lookup(rows, counts, key).fillna(0, list(conditions))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_rows: int = TILE_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a salted many-to-many inner join, for cases where every matching pair is needed.

    A many-to-many key can be small in bytes and still dominate the work, which AQE can't detect.
    Its left rows are split into salt buckets (tiles), and its right rows are replicated to each.
    ``sized_by`` is an optional, cheaper-to-count DataFrame with roughly the same keys as ``left``.
    """
    rows_to_count = left if sized_by is None else sized_by
    salt_counts = rows_to_count.groupBy(*key).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    # Hash-bucket the skewed keys into a bounded table that both sides can join without a shuffle.
    slot = F.pmod(_key_hash(key, left), F.lit(_HASH_SLOTS)).alias("_slot")
    salt_counts = (
        salt_counts.where("_tiles > 1")
        .groupBy(slot)
        .agg(F.max("_tiles").alias("_tiles"))
    )
    if _is_auto_broadcast_enabled(left.sparkSession):
        salt_counts = F.broadcast(salt_counts)

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = (
            rows.select("*", slot)
            .join(salt_counts, "_slot", "left")
            .fillna(1, ["_tiles"])
        )
        return joined.withColumn("_tile", salt).drop("_slot", "_tiles")

    salted_left = with_salt(left, F.pmod(F.xxhash64(*left.columns), "_tiles"))
    salted_left = salted_left.repartition(
        get_shuffle_partitions(left.sparkSession), *key, "_tile"
    )
    replicated_right = with_salt(right, F.expr("explode(sequence(0L, _tiles - 1))"))
    return salted_left.join(replicated_right.hint("merge"), [*key, "_tile"]).drop(
        "_tile"
    )


def keep_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` value.

    This uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    payload = F.struct(*(column for column in rows.columns if column not in key))
    return (
        rows.groupBy(*key)
        .agg(F.max_by(payload, order_by).alias("_last"))
        .select(*key, "_last.*")
    )


def apply_patch(rows: DataFrame, patch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the rows of ``patch`` by key, and delete those it flags as ``removed``."""
    unchanged = lookup(rows, patch.select(*key), key, "left_anti")
    if "removed" in patch.columns:
        patch = patch.where("removed IS NOT TRUE").drop("removed")
    return unchanged.unionByName(patch, allowMissingColumns=True)


def only(rows: DataFrame, column: str, ids: Collection[int] | None) -> DataFrame:
    """Filter to rows whose ``column`` is in ``ids``. ``None`` applies no filter."""
    return rows if ids is None else rows.where(F.col(column).isin(list(ids)))


def filter_to_id_range(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Filter ``column`` to the inclusive min/max range of the single-column DataFrame ``ids``.

    An exact join must still follow, but these bounds push down to the scan and enable file skipping.
    """
    (id_column,) = ids.columns
    min_id, max_id = ids.agg(F.min(id_column), F.max(id_column)).first()
    return rows.where(F.col(column).between(F.lit(min_id), F.lit(max_id)))


def greatest_id(ids: DataFrame) -> Column:
    """Return the maximum of a single column of ids as a scalar subquery, or 0 if there are none."""
    (column,) = ids.columns
    return ids.agg(F.coalesce(F.max(column), F.lit(0))).scalar()


def generate_id(existing_ids: DataFrame) -> Column:
    """Generate unique ids greater than all ``existing_ids``, increasing in row order.

    The ids have gaps between partitions, which avoids a counting pass. Sort the rows without ties
    first, so that a retried task assigns the same ids, and write them before further use.
    """
    return greatest_id(existing_ids) + 1 + F.monotonically_increasing_id()


def _is_auto_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _key_hash(key: Sequence[str], reference: DataFrame) -> Column:
    """Hash the key cast to ``reference``'s types, so both join sides agree if type widths differ."""
    types = dict(reference.dtypes)
    return F.xxhash64(*(F.col(column).try_cast(types[column]) for column in key))
