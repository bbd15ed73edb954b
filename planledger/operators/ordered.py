"""Window calculations that stay parallel on skewed data.

A plain window sends each group to one task. :func:`with_window_columns` does that only for
normal-sized groups. Oversized groups are range-partitioned into slices. Each slice is computed
independently, then combined with the carry from the other slices, using one summary row per slice.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from planledger.operators.keyed import lookup, get_shuffle_partitions
from planledger.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.planledger.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000

# Group sizes are estimated by sampling. A group at the size limit yields about this many rows.
_SIZE_SAMPLE_ROWS = 200


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class WindowColumn:
    """A column computed from preceding or following rows."""

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    summarise_slice: Callable[[Column, Column], Column]
    add_carry: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(value: Column) -> WindowColumn:
    """Sum ``value`` over the group's preceding rows, returning 0 if there are none."""
    return WindowColumn(
        value,
        lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows(window)), F.lit(0)
        ),
        lambda value, _: F.sum(value),
        operator.add,
    )


def last_preceding(value: Column) -> WindowColumn:
    """Return the last non-null value among the group's preceding rows."""
    return WindowColumn(
        value,
        lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    )


def previous_row(*columns: str) -> WindowColumn:
    """Return the previous row's ``columns`` as a struct, or null for a group's first row."""
    return last_preceding(F.struct(*columns))


def next_row(*columns: str) -> WindowColumn:
    """Return the next row's ``columns`` as a struct, or null for a group's last row."""
    return WindowColumn(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    sized_by: DataFrame | None = None,
    **columns: WindowColumn,
) -> DataFrame:
    """Add window ``columns`` within each group, sorted by ``order_by`` ascending with nulls first.

    ``order_by`` must be unique within a group. ``sized_by`` is an optional, cheaper DataFrame with
    roughly the same groups, used to estimate their sizes. The estimates affect only the execution
    strategy, not the result. If ``group`` is empty, all rows form one group that is always sliced.
    """
    if not group:
        partitioned = rows.withColumn("_whole", F.lit(True)).repartitionByRange(
            *order_by
        )
        return _apply_sliced_window(partitioned, ["_whole"], order_by, columns).drop(
            "_whole"
        )

    max_rows = get_max_group_rows(rows.sparkSession)
    oversized = _oversized_groups(
        rows if sized_by is None else sized_by, group, max_rows
    )
    if oversized.isEmpty():
        return _apply_window(rows, group, order_by, columns)

    oversized = materialize(oversized)
    desired_slices = math.ceil(
        (oversized.agg(F.sum("_rows")).first()[0] or max_rows) / max_rows
    )
    num_slices = min(desired_slices, get_shuffle_partitions(rows.sparkSession))
    unsliced_result = _apply_window(
        lookup(rows, oversized, group, "left_anti"), group, order_by, columns
    )
    partitioned = lookup(rows, oversized, group, "left_semi").repartitionByRange(
        num_slices, *group, *order_by
    )
    return unsliced_result.unionByName(
        _apply_sliced_window(partitioned, group, order_by, columns)
    )


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    numbered = with_window_columns(
        rows, group, order_by, sized_by, **{output_column: sum_preceding(F.lit(1))}
    )
    return numbered.withColumn(output_column, F.col(output_column) + 1)


def lower_median(rows: DataFrame, group: Sequence[str], value_column: str) -> DataFrame:
    """Compute each group's exact lower ``median`` and ``size``, ignoring null values.

    Rows are first aggregated into counts per value, so only a histogram is sorted.
    """
    histogram = materialize(
        rows.where(F.isnotnull(value_column)).groupBy(*group, value_column).count()
    )
    group_sizes = histogram.groupBy(*group).agg(F.sum("count").alias("size"))
    ranked = with_window_columns(
        histogram, group, [value_column], below=sum_preceding(F.col("count"))
    )
    return (
        lookup(ranked, group_sizes, group, "inner")
        .where("2 * below < size AND size <= 2 * (below + count)")
        .select(*group, F.col(value_column).alias("median"), "size")
    )


def _oversized_groups(
    rows: DataFrame, group: Sequence[str], max_rows: int
) -> DataFrame:
    fraction = min(1.0, _SIZE_SAMPLE_ROWS / max_rows)
    sampled_groups = rows.select(*group).sample(fraction, seed=0).groupBy(*group)
    return sampled_groups.agg((F.count("*") / fraction).alias("_rows")).where(
        F.col("_rows") > max_rows
    )


def _apply_window(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    columns: dict[str, WindowColumn],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order_by)
    return rows.withColumns(
        {
            name: column.over_window(column.value, window)
            for name, column in columns.items()
        }
    )


def _apply_sliced_window(
    partitioned: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    columns: dict[str, WindowColumn],
) -> DataFrame:
    # Materialize the slices because range boundaries can change between evaluations.
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_key = [*group, "_slice"]

    sort_key = F.struct(*order_by)
    summaries = sliced.groupBy(*slice_key).agg(
        *(
            column.summarise_slice(column.value, sort_key).alias(name)
            for name, column in columns.items()
        )
    )
    carry_window = Window.partitionBy(*group).orderBy("_slice")
    carry = F.struct(
        *(
            column.over_window(F.col(name), carry_window).alias(name)
            for name, column in columns.items()
        )
    )
    carries = summaries.select(*slice_key, carry.alias("_carry"))

    merged_columns = {
        name: column.add_carry(F.col(name), F.col("_carry")[name])
        for name, column in columns.items()
    }
    partial_results = _apply_window(sliced, slice_key, order_by, columns)
    return (
        lookup(partial_results, carries, slice_key)
        .withColumns(merged_columns)
        .drop("_carry", "_slice")
    )
