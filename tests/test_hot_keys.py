"""Test that shared operators return correct results and distribute skewed keys across partitions."""

import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planledger.operators.changes import get_build_changes
from planledger.operators.entities import get_active_entities
from planledger.operators.inheritance import compare_with_current
from planledger.operators.keyed import (
    TILE_ROWS,
    keep_latest_per_key,
    lookup,
    tiled_join,
)
from planledger.operators.ordered import (
    MAX_GROUP_ROWS_SETTING,
    with_window_columns,
    last_preceding,
    lower_median,
    next_row,
    number_rows,
    sum_preceding,
)
from planledger.sources.store import open_tables
from planledger.sources.tables import Tables
from tests.support.tables import to_multiset


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    groups = [None] * 20 + ["hot"] * 60 + [f"small {index}" for index in range(60)]
    positions = rng.sample(range(-(2**61), 2**61), 299) + [None]
    return [
        {"group": rng.choice(groups), "position": position, "value": value}
        for position, value in zip(
            positions, rng.choices([None, 1, 2, 5], [40, 1, 1, 1], k=300)
        )
    ]


def largest_task_share(df):
    partition_sizes = to_multiset(
        df.select("*", F.spark_partition_id().alias("task")).toArrow(), "task"
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("session_name", ["spark", "splitting_spark"])
def test_window_columns_match_sequential_reference(request, session_name, skewed_rows):
    df = request.getfixturevalue(session_name).createDataFrame(
        pa.Table.from_pylist(skewed_rows)
    )
    result_df = with_window_columns(
        df,
        ["group"],
        ["position"],
        total=sum_preceding(F.col("value")),
        latest=last_preceding(F.col("value")),
        following=next_row("position"),
    ).withColumn("following", F.col("following.position"))

    groups = defaultdict(list)
    for row in sorted(
        skewed_rows, key=lambda row: (row["position"] is not None, row["position"])
    ):
        groups[row["group"]].append(row)
    expected = []
    for group_rows in groups.values():
        for index, (row, following_row) in enumerate(
            zip(group_rows, [*group_rows[1:], {}])
        ):
            preceding_values = [
                other["value"]
                for other in group_rows[:index]
                if other["value"] is not None
            ]
            latest = preceding_values[-1] if preceding_values else None
            expected.append(
                (
                    *row.values(),
                    sum(preceding_values),
                    latest,
                    following_row.get("position"),
                )
            )
    assert to_multiset(result_df) == dict.fromkeys(expected, 1)


def test_median_is_the_lower_middle_value(splitting_spark):
    values = {1: [4, 1, 3, 2], 2: [7], 3: [5, 5, 5, 9, 1, 2, 8, 8], 4: list(range(51))}
    rows = [
        {"group": group, "value": v} for group in values for v in [*values[group], None]
    ]
    df = splitting_spark.createDataFrame(pa.Table.from_pylist(rows))
    expected = {
        (group, statistics.median_low(v), len(v)) for group, v in values.items()
    }
    assert set(to_multiset(lower_median(df, ["group"], "value"))) == expected


def test_number_rows_splits_large_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(session.range(40_000), [], ["id"], "number")
    assert numbered_df.where("number <> id + 1").isEmpty()
    assert largest_task_share(numbered_df) < 0.2


@pytest.fixture
def shuffling_spark(spark):
    """Return a session that treats small tables as large without forcing skew join optimization."""
    session = spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(setting, value)
    return session


def test_hierarchy_lookup_avoids_skew_on_hot_build_and_target(
    shuffling_spark, sample_dir
):
    details_df = shuffling_spark.range(60_000, numPartitions=8).selectExpr(
        "id AS detail_id",
        "if(id % 3 = 0, 1, id % 80 + 1) AS build_id",
        "6 AS entity_type",
        "if(id % 3 = 1, 1, id % 1000) AS entity_id",
        "if(id % 3 = 1, 7001, id % 997) AS procedure_id",
        "58L AS setting_id",
        "sha1(hex(id)) AS value_new",
        "string(NULL) AS value_old",
    )
    tables = open_tables(shuffling_spark, sample_dir).replacing(
        build_details=details_df
    )
    compared_df = compare_with_current(get_build_changes(tables.builds, tables), tables)
    assert largest_task_share(compared_df) < 0.1


def test_lookup_against_aggregate_allows_skew_join_optimization(shuffling_spark):
    session = shuffling_spark
    join_key = F.when(F.col("id") % 3 != 0, F.col("id") % 5000).alias("key")
    df = session.range(60_000, numPartitions=8).select(
        join_key, F.sha1(F.hex("id")).alias("load")
    )
    joined_df = lookup(
        df,
        keep_latest_per_key(
            session.range(10_000).select(join_key, "id"), ["key"], "id"
        ),
        ["key"],
    )
    assert joined_df.where("id IS NOT NULL").count() == 60_000
    assert largest_task_share(joined_df) < 0.1


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(16 * TILE_ROWS).selectExpr("int(id > 5) AS key", "id AS a")
    right_df = spark.range(12).selectExpr("int(id % 3) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.4


def test_active_entities_distributes_skewed_client_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table_specs = {
        "client_accounts": (5000, "id AS client_id"),
        "benefit_plans": (
            30_000,
            "id AS plan_id",
            "if(id % 3 = 0, 0, id % 5000) AS client_id",
        ),
        "covered_treatments": (
            25_000,
            "id DIV 5 AS entity_id",
            "5 AS entity_type",
            "string(id % 5) AS treatment_code",
        ),
    }

    def load_table(name):
        row_count, *expressions = table_specs[name]
        return session.range(row_count).selectExpr(*expressions, "true AS is_active")

    entities_df = get_active_entities(Tables(load_table)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = to_multiset(entities_df.toArrow(), "task").values()
    assert sum(partition_sizes) == 6 * 35_000 and max(
        partition_sizes
    ) < 2 * statistics.median(partition_sizes)
