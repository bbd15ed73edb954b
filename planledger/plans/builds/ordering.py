"""Jobs that assign pending builds to release groups and parallel deploy waves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.changes import is_pending, is_at_level
from planledger.functions.text import fold
from planledger.model import CLIENT_LEVELS, TARGET_KEY
from planledger.operators.changes import get_pending_changes
from planledger.operators.graphs import connected_components, longest_paths
from planledger.operators.keyed import lookup, with_counts
from planledger.operators.ordered import with_window_columns, last_preceding
from planledger.sources.store import open_tables


def deploy_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pending build to its earliest possible deploy wave.

    Builds that share a target deploy in id order. Dependencies are transitive, so each build
    only needs an edge from its immediate predecessor on each target.
    """
    tables = open_tables(spark, data_dir)
    build_targets = get_pending_changes(tables).select(*TARGET_KEY, "build_id")
    edges = with_window_columns(
        build_targets.distinct(),
        TARGET_KEY,
        ["build_id"],
        build_targets,
        source=last_preceding(F.col("build_id")),
    )
    edges = edges.where("source IS NOT NULL").withColumnRenamed("build_id", "dest")
    waves = (
        tables.builds.where(is_pending())
        .join(
            longest_paths(edges).withColumnRenamed("node", "build_id"),
            "build_id",
            "left",
        )
        .selectExpr("build_id", "coalesce(length, 0) + 1 AS wave")
    )
    return with_counts(waves, waves, ["wave"], wave_size=F.lit(True))


def release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pending builds that are connected through tickets, plans or clients."""
    tables = open_tables(spark, data_dir)
    pending = tables.builds.where(is_pending())
    by_ticket = pending.where("ticket IS NOT NULL").select(
        "build_id", fold("ticket").alias("ticket")
    )
    by_owner = get_pending_changes(tables).select(
        "build_id", "entity_id", is_at_level(*CLIENT_LEVELS).alias("is_client")
    )
    # Link each build to the lowest build id for its ticket or owner to avoid generating all pairs.
    join_keys = ["entity_id", "is_client", "ticket"]
    build_keys = by_owner.distinct().unionByName(by_ticket, allowMissingColumns=True)
    first_builds = build_keys.groupBy(*join_keys).agg(F.min("build_id").alias("source"))
    edges = lookup(build_keys, first_builds, join_keys, "inner").withColumnRenamed(
        "build_id", "dest"
    )

    components = connected_components(edges).withColumnRenamed("node", "build_id")
    groups = pending.join(components, "build_id", "left").selectExpr(
        "build_id", "coalesce(component, build_id) AS group_id"
    )
    return with_counts(groups, groups, ["group_id"], group_size=F.lit(True))
