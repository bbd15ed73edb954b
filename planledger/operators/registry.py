"""Create build registry entries and update their deployment state."""

from collections.abc import Collection
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.changes import is_pending
from planledger.functions.times import timestamp_literal
from planledger.model import TARGET_KEY, Run
from planledger.operators.changes import (
    get_build_changes,
    check_drift,
    prune_to_build_range,
)
from planledger.operators.keyed import greatest_id, only
from planledger.operators.live import filter_to_owners
from planledger.operators.ordered import number_rows
from planledger.sources.scratch import materialize
from planledger.sources.tables import Tables


class Guard(Enum):
    """The drift that blocks a rollback: none, overwritten values, or also inserts and deletes."""

    NONE = None
    DRIFT = "may_roll_back"
    STRICT = "may_roll_back_strict"


def get_builds_by_origin(
    registry: DataFrame, origin: str, id_column: str = "origin_id"
) -> DataFrame:
    """Return the builds with the given ``origin``, with the source id as ``id_column``."""
    if "origin" not in registry.columns:
        return registry.limit(0).withColumn(id_column, F.lit(None).cast("bigint"))
    return registry.where(F.col("origin") == origin).withColumnRenamed(
        "origin_id", id_column
    )


def create_registry_rows(
    headers: DataFrame, registry: DataFrame, origin: str, run: Run
) -> DataFrame:
    """Create registry rows for sources with no build, assigning the next ids in ``origin_id`` order.

    ``headers`` must contain ``origin_id``, ``build_name``, ``ticket``, ``import_type``, ``added_by``
    and ``notes``. The registry records each build's origin to prevent duplicate builds.
    """
    new_headers = headers.join(
        get_builds_by_origin(registry, origin), "origin_id", "left_anti"
    )
    numbered = number_rows(new_headers, [], ["origin_id"], "position")
    build_id = greatest_id(registry.select("build_id")) + F.col("position")
    provided_name = F.when(F.trim("build_name") != "", F.col("build_name"))
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return numbered.withColumn("build_id", build_id).select(
        "build_id",
        F.coalesce(provided_name, F.concat(F.lit("Build "), "build_id")).alias(
            "build_name"
        ),
        F.lit(False).alias("is_deployed"),
        null_timestamp.alias("date_last_deployed"),
        null_timestamp.alias("date_last_rolled_back"),
        "ticket",
        "import_type",
        F.lit(run.environment).alias("environment"),
        timestamp_literal(run.time).alias("date_added"),
        "added_by",
        "notes",
        F.lit(False).alias("rollback_requested"),
        F.lit(origin).alias("origin"),
        "origin_id",
    )


def reopen_empty_builds(builds: DataFrame, headers: DataFrame) -> DataFrame:
    """Reset the empty builds matching ``headers`` to pending, using each header's import type."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    matched = builds.drop("import_type").join(
        headers.select("origin_id", "import_type"), "origin_id"
    )
    return matched.withColumns(
        {
            "is_deployed": F.lit(False),
            "date_last_deployed": null_timestamp,
            "date_last_rolled_back": null_timestamp,
        }
    )


def decide_actions(
    tables: Tables,
    build_ids: Collection[int] | None = None,
    rollback: bool | None = None,
    guard: Guard = Guard.DRIFT,
) -> DataFrame:
    """Return the registry rows to process, with ``action`` set to deployed, rolled_back or refused.

    By default, a run deploys pending builds and rolls back deployed builds with a rollback request.
    Setting ``rollback`` restricts it to one of the two. In that case, builds in ``build_ids`` need
    no rollback request and can be redeployed after a rollback.
    """
    builds = only(tables.builds, "build_id", build_ids)
    is_explicit = build_ids is not None and rollback is not None
    to_deploy = builds.where(~F.col("is_deployed") if is_explicit else is_pending())
    to_roll_back = builds.where(
        "is_deployed" if is_explicit else "is_deployed AND rollback_requested"
    )

    deploys = to_deploy.withColumn("action", F.lit("deployed"))
    if rollback is False:
        return deploys
    if guard is Guard.NONE:
        rollbacks = to_roll_back.withColumn("action", F.lit("rolled_back"))
    else:
        changes = get_build_changes(
            to_roll_back, prune_to_build_range(tables, to_roll_back)
        )
        changes = materialize(changes.select("build_id", *TARGET_KEY, "new_value"))
        drift_results = check_drift(
            to_roll_back, changes, filter_to_owners(tables, changes)
        )
        action = F.when(F.col(guard.value), "rolled_back").otherwise("refused")
        rollbacks = drift_results.select(*to_roll_back.columns, action.alias("action"))
    return rollbacks if rollback else rollbacks.unionByName(deploys)


def apply_actions(actions: DataFrame, run: Run) -> DataFrame:
    """Update each registry row's deployment flag and timestamps according to its ``action``."""
    is_deploy = F.col("action") == "deployed"
    is_rollback = F.col("action") == "rolled_back"
    now = timestamp_literal(run.time)
    return actions.withColumns(
        {
            "is_deployed": is_deploy | (F.col("is_deployed") & ~is_rollback),
            "date_last_deployed": F.coalesce(
                F.when(is_deploy, now), "date_last_deployed"
            ),
            "date_last_rolled_back": F.coalesce(
                F.when(is_rollback, now), "date_last_rolled_back"
            ),
        }
    )
