"""Streaming job that deploys build details as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planledger.functions.changes import is_pending
from planledger.model import TARGET_KEY
from planledger.operators.changes import (
    decode_details,
    get_build_details,
    unusable,
    filter_valid_changes,
    flag_settings_without_code,
)
from planledger.operators.effects import to_steps, value_after, with_effect
from planledger.operators.live import live_values
from planledger.sources.store import Append, Draft, Merge, Replace, Store
from planledger.sources.tables import Tables
from planledger.streaming.sink import aggregate_with_state, start_stream


def deploy_changes(
    details: DataFrame, tables: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Apply incoming changes from pending builds to ``own_values``, a copy of the live values.

    Each row stores its initial value and the net effect of all changes so far, so late-arriving
    changes are applied in build order. For the same reason, a deleted value is kept as a tombstone
    with a null ``value``. Details that can't be applied go to ``unusable_details``.
    """
    initial_draft = store.begin()
    if "own_values" not in initial_draft:
        initial_values = live_values(tables).selectExpr(
            *TARGET_KEY,
            "value",
            "bigint(NULL) AS last_build_id",
            "value AS start_value"
        )
        initial_draft.write(Replace("own_values", initial_values))
        initial_draft.publish()
    aggregates = {name: F.max(name) for name in ("start_value", "deciding", "last")}

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        batch_tables = tables.replacing(build_details=batch)
        pending = flag_settings_without_code(
            get_build_details(tables.builds.where(is_pending()), batch_tables)
        )
        effects = with_effect(to_steps(filter_valid_changes(pending), tables))
        effects = effects.withColumn("start_value", F.lit(None).cast("string"))
        state = (
            aggregate_with_state(effects, draft, "own_values", TARGET_KEY, aggregates)
            .withColumn("value", value_after("start_value"))
            .withColumn(
                "last_build_id", F.when(F.isnotnull("value"), F.col("last.build_id"))
            )
        )
        details_without_code = unusable(pending).where("problem = 'no_code'")
        draft.write(
            Merge("own_values", state, TARGET_KEY),
            Append(
                "unusable_details",
                unusable(decode_details(batch_tables)).union(details_without_code),
            ),
        )

    return start_stream("deploy_changes", details, store, write_batch, interval)
