"""Streaming jobs that process spreadsheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planledger.functions.times import hour_start
from planledger.model import ENTITY_KEY
from planledger.operators.ordered import get_max_group_rows
from planledger.operators.requests import (
    filter_reject_candidates,
    match_sheet_rows,
    filter_rejected,
    filter_resolved,
    with_requests,
)
from planledger.operators.validation import filter_non_empty_rows, with_error_types
from planledger.sources.scratch import materialize
from planledger.sources.store import Append, Draft, Merge, Store
from planledger.sources.tables import Tables
from planledger.streaming.sink import aggregate_with_state, start_stream

# Rows are salted by id ranges of this size, since adjacent rows aggregate and compress well.
_ID_RANGE_SIZE = 256


def validate_rows(
    rows: DataFrame, tables: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Route incoming rows to ``passed_rows`` or ``failed_rows``, and update ``hourly_quality``."""
    error_count = F.size("error_types")
    is_empty = F.isnull("modify_type")
    metrics = {
        "total_rows": F.lit(1),
        "empty_rows": is_empty,
        "failed_rows": error_count > 0,
        "passed_rows": ~is_empty & (error_count == 0),
        "errors": error_count,
    }
    aggregates = {name: F.sum(name) for name in metrics}
    key = ["hour_start"]

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        validated = materialize(with_error_types(batch, tables))
        row_metrics = validated.select(
            hour_start("sent_at").alias("hour_start"),
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        )
        totals = aggregate_with_state(
            row_metrics, draft, "hourly_quality", key, aggregates
        )
        draft.write(
            Append(
                "passed_rows",
                filter_non_empty_rows(validated)
                .where(error_count == 0)
                .drop("error_types"),
            ),
            Append("failed_rows", validated.where(error_count > 0)),
            Merge("hourly_quality", totals, key),
        )

    return start_stream("validate_rows", rows, store, write_batch, interval)


def track_requests(
    rows: DataFrame, tables: Tables, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain each entity's ``latest`` row and ``requests`` count in ``requested_state``.

    The latest row is chosen by event time (``sent_at``), not arrival order. A row sets all of its
    entity's settings, so one state row per entity suffices. Invalid rows go to ``rejected_requests``.
    """
    aggregates = {
        "latest": F.max_by("latest", F.struct("latest.sent_at", "latest.row_id")),
        "requests": F.sum("requests"),
    }

    def write_batch(batch: DataFrame, draft: Draft) -> None:
        batch_tables = tables.replacing(import_rows=batch)
        # Finding the latest row sorts each partition, so scale the partition count with batch size.
        # Pre-aggregate by entity and salt to spread hot keys across partitions.
        num_partitions = batch.count() // get_max_group_rows(store.spark) + 1
        salt = F.pmod(
            F.expr(f"xxhash64(row_id DIV {_ID_RANGE_SIZE})"), F.lit(num_partitions)
        )
        resolved_rows = filter_resolved(match_sheet_rows(batch_tables)).withColumn(
            "share", salt
        )
        requests = with_requests(
            resolved_rows.repartition(num_partitions, "entity_id", "share")
        ).selectExpr(
            *ENTITY_KEY,
            "share",
            "struct(sent_at, row_id, new_values) AS latest",
            "1L AS requests",
        )
        requests = (
            requests.groupBy(*ENTITY_KEY, "share")
            .agg(*(column.alias(name) for name, column in aggregates.items()))
            .repartition(num_partitions, *ENTITY_KEY)
        )
        state = aggregate_with_state(
            requests, draft, "requested_state", ENTITY_KEY, aggregates
        )
        draft.write(
            Merge("requested_state", state, ENTITY_KEY),
            Append(
                "rejected_requests",
                filter_rejected(
                    match_sheet_rows(filter_reject_candidates(batch_tables)), tables
                ),
            ),
        )

    return start_stream("track_requests", rows, store, write_batch, interval)
