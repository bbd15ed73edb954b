"""Exactly-once streaming sink for a store.

State is kept in the store's tables rather than in Spark's state store. Each micro-batch updates all
its tables atomically, and late data is never dropped, so the jobs need no watermark.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from planledger.operators.keyed import lookup
from planledger.sources.scratch import materialize, scratch_scope
from planledger.sources.store import Draft, Store, StoreError


def start_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes one store version per micro-batch.

    The query triggers every ``interval``; without one, it processes all available input and stops.
    Each version records its batch id, so a batch replayed after a restart is skipped if it was
    already published and reprocessed otherwise.
    """
    progress_key = f"stream:{name}"

    @scratch_scope()
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = draft.marks.get(progress_key, (query_id, -1))
        if query_id != last_query_id:
            raise StoreError(
                f"The checkpoint of {name} is gone, so it would count rows twice."
            )
        if batch_id > last_batch_id:
            write_batch(batch, draft)
            draft.marks[progress_key] = (query_id, batch_id)
            draft.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store.root}/streams/{name}")


def aggregate_with_state(
    batch: DataFrame,
    draft: Draft,
    table: str,
    key: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    """Aggregate a batch with the stored state and return the updated state for the batch's keys."""
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    batch_state = batch.groupBy(*key).agg(*agg_exprs)
    if table not in draft:
        return batch_state
    batch_state = materialize(batch_state)
    stored_state = lookup(draft.read(table), batch_state.select(*key), key, "left_semi")
    return (
        batch_state.unionByName(stored_state, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
