"""Helpers for tasks that process Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``text``. An oversized row gets its own batch.

    This keeps task memory usage independent of the session's Arrow batch size.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(sizes)
        start = 0
        while start < len(batch):
            rows_in_budget = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_in_budget, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive element sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def gather_token_ids(
    word_offsets: pa.Array, word_indices: pa.Array, token_ids: pa.ListArray
) -> pa.ListArray:
    """Gather each text's token IDs from its word indices and each distinct word's ``token_ids``."""
    ids_by_word = token_ids.take(word_indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(word_offsets), ids_by_word.values
    )
