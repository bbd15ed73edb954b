"""Per-worker cache of token ids, keyed by word."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 48 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """A size-limited token id cache. There is no eviction, since frequent words appear early."""

    def __init__(self):
        self._parts: list[pa.RecordBatch] = []

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for ``words``, which must be distinct, encoding only cache misses."""
        cached_words = pa.chunked_array(
            [part["word"] for part in self._parts], pa.string()
        )
        positions = pc.index_in(cached_words, words)
        cached_ids = pa.chunked_array(
            [part["ids"] for part in self._parts], TOKEN_IDS_TYPE
        )
        hit_ids = cached_ids.filter(positions.is_valid())
        hit_indices = pc.inverse_permutation(
            positions.drop_null().combine_chunks(), len(words) - 1
        )
        misses = words.filter(hit_indices.is_null())
        # Release memory that Arrow retains from the previous slice before encoding allocates more.
        pa.default_memory_pool().release_unused()
        new_entries = pa.record_batch({"word": misses, "ids": encode(misses)})
        if (
            len(misses)
            and sum(part.nbytes for part in [*self._parts, new_entries]) <= MAX_BYTES
        ):
            self._parts.append(new_entries)

        miss_indices = pa.array(range(len(hit_ids), len(words)), hit_indices.type)
        ids = pa.concat_arrays([*hit_ids.chunks, new_entries["ids"]])
        return ids.take(
            pc.replace_with_mask(hit_indices, hit_indices.is_null(), miss_indices)
        )
