"""Text tokenization using the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from planledger.llm.batches import slice_batches, sizes_to_offsets, gather_token_ids
from planledger.llm.word_memory import TOKEN_IDS_TYPE, WordCache

_INPUTS_PER_CALL = 200
# The Latin, Greek, Cyrillic, Hebrew and Arabic letters lie below this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x700


class Encoder:
    """Encode whole texts using a tokenizer file, without special tokens, padding or truncation.

    The file only needs to be readable on the driver.
    """

    slice_bytes = 256 << 10

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.greatest_id = max(tokenizer.get_vocab().values())
        # Python workers cache broadcast values, so this state persists across tasks.
        state = SimpleNamespace(tokenizer=tokenizer, memory=None)
        self._worker = spark.sparkContext.broadcast(state)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices with the token ids of their ``text`` column.

        Runs inside a Spark task. Null text is treated as an empty string.
        """
        # Each task has one core, but the library uses all of the host's cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in slice_batches(batches, self.slice_bytes):
            yield batch, self._text_ids(batch["text"].fill_null("").cast(pa.string()))

    def _text_ids(self, texts: pa.Array) -> pa.ListArray:
        return self._one_by_one(texts.to_pylist())

    def _one_by_one(self, inputs: Sequence[str]) -> pa.ListArray:
        encode = self._worker.value.tokenizer.encode_batch_fast
        ids = (
            encoding.ids
            for batch in batched(inputs, _INPUTS_PER_CALL)
            for encoding in encode(batch, add_special_tokens=False)
        )
        return pa.array(ids, TOKEN_IDS_TYPE, size=len(inputs))


class WordEncoder(Encoder):
    """A faster encoder that produces the same token ids using a per-worker word cache.

    Requires that encoding a text is equivalent to encoding its words separately. This holds for
    tokenizers that ignore case and whitespace, split punctuation from letters and mark the last
    token of each word.
    """

    slice_bytes = 10 << 20

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        tokenizer = self._worker.value.tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        text_ids, *part_ids = self._one_by_one(
            [" One, \t TWO'\n", "one", ",", "two", "'"]
        ).to_pylist()
        if not suffix or text_ids != sum(part_ids, []):
            raise ValueError(f"{path} doesn't encode a text word by word.")
        self._ends_word = np.zeros(self.greatest_id + 1, bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_word[token_id] = token.endswith(suffix)
        # Some letters, such as U+0130, normalize to a mark that merges with trailing punctuation.
        letters = [
            chr(code_point)
            for code_point in range(_ALPHABET_CODE_POINT_LIMIT)
            if chr(code_point).isalpha()
        ]
        letter_ids, (period_ids,) = (
            self._one_by_one(letters).to_pylist(),
            self._one_by_one(["."]).to_pylist(),
        )
        punctuated_ids = self._one_by_one(
            [f"{letter}." for letter in letters]
        ).to_pylist()
        is_separable = [
            ids + period_ids == with_period
            for ids, with_period in zip(letter_ids, punctuated_ids)
        ]
        self._last_letters = pa.array(letters).filter(is_separable)

    def _text_ids(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        parts = _split_trailing_punctuation(
            words.dictionary, self._last_letters
        ).dictionary_encode()
        pair_offsets = pa.array(np.arange(0, len(parts) + 1, 2))
        state = self._worker.value
        state.memory = state.memory or WordCache()
        ids = state.memory.ids_of(parts.dictionary, self._word_ids)
        return gather_token_ids(
            word_lists.offsets,
            words.indices,
            gather_token_ids(pair_offsets, parts.indices, ids),
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words)
        order = pc.sort_indices(is_alpha)
        sorted_words = words.take(order).to_pylist()
        n_non_alpha = is_alpha.false_count
        alpha_ids = map(
            self._all_at_once, batched(sorted_words[n_non_alpha:], _INPUTS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._one_by_one(sorted_words[:n_non_alpha]), *alpha_ids]
        )
        return ids.take(pc.sort_indices(order))

    def _all_at_once(self, words: Sequence[str]) -> pa.ListArray:
        """Encode alphabetic words as a single text to avoid the library's per-input overhead."""
        encode = self._worker.value.tokenizer.encode_batch_fast
        ids = np.array(
            encode([" ".join(words)], add_special_tokens=False)[0].ids, np.int32
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        # Normalization can split a word, so the end-of-word markers may not align with the inputs.
        if len(end_offsets) != len(words):
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(np.concatenate([[0], end_offsets]), ids)


def _split_trailing_punctuation(
    words: pa.StringArray, separable_letters: pa.Array
) -> pa.StringArray:
    """Split each word into two parts: its ASCII-lowercased letters and its trailing punctuation.

    Words of any other form, or whose last letter is not in ``separable_letters``, are not split
    and get an empty second part.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    has_separable_ending = pc.is_in(
        pc.utf8_slice_codeunits(stems, -1), separable_letters
    )
    should_split = pc.and_(pc.utf8_is_alpha(stems), has_separable_ending)
    prefix_sizes = pc.binary_length(pc.if_else(should_split, stems, words)).to_numpy()
    sizes = np.column_stack(
        [prefix_sizes, pc.binary_length(words).to_numpy() - prefix_sizes]
    ).ravel()
    offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
    parts = pa.StringArray.from_buffers(len(sizes), offsets, words.buffers()[2])
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)
