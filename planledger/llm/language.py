"""Language identification using rank-order n-gram profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists character
n-grams by descending frequency, with ties broken by code point. N-grams of one to three characters
are extracted from lowercased words, with a space marking each word boundary.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planledger.llm.batches import slice_batches, sizes_to_offsets
from planledger.llm.subsets import is_in_sample

UNDETERMINED = "und"

PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_EXAMPLES_PER_LANGUAGE = 20_000
MIN_SCORE = 0.25

_LETTER_PATTERN = r"\pL"
_NGRAM_LENGTH = 3
_CHARACTER_BITS = 21
_SPACE_CODE_POINT = ord(" ")
# A row index and three letter codes must fit in 63 bits. Unicode has fewer than 2^18 letters.
_SLICE_ROWS = 512
_SLICE_BYTES = 1 << 18
# Longer texts are processed in chunks of this many characters.
_WINDOW_SIZE = 2 * _SLICE_BYTES

type Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    examples: DataFrame,
    size: int = PROFILE_SIZE,
    max_examples: int = MAX_EXAMPLES_PER_LANGUAGE,
) -> Profiles:
    """Return the top ``size`` n-grams per language from ``doc_id``, ``text``, ``lang`` rows.

    A language with more than ``max_examples`` documents is sampled by id down to roughly that
    many. Rows with a null language or no letters contribute no n-grams.
    """
    labelled = examples.select("doc_id", "text", "lang").where(F.isnotnull("lang"))
    doc_counts = labelled.groupBy("lang").count()
    count_by_lang = doc_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "count")))
    ).scalar()
    sampled = labelled.where(is_in_sample(max_examples / count_by_lang[F.col("lang")]))
    partial_counts = sampled.select("lang", "text").mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = totals.select("lang", rank.alias("rank"), "gram").where(
        F.col("rank") <= size
    )
    profiles: dict[str, list[str]] = {}
    for language, _, ngram in sorted(top_ngrams.collect()):
        profiles.setdefault(language, []).append(_unpack_ngram(ngram))
    return profiles


def identify_languages(
    documents: DataFrame, profiles: Profiles, size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Set ``lang_pred`` and ``score`` on every row, based only on its full ``text``.

    Each of the text's top ``size`` n-grams is scored by its out-of-place (rank) distance to a
    profile, with the maximum penalty if it is missing. The closest language is predicted, with ties
    broken alphabetically. The score ranges from 1 at zero distance to 0 at the maximum.
    Texts that are null or have no letters get ``und`` and 0, as do all if ``profiles`` is empty.
    """
    input_df = documents.drop("lang_pred", "score")
    if not profiles:
        return input_df.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    languages = sorted(profiles)
    penalty = max(size, *map(len, profiles.values()))
    vocabulary = np.unique(
        [_pack_ngram(ngram) for profile in profiles.values() for ngram in profile]
    )
    # The last row is reserved for out-of-vocabulary n-grams.
    profile_ranks = np.full(
        (len(vocabulary) + 1, len(languages)), 2 * penalty, np.int32
    )
    for lang_idx, language in enumerate(languages):
        profile_ngrams = [_pack_ngram(ngram) for ngram in profiles[language]]
        profile_ranks[np.searchsorted(vocabulary, profile_ngrams), lang_idx] = (
            np.arange(len(profile_ngrams))
        )
    labels = pa.array([*languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
            row_idx, ngrams, ranks = _build_document_profiles(batch["text"], size)
            vocab_idx = np.searchsorted(vocabulary, ngrams)
            vocab_idx[vocabulary.take(vocab_idx, mode="clip") != ngrams] = len(
                vocabulary
            )
            costs = np.minimum(np.abs(profile_ranks[vocab_idx].T - ranks), penalty)
            distances = np.array(
                [np.bincount(row_idx, cost, len(batch)) for cost in costs]
            )
            max_distance = (
                np.maximum(np.bincount(row_idx, minlength=len(batch)), 1) * penalty
            )
            has_letter = pc.match_substring_regex(
                batch["text"], _LETTER_PATTERN
            ).fill_null(False)
            has_letter = has_letter.to_numpy(zero_copy_only=False)
            label_idx = np.where(has_letter, distances.argmin(axis=0), len(languages))
            score = np.where(has_letter, 1 - distances.min(axis=0) / max_distance, 0.0)
            batch = batch.append_column("lang_pred", labels.take(label_idx))
            yield batch.append_column("score", pa.array(score))

    schema = (
        StructType([*input_df.schema]).add("lang_pred", "string").add("score", "double")
    )
    return input_df.mapInArrow(predict_batches, schema)


def filter_identified_documents(
    documents: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows whose text contains letters and scores at least ``min_score``.

    If ``profiles`` is empty, only the letter check applies.
    """
    if not profiles:
        return documents.where(F.col("text").rlike(_LETTER_PATTERN))
    nested = documents.select(
        "text", F.struct(documents.drop("text")["*"]).alias("rest")
    )
    identified = identify_languages(nested, profiles).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return identified.select("text", "rest.*").to(documents.schema)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, _SLICE_ROWS):
        labels = batch["lang"].dictionary_encode()
        lang_idx, ngrams, counts = _count_ngrams(
            batch["text"], labels.indices.to_numpy()
        )
        yield pa.record_batch(
            {"lang": labels.dictionary.take(lang_idx), "gram": ngrams, "count": counts}
        )


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed n-gram and rank of each text's top ``size`` n-grams."""
    row_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((row_idx << 32) - counts, kind="stable")
    ranks = np.arange(len(row_idx)) - sizes_to_offsets(np.bincount(row_idx))[row_idx]
    top_mask = ranks < size
    return row_idx[top_mask], ngrams[order[top_mask]], ranks[top_mask]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, packed n-grams and per-group counts, sorted by group id and n-gram."""
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(("".join(padded) + "  ").encode("utf-32-le"), np.uint32)
    # Dictionary-encode the letters to keep keys short. Code 0 is padding and 1 is a word boundary.
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        cp for cp in unique_code_points if unicodedata.category(chr(cp))[0] in "LM"
    ]
    alphabet = np.array([0, _SPACE_CODE_POINT, *letters], np.int64)
    code_table = np.ones(unique_code_points[-1] + 1, np.int64)
    code_table[letters] = np.arange(2, len(alphabet))
    bits = (len(alphabet) - 1).bit_length()

    char_groups = np.repeat(group_ids.astype(np.int16), [len(text) for text in padded])
    keys = counts = np.zeros(0, np.int64)
    for start in range(0, len(char_groups), _WINDOW_SIZE):
        codes = code_table[code_points[start : start + _WINDOW_SIZE + 2]]
        chunk_keys, chunk_counts = np.unique_counts(
            _encode_ngram_keys(codes, char_groups[start : start + _WINDOW_SIZE], bits)
        )
        keys, counts = np.concatenate([keys, chunk_keys]), np.concatenate(
            [counts, chunk_counts]
        )
        if start:
            keys, inverse_idx = np.unique_inverse(keys)
            counts = np.bincount(inverse_idx, counts).astype(np.int64)
    ngrams = sum(
        alphabet[keys >> i * bits & (1 << bits) - 1] << i * _CHARACTER_BITS
        for i in range(_NGRAM_LENGTH)
    )
    return keys >> 3 * bits, ngrams, counts


def _encode_ngram_keys(
    codes: np.ndarray, char_groups: np.ndarray, bits: int
) -> np.ndarray:
    """Pack each n-gram and its group id into an integer. The last two codes are lookahead only."""
    first = codes[:-2]
    second = codes[1:-1]
    third = codes[2:]
    unigrams = char_groups.astype(np.int64) << 3 * bits | first << 2 * bits
    bigrams = unigrams | second << bits
    first_is_letter = first > 1
    second_is_letter = second > 1
    return np.concatenate(
        [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            (bigrams | third)[second_is_letter],
        ]
    )


def _pack_ngram(ngram: str) -> int:
    code_points = map(ord, reversed(ngram.ljust(_NGRAM_LENGTH, "\0")))
    return sum(cp << i * _CHARACTER_BITS for i, cp in enumerate(code_points))


def _unpack_ngram(packed: int) -> str:
    positions = reversed(range(_NGRAM_LENGTH))
    code_points = (
        packed >> i * _CHARACTER_BITS & (1 << _CHARACTER_BITS) - 1 for i in positions
    )
    return "".join(map(chr, code_points)).rstrip("\0")
