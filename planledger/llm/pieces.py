"""SentencePiece encoding by shared-prefix Viterbi, and decoding.

No piece reaches from one word into the next, so a worker segments only the distinct words that it
hasn't met yet. It takes them in sorted order, which is a depth-first walk of their trie, and keeps
the forward scores of the prefix that a word shares with the one before.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import inf
from sys import intern
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from planledger.llm.batches import slice_batches, gather_token_ids
from planledger.llm.word_memory import TOKEN_IDS_TYPE, WordCache

SPACE_MARKER = "▁"

_SLICE_BYTES = 3 << 20
_PAIR_CACHE_SIZE = 1 << 18
# Words share their work down to this depth of the trie. Below it, a character takes 16 bytes.
_SHARED_DEPTH = 256
# How much less likely than the rarest piece a unigram model takes an unknown character to be.
_UNKNOWN_PENALTY = 10.0
# No UTF-8 text holds this byte.
_SPLIT_DELIMITER = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """The ordinary pieces of a model with their ids and scores.

    Scores are log probabilities, or with ``merges`` the priorities of a byte-pair model. A
    character that is no piece becomes ``byte_ids`` if there are any, else ``unknown_id``.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    merges: bool
    byte_ids: Sequence[int] = ()
    unknown_id: int = 0

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Vocabulary":
        """Read a loaded model. A byte-pair model is known by its scores, which are whole ranks."""
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ordinary = [
            n for n in range(len(model)) if not any(test(n) for test in special)
        ]
        ids = dict(zip(model.id_to_piece(ordinary), ordinary))
        scores = dict(zip(ids, model.get_score(ordinary)))
        byte_ids = [n for n in range(len(model)) if model.is_byte(n)]
        merges = all(score.is_integer() for score in scores.values())
        return cls(ids, scores, merges, byte_ids, model.unk_id())


class ViterbiSegmenter:
    """Viterbi over the pieces that end at each character of a word.

    In a unigram model, the best path has the greatest sum of scores. In a byte-pair model, a piece
    may only follow one from which merging would have left it apart. Exactly one path meets that
    condition, and it is the one that merging gives (Berglund and van der Merwe, "Formalizing BPE
    Tokenization", 2023). Either way, the best path to a character depends on the prefix alone.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.isolates_line_feeds = bool(vocabulary.byte_ids) and "\n" not in "".join(
            vocabulary.ids
        )
        self._stems = {
            piece[:end] for piece in vocabulary.ids for end in range(1, len(piece))
        }
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merging_leaves_apart)

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each word. Any order is right, and sorted order shares the most work."""
        scores = self._vocabulary.scores
        merges = self._vocabulary.merges
        stems, stay_apart = self._stems, self._stay_apart
        # Per trie node on the way down: forward score, last piece, and where unended pieces start.
        forward = array("d", [0.0])
        last_pieces = [""]
        branches = [[0]]
        previous = ""
        for word in words:
            while not word.startswith(previous):
                previous = previous[:-1]
            shared = len(previous) + 1
            del forward[shared:], last_pieces[shared:], branches[shared:]
            starts = branches[-1]
            for end in range(shared, len(word) + 1):
                best_score, best_piece = -inf, ""
                unended, starts = starts, []
                for start in unended:
                    piece = word[start:end]
                    if piece in stems:
                        starts.append(start)
                    if (merges and best_piece) or (
                        piece not in scores and end - start > 1
                    ):
                        continue
                    piece = intern(piece)
                    score = forward[start] + scores.get(piece, self._unknown_score)
                    if score > best_score and (
                        not merges or stay_apart(last_pieces[start], piece)
                    ):
                        best_score, best_piece = score, piece
                starts.append(end)
                forward.append(best_score)
                last_pieces.append(best_piece)
                if end <= _SHARED_DEPTH:
                    branches.append(starts)
            previous = word[:_SHARED_DEPTH]
            yield self._trace_back(last_pieces)

    def segment_sorted(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word, worked out in the order of their trie."""
        order = pc.sort_indices(words)
        ids = pa.array(
            self.segment(words.take(order).to_pylist()), TOKEN_IDS_TYPE, size=len(words)
        )
        return ids.take(pc.sort_indices(order))

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        vocabulary = self._vocabulary
        ids = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in vocabulary.ids:
                ids.append(vocabulary.ids[piece])
            elif vocabulary.byte_ids:
                ids.extend(
                    vocabulary.byte_ids[byte] for byte in reversed(piece.encode())
                )
            elif ids[-1:] != [vocabulary.unknown_id]:
                ids.append(vocabulary.unknown_id)
            end -= len(piece)
        ids.reverse()
        return ids

    def _merging_leaves_apart(self, before: str, piece: str) -> bool:
        scores = self._vocabulary.scores
        parts = list(before + piece)
        while True:
            pairs = map(str.__add__, parts, parts[1:])
            offers = [
                (scores[pair], -place)
                for place, pair in enumerate(pairs)
                if pair in scores
            ]
            if not offers:
                return parts == ([before, piece] if before else [piece])
            place = -max(offers)[1]
            parts[place : place + 2] = [parts[place] + parts[place + 1]]


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Set ``piece_ids`` on every row to the ids that the model gives its whole ``text``.

    Null stays null, and an empty text has no ids. Control strings such as ``</s>`` in a text are
    ordinary text. The model file need only be readable where the job is started.
    """
    # A Python worker keeps its copy of a broadcast value from one task to the next.
    state = SimpleNamespace(
        model=SentencePieceProcessor(model_file=model_path), memory=None
    )
    shared = documents.sparkSession.sparkContext.broadcast(state)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = shared.value
        if worker.memory is None:
            worker.segmenter, worker.memory = (
                ViterbiSegmenter(Vocabulary.of(worker.model)),
                WordCache(),
            )
        for batch in slice_batches(batches, _SLICE_BYTES):
            texts = _pretokenize(
                batch["text"], worker.model, worker.segmenter.isolates_line_feeds
            )
            words = texts.values.cast(pa.string()).dictionary_encode()
            ids = worker.memory.ids_of(
                words.dictionary, worker.segmenter.segment_sorted
            )
            yield batch.append_column(
                "piece_ids", gather_token_ids(texts.offsets, words.indices, ids)
            )

    rows = documents.drop("piece_ids")
    schema = StructType([*rows.schema]).add("piece_ids", ArrayType(IntegerType()))
    encoded = rows.mapInArrow(encode, schema)
    return encoded.withColumn(
        "piece_ids", F.when(F.isnotnull("text"), F.col("piece_ids"))
    )


def decode_pieces(piece_ids: Column | str, model_path: str) -> Column:
    """The text that an array of ids stands for, as a plain expression.

    Null stays null. Control ids and ids that the model lacks give nothing, and bytes that aren't
    UTF-8 the replacement character. As in SentencePiece, an original ``▁`` returns as a blank.
    """
    model = SentencePieceProcessor(model_file=model_path)
    # Pieces may be parts of a character, so they are joined as bytes, written in hexadecimal.
    table = F.split(
        F.lit(",".join(_piece_to_bytes(model, n).hex() for n in range(len(model)))), ","
    )
    joined = F.array_join(
        F.transform(piece_ids, lambda piece_id: F.get(table, piece_id)), ""
    )
    text = F.make_valid_utf8(F.unhex(joined).cast("string"))
    return (
        F.regexp_replace(text, r"\A ", "")
        if model.normalize("a").startswith(SPACE_MARKER)
        else text
    )


def encode_and_verify(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces``, and whether a ``round_trip`` gives the text."""
    return encode_pieces(documents.select("doc_id", "text"), model_path).select(
        "doc_id",
        "piece_ids",
        F.coalesce(F.array_size("piece_ids"), F.lit(0))
        .cast("bigint")
        .alias("n_pieces"),
        decode_pieces("piece_ids", model_path)
        .eqNullSafe(F.col("text"))
        .alias("round_trip"),
    )


def _pretokenize(
    texts: pa.Array, model: SentencePieceProcessor, by_line: bool
) -> pa.ListArray:
    """Each text as the model normalizes it, cut before each run of marks, and ``by_line``."""
    mark = SPACE_MARKER.encode()
    marked = pa.array(
        [model.normalize(text or "") for text in texts.to_pylist()], pa.binary()
    )
    cuts = {mark: _SPLIT_DELIMITER + mark, mark + _SPLIT_DELIMITER: mark}
    if by_line:
        cuts[b"\n"] = _SPLIT_DELIMITER + b"\n" + _SPLIT_DELIMITER
    for old, new in cuts.items():
        marked = pc.replace_substring(marked, old, new)
    return pc.split_pattern(marked, _SPLIT_DELIMITER)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(SPACE_MARKER, " ").encode()
