import random
import tracemalloc

import pytest
from sentencepiece import SentencePieceProcessor

from planledger.llm.corpus import PIECE_MODEL, read_table, get_tokenizer_path
from planledger.llm.pieces import (
    ViterbiSegmenter,
    Vocabulary,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support.tables import to_multiset


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceProcessor(model_file=path)


def make_edge_case_rows(model):
    """Generate rows with random pieces, repeated characters, control tokens and a very long word."""
    rng = random.Random(3)
    fragments = [model.id_to_piece(n).replace("▁", " ") for n in range(259, len(model))]
    fragments += [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "😀",
        "𓀀",
        "</s>",
        "<0x41>",
        "=",
        "aa",
    ] * 600
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 30))) for _ in range(1500)
    ]
    texts += [character * n for character in " -*=.a" for n in range(1, 40)]
    texts += ["".join(rng.choices("abcdeinst", k=50_000))]
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


def test_piece_ids_match_sentencepiece(spark, sample_dir, path, model):
    documents = make_documents(spark, make_edge_case_rows(model), "piece_ids")
    documents = documents.unionByName(read_table(spark, sample_dir, "documents"), True)
    for text, ids in (
        encode_pieces(documents, path).select("text", "piece_ids").collect()
    ):
        assert ids == (None if text is None else model.encode(text)), repr(text)


def test_all_texts_round_trip(spark, path, model):
    rows = make_edge_case_rows(model)
    verified = encode_and_verify(make_documents(spark, rows, "round_trip"), path)
    assert to_multiset(verified, "round_trip") == {(True,): len(rows)}
    assert encode_and_verify(make_documents(spark, []), path).isEmpty()


@pytest.mark.parametrize("length", [254, 255, 256, 700])
def test_segments_words_with_long_common_prefix(model, length):
    prefix = "".join(random.Random(5).choices("aeinst", k=length))
    texts = [
        *sorted(prefix + suffix for suffix in ("", "a", "ation", "ing", "s")),
        "then",
    ]
    actual = ViterbiSegmenter(Vocabulary.of(model)).segment(map(model.normalize, texts))
    assert list(actual) == model.encode(texts)


def test_peak_memory_per_character_is_bounded_for_long_word(model):
    segmenter = ViterbiSegmenter(Vocabulary.of(model))
    text = "nation" * 10_000
    tracemalloc.start()
    actual = list(segmenter.segment(map(model.normalize, [text, "then"])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == model.encode([text, "then"])
    assert peak_bytes < 40 * len(text)


def test_decoding_skips_control_and_unknown_ids_and_replaces_invalid_utf8(
    spark, path, model
):
    invalid_byte_id = model.piece_to_id("<0xE2>")
    ids = [1, *model.encode("a▁b"), None, -5, 99_999, invalid_byte_id, 2]
    decoded = spark.createDataFrame([(ids,)], "ids array<int>").select(
        decode_pieces("ids", path)
    )
    assert decoded.first()[0] == "a b�"


def test_unigram_segmentation_maximizes_likelihood_regardless_of_word_order():
    rng = random.Random(4)
    pieces = sorted({"".join(rng.choices("ab", k=1 + n % 4)) for n in range(40)})
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    segmenter = ViterbiSegmenter(
        Vocabulary({piece: n for n, piece in enumerate(pieces)}, scores, False)
    )

    def compute_best_score(word):
        candidate_scores = (
            scores[p] + compute_best_score(word[len(p) :])
            for p in pieces
            if word.startswith(p)
        )
        return max(candidate_scores, default=0.0)

    words = ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(200)]
    for input_words in (words, sorted(words)):
        for word, ids in zip(input_words, segmenter.segment(input_words)):
            assert "".join(pieces[n] for n in ids) == word
            assert sum(scores[pieces[n]] for n in ids) == pytest.approx(
                compute_best_score(word)
            )


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback():
    vocabulary = Vocabulary({"a": 1}, {"a": -0.5}, merges=False, unknown_id=0)
    assert list(ViterbiSegmenter(vocabulary).segment(["axya"])) == [[1, 0, 1]]
