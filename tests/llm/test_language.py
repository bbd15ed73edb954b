import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from planledger.llm.language import (
    identify_languages,
    filter_identified_documents,
    learn_profiles,
)
from planledger.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support.tables import to_multiset

# Synthetic training sentences.
EXAMPLES = [
    (1, "The cat sat on the mat, and then the other cat sat there too.", "en"),
    (2, "Die Katze saß auf der Matte, und die andere Katze schlief über ihr.", "de"),
    (3, "Кошка сидела на ковре, а другая кошка спала.", "ru"),
    (4, "They thought that this was the thing.", "en"),
    (5, "Nobody labelled this one.", None),
    (6, None, "en"),
    (7, "1234", "xx"),
]


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(EXAMPLES, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def profiles(examples):
    return learn_profiles(examples, size=60)


def build_ngram_profile(text, size):
    padded_words = [
        f" {word} " for word in re.findall(r"(?:[^\W\d_]|̇)+", (text or "").lower())
    ]
    ngrams = [
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    ]
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_profiles_rank_ngrams_per_language(profiles):
    assert profiles == {
        language: build_ngram_profile(
            " ".join(row[1] or "" for row in EXAMPLES if row[2] == language), 60
        )
        for language in ("de", "en", "ru")
    }


def test_predictions_minimize_out_of_place_distance(spark, profiles):
    def predict_language(text):
        if not (doc_profile := build_ngram_profile(text, 25)):
            return "und", 0.0
        distance, language = min(
            (
                sum(
                    abs(ngrams.index(g) - rank) if g in ngrams else 60
                    for rank, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, ngrams in profiles.items()
        )
        return language, 1 - distance / (60 * len(doc_profile))

    long_text = "the cat " * 2000 + "Katze über die Matte " * 30_000
    rows = [*EDGE_CASE_ROWS, (1, "ДРУГАЯ кошка"), (2, "猫"), (3, long_text), (4, "a")]
    result = identify_languages(
        make_documents(spark, rows, "score", "lang"), profiles, size=25
    )
    assert result.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    expected = Counter((doc_id, *predict_language(text)) for doc_id, text in rows)
    assert to_multiset(result, "doc_id", "lang_pred", "score") == expected
    assert predict_language(long_text)[0] == "de" and predict_language("猫") == (
        "de",
        0.0,
    )


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, profiles):
    rows = [
        (1, "the other cat"),
        (2, "猫がいる"),
        (3, "12 ?"),
        (4, None),
        (None, "die Katze"),
    ]
    documents = make_documents(spark, rows, "score", "rest", "lang_pred")
    filtered = filter_identified_documents(documents, profiles)
    assert filtered.dtypes == documents.dtypes
    assert to_multiset(filtered, "doc_id", "score") == {
        (1, "extra"): 1,
        (None, "extra"): 1,
    }


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(
    spark, examples
):
    profiles = learn_profiles(examples.limit(0))
    documents = make_documents(spark, [(1, "text"), (2, "2")])
    assert to_multiset(
        identify_languages(documents, profiles), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert to_multiset(filter_identified_documents(documents, profiles)) == {
        (1, "text"): 1
    }


def test_empty_input_returns_empty_result(spark, profiles):
    assert identify_languages(make_documents(spark, []), profiles).isEmpty()


def test_max_examples_preserves_rare_languages(spark):
    rows = [(n, "common words", "en") for n in range(300)] + [(300, "selten", "de")]
    examples = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert learn_profiles(examples, max_examples=20).keys() == {"de", "en"}


def test_accuracy_on_held_out_documents(spark, samples):
    held_out = document_languages(spark, str(samples / "sf0.01")).where("held_out")
    ground_truth = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        held_out.join(ground_truth, "doc_id")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    assert 200 < count < 300 and accuracy >= 0.99
