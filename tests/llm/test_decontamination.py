import random
from collections import Counter

import pytest

from planledger.llm.decontamination import (
    build_index,
    measure_contamination,
    decontaminate,
    find_phrases,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_words,
    extract_terms,
)
from tests.support.tables import to_multiset

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(doc_id, text, items):
    words = extract_terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_terms = extract_terms(item_text)
        size = min(10, len(item_terms))
        ngrams = {
            tuple(item_terms[n : n + size]) for n in range(len(item_terms) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
        bool(matched_positions),
    )


def test_contamination_matches_brute_force_scan(either_spark):
    rng = random.Random(1)
    passages = [generate_words(rng, size, 30) for size in (25, 14, 10, 9, 3)]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        items[0],
        (10, items[1][1]),
        (11, "ECHO " * 12),
        (12, "id"),
        (13, None),
        (14, "?!"),
    ]
    items += [(None, "twice over")]
    rows = [
        *EDGE_CASE_ROWS,
        (500, "echo " * 3000),
        (501, "echo " * 9),
        (502, "ÉCRIT-ID"),
    ]
    for doc_id in range(120):
        excerpt = rng.choice(passages)[rng.randrange(3) : rng.randrange(8, 26)]
        words = (
            generate_words(rng, rng.randrange(20), 30)
            + excerpt
            + generate_words(rng, doc_id % 5, 30)
        )
        rows.append((doc_id, rng.choice([" ", ", ", "\n"]).join(words).upper()))
    documents = make_documents(
        either_spark, rows, "term", "position", "text_hash", "word", "bits"
    )
    benchmark = either_spark.createDataFrame(items, ITEM_SCHEMA)

    expected = [reference_contamination(*row, items) for row in set(rows)]
    actual = measure_contamination(build_index(documents), benchmark).collect()
    assert Counter((*row[:3], tuple(row[3]), row[4]) for row in actual) == Counter(
        expected
    )

    contaminated_ids = {row[0] for row in expected if row[4]}
    decontaminated = decontaminate(documents, benchmark)
    assert decontaminated.columns == documents.columns
    assert to_multiset(decontaminated, "doc_id", "text") == Counter(
        row for row in rows if row[0] not in contaminated_ids
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_ordered_terms_within_slop(spark, tmp_path, slop):
    rng = random.Random(2)
    rows = [(doc_id, " ".join(generate_words(rng, 40, 5))) for doc_id in range(20)]
    phrases = ["w1 w2 w3", "W0, w0", "w4", "w1 w0 w1 w0 w2", "w1 unseen", "", None]
    expected = set()
    for doc_id, text in rows:
        words = text.split()
        for phrase in filter(None, phrases):
            for start in (
                n for n, word in enumerate(words) if word == extract_terms(phrase)[0]
            ):
                remaining_terms = extract_terms(phrase)
                for end in range(
                    start, min(len(words), start + len(remaining_terms) + slop)
                ):
                    if words[end] == remaining_terms[0] and not (
                        remaining_terms := remaining_terms[1:]
                    ):
                        expected.add((phrase, doc_id, start, end))
                        break

    build_index(make_documents(spark, rows), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    actual = find_phrases(
        index, spark.createDataFrame(zip(phrases), "phrase string"), slop
    )
    assert to_multiset(actual, "phrase", "doc_id", "start", "end") == Counter(expected)


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    index = build_index(make_documents(spark, [(1, "two words")]))
    assert measure_contamination(index, empty_benchmark).collect() == [
        (1, 2, 0, [], False)
    ]
    benchmark = spark.createDataFrame([(1, "two words")], ITEM_SCHEMA)
    assert measure_contamination(
        build_index(make_documents(spark, [])), benchmark
    ).isEmpty()
