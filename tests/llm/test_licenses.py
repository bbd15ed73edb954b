import random
import re

import pytest

from planledger.llm.license_templates import BASE_PHRASES, NOTICES
from planledger.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, make_documents, extract_terms


def matches(template, text):
    return list(
        TemplateAutomaton(template).matches(
            [word.encode() for word in extract_terms(text)]
        )
    )


def test_automaton_matches_equivalent_regex():
    template = (
        "<<beginOptional>>c<<endOptional>> a <<beginOptional>>b <<beginOptional>>c a"
        "<<endOptional>><<endOptional>> <<var;name=x;words=2>> b"
    )
    pattern = re.compile("c?a(b(ca)?)?.{1,2}b")
    rng = random.Random(10)
    for _ in range(300):
        text, expected, next_start = "".join(rng.choices("abc", k=16)), [], 0
        for start in range(16):
            ends = [end for end in range(17) if pattern.fullmatch(text, start, end)]
            if ends and start >= next_start:
                next_start = max(ends)
                expected.append((start, next_start - 1))
        assert [match[:2] for match in matches(template, " ".join(text))] == expected


@pytest.mark.parametrize(
    "template", [text for _, text in NOTICES], ids=[n for n, _ in NOTICES]
)
def test_notice_matches_with_and_without_optional_text(template):
    filled_template = re.sub("<<var.*?>>", " someone ", template)
    full_text = re.sub("<<.*?>>", " ", filled_template)
    required_text = filled_template
    while "<<" in required_text:
        required_text = re.sub(
            "<<beginOptional>>[^<]*<<endOptional>>", " ", required_text
        )
    for text in (full_text, required_text):
        assert [match[:2] for match in matches(template, text)] == [
            (0, len(extract_terms(text)) - 1)
        ]
    first, _, *rest = extract_terms(required_text)
    assert not matches(template, " ".join([first, "altered", *rest]))


@pytest.mark.parametrize(
    "template", ["", "<<var>>", "a <<beginOptional>> b", "a <<endOptional>>"]
)
def test_malformed_template_raises_value_error(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_scan_returns_matches_and_captured_fields(spark):
    # The notices and the copyright holder are fictional.
    texts = {
        1: "Copyright 2024 Émile Example. ALL rights\nreserved.",
        2: "filler " * 50_000 + "Licensed under CC BY-NC 4.0; MIT-license, mit license",
        3: "A permit license, the MIT licensed code and a general license to the public.",
        4: "Licensed under the Apache License, Version 2.0.",
    }
    rows = [*EDGE_CASE_ROWS, *texts.items()]
    result = scan_licenses(
        make_documents(spark, rows, "matches", "score", "n_words")
    ).collect()
    assert [row.n_words for row in result] == [
        len(extract_terms(text)) for _, text in rows
    ]
    actual = {
        row.doc_id: (
            [(m.label, m.start, m.end, m.fields) for m in row.matches],
            row.score,
        )
        for row in result
        if row.matches or row.score
    }
    assert actual == {
        1: ([("all-rights-reserved", 0, 6, {"copyright": "2024 Émile example"})], 1.0),
        2: (
            [
                ("cc-by-nc", 50_000, 50_006, {"version": "4"}),
                ("mit", 50_007, 50_008, {}),
                ("mit", 50_009, 50_010, {}),
            ],
            11 / 50_011,
        ),
        4: ([("apache-2.0", 0, 7, {}), ("apache", 3, 4, {})], 1.0),
    }


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_documents(spark, []), BASE_PHRASES).isEmpty()
