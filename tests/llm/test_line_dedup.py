import random
from collections import Counter, defaultdict

from planledger.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    ascii_lower,
    has_python_operator,
)
from tests.support.tables import to_multiset

SHARED_LINE = "A line that is in many documents"


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_reference_implementation(either_spark):
    rng = random.Random(5)
    pool = [f"Line {n} of a made-up pool" for n in range(900)]
    pool += [SHARED_LINE, f" \t{SHARED_LINE.upper()}\r", f" {SHARED_LINE}"] * 200
    pool += ["é" * 19, "é" * 20, "É" * 20, "", "short"] * 3
    texts = ("\n".join(rng.choices(pool, k=rng.randrange(1, 14))) for _ in range(300))
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (None, SHARED_LINE),
        (7, SHARED_LINE),
        (299, f"{SHARED_LINE}\n"),
    ]
    rows += [(-7, "\n".join(rng.choices(pool[800:] + ["own"] * 900, k=5000)))]
    documents = make_documents(
        either_spark, rows, "keep", "text_hash", "n_lines", "position", "rank"
    )

    result = dedup_lines(documents)
    assert to_multiset(result, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        reference_line_dedup(rows)
    )
    assert to_multiset(result, "keep", "text_hash") == {("extra", "extra"): len(rows)}
    assert not has_python_operator(result)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    rows = [
        (1, "x\n" * 130 + SHARED_LINE),
        (2, f"{SHARED_LINE}\nx\n{SHARED_LINE}"),
        (3, f"{SHARED_LINE}\n{SHARED_LINE}"),
    ]
    bitmaps = build_keep_bitmaps(make_documents(spark, rows)).select("doc_id", "keep")
    assert dict(bitmaps.collect()) == {1: {2: ~0b100}, 2: {0: ~0b101}}


def test_keeps_line_repeated_in_only_two_documents(spark):
    rows = [(doc_id, "\n".join([SHARED_LINE] * 500)) for doc_id in (1, 2, 2)]
    assert to_multiset(dedup_lines(make_documents(spark, rows)), "n_dropped") == {
        (0,): 3
    }


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
