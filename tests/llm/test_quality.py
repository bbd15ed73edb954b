import random
import re
from collections import Counter

from pyspark.sql import functions as F

from planledger.llm.corpus import read_table
from planledger.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from planledger.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from planledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_words,
    has_python_operator,
    split_words,
)
from tests.support.tables import to_multiset

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    counts = len(words), len("".join(words)), len(symbols), len(lines) - len(set(lines))
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(6)
    separators = [" "] * 6 + ["\n", "\n\n", "\r\n", " #* ", " "]
    texts = [
        "".join(
            word + rng.choice(separators) for word in generate_words(rng, n, 2 + n % 9)
        )
        for n in range(120)
    ]
    unique_words = [f"u{n}" for n in range(50)]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        "a a a",
        "a a a a",
        "spam " * 30_000,
    ]
    texts += [
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result = apply_quality_rules(
        compute_text_statistics(
            make_documents(spark, rows, "words", "n_words", "kept")
        ),
        [],
    )
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert to_multiset(result, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert result.where("kept = base_failed").isEmpty() and not has_python_operator(
        result
    )


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(7)
    points = [(n, rng.random(), rng.random(), rng.random()) for n in range(3000)]
    rows = [
        (*p, (p[1] > 0.6 and p[2] <= 0.5) or p[3] <= 0.1, p[0] % 40 == 0)
        for p in points
    ]
    rows += [
        (None, None, 0.1, None, None, False),
        (3000, None, None, None, True, False),
    ]
    examples = spark.createDataFrame(
        rows, ["doc_id", "x", "y", "z", "truth", "is_noise"]
    )
    rules = learn_rules(
        examples.withColumn("bad", F.expr("truth <> is_noise")), ["x", "y", "z"]
    )
    misclassified = examples.where(
        first_matching_rule(rules).isNotNull() != F.col("truth")
    )
    assert len(rules) <= 4 and misclassified.count() < 45


def test_first_matching_rule_takes_precedence(spark):
    high_x = Condition("x", True, 2.0)
    low_y = Condition("y", False, 0.5)
    df = spark.createDataFrame([(3, 0), (3, 1), (2, 0), (None, 0)], "x int, y int")
    matched_rules = df.select(
        first_matching_rule([Rule((high_x, low_y)), Rule((high_x,))])
    ).collect()
    assert [rule for (rule,) in matched_rules] == [
        "x > 2 AND y <= 0.5",
        "x > 2",
        None,
        None,
    ]


def test_learns_no_rules_without_usable_labels_or_documents(spark):
    statistics = compute_text_statistics(make_documents(spark, EDGE_CASE_ROWS))
    label_rows = [(-5, 0), (-5, 1), (-6, None), (None, 0), (404, 0)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    assert learn_quality_rules(statistics, labels) == []
    assert learn_quality_rules(statistics, labels.limit(0)) == []
    assert learn_quality_rules(statistics.limit(0), labels) == []


def test_learned_rules_generalize_to_holdout_set(spark, samples):
    data_dir = str(samples / "sf0.01")
    statistics = materialize(
        compute_text_statistics(read_table(spark, data_dir, "documents").repartition(8))
    )
    labels = read_table(spark, data_dir, "labels")
    rules = learn_quality_rules(statistics, labels.where("doc_id % 3 > 0"))
    holdout = apply_quality_rules(statistics, rules).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = to_multiset(holdout.where("NOT base_failed"), "quality", "kept")
    assert (
        confusion_matrix[1, False] <= 1
        and confusion_matrix[0, True] <= 1
        and confusion_matrix[0, False] >= 5
    )
