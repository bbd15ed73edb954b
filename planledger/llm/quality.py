"""Document quality filtering on text statistics, using two base rules and a decision list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.decision_lists import (
    MAX_EXAMPLES,
    Rule,
    first_matching_rule,
    learn_rules,
)
from planledger.llm.text import let, lines, null_to_empty, total, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Features available to rules, as (numerator, denominator) counts. A zero denominator yields 0.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}

_WINDOW_WORDS = 3


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the counts and the :data:`FEATURES` per row. Null text yields all zeros.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by any trigram that
    occurs more than once in the text.
    """
    text = null_to_empty("text")
    tokenized = documents.select(
        "doc_id",
        "text",
        words("text").alias("words"),
        F.filter(lines("text"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_upper_case": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    counts_df = tokenized.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )
    return counts_df.withColumns(
        {
            name: F.coalesce(F.try_divide(*cols), F.lit(0.0))
            for name, cols in FEATURES.items()
        }
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that identify documents whose ``quality`` is 0 in ``labels``.

    Labels with a null id or quality are ignored. Conflicting labels resolve to the highest quality.
    """
    targets = labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("bad"))
    return learn_rules(statistics.join(targets, "doc_id"), list(FEATURES), max_examples)


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    The base rules reject short (including null and empty) or mostly repetitive text. Rows are
    evaluated independently, so duplicates get the same result and null ids have no effect.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    evaluated = statistics.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "rejected_by": first_matching_rule(rules),
        }
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))


def _count_repeated_words(all_words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by hash makes duplicates adjacent in O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(all_words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_dup_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            previous = F.get(ngrams, i - 1)
            following = F.get(ngrams, i + 1)
            return (ngram.content == previous.content) | (
                ngram.content == following.content
            )

        return F.sort_array(F.filter(ngrams, has_duplicate).start)

    def count_covered(starts: Column) -> Column:
        def get_span_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS))

        return total(F.transform(starts, get_span_length))

    last_start = F.size(all_words) - _WINDOW_WORDS
    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_ngram))
    return F.when(
        last_start > 0, let(let(ngrams, find_dup_starts), count_covered)
    ).otherwise(0)
