"""Benchmark contamination detection using a positional inverted index.

The index is partitioned by document, so it is built without a shuffle and can be reused across
benchmarks. Phrase search starts from the rarest term. Postings for common terms are only read for
the few candidate documents where the two rarest terms already occur at the expected distance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.subsets import DocumentSet, broadcast_if_small
from planledger.llm.text import DOCUMENT_KEY, let, terms, text_hash
from planledger.operators.keyed import lookup
from planledger.sources.scratch import keeping_only_result, materialize

WINDOW_WORDS = 10

_MATCH_KEY = ["phrase_id", *DOCUMENT_KEY, "start"]


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Build an index of postings (``doc_id``, ``text_hash``, ``position``, ``term``), one per word.

    A document with no words gets a single posting with a null term. The index is written to
    ``path`` if given, or to the shared scratch directory for the lifetime of the application.
    """
    postings = documents.select(
        "doc_id", text_hash(), terms("text").alias("terms")
    ).select(*DOCUMENT_KEY, F.posexplode_outer("terms").alias("position", "term"))
    if path is None:
        return materialize(postings)
    postings.write.parquet(path)
    return documents.sparkSession.read.schema(postings.schema).parquet(path)


def extract_item_ngrams(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each item's distinct n-grams of ``size`` words.

    An item shorter than ``size`` words yields a single phrase.
    """

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, size), " ")
        )

    ngrams = items.select(
        "item_id", F.explode(let(terms("text"), build_ngrams)).alias("phrase")
    )
    return ngrams.where("phrase <> ''").distinct()


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of every occurrence of each ``phrase``.

    ``start`` and ``end`` are the zero-based positions of the first and last word. Words must appear
    in order, with at most ``slop`` intervening words in total; 0 requires an exact match. Only the
    shortest match is returned for each start position. A phrase with no words matches nothing.
    """
    unique_phrases = phrases.select("phrase").distinct()
    phrase_ids = materialize(
        unique_phrases.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrase_terms = broadcast_if_small(_rank_terms_by_rarity(index, phrase_ids))

    def filter_postings(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
        return postings.join(query_terms.select("term"), "term", "left_semi")

    def match_terms(
        match_starts: DataFrame, query_terms: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Join each candidate start to the phrase terms found at their expected positions."""
        expected = match_starts.join(query_terms, "phrase_id").withColumn(
            "shift", _explode_slop_offsets(slop)
        )
        expected = expected.withColumn("position", F.expr("start + offset + shift"))
        return lookup(
            expected, postings, [*DOCUMENT_KEY, "position", "term"], "left_semi"
        )

    rare_postings = materialize(
        filter_postings(phrase_terms.where("rarity <= 2"), index)
    )
    anchors = rare_postings.join(phrase_terms.where("rarity = 1"), "term").withColumn(
        "shift", _explode_slop_offsets(slop)
    )
    starts = anchors.withColumn("start", F.expr("position - offset - shift")).select(
        *_MATCH_KEY
    )
    candidates = match_terms(
        starts, phrase_terms.where("rarity = least(2, length)"), rare_postings
    )
    candidates = materialize(candidates.select(*_MATCH_KEY).distinct())

    term_matches = match_terms(
        candidates,
        phrase_terms,
        filter_postings(phrase_terms, DocumentSet(candidates).keep(index)),
    )
    match_states = term_matches.groupBy(*_MATCH_KEY, "length").agg(
        _match_phrase_greedily(
            F.sort_array(F.collect_list(F.struct("offset", "shift")))
        ).alias("walk")
    )
    matches = lookup(
        match_states.where("walk.offset = length"), phrase_ids, ["phrase_id"], "inner"
    )
    return matches.selectExpr(
        "phrase", *DOCUMENT_KEY, "start", "start + length - 1 + walk.shift AS end"
    )


def measure_contamination(
    index: DataFrame, items: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` per indexed document.

    ``n_hit`` counts the words covered by a match of any benchmark n-gram. Null and empty texts
    have no words. Duplicate rows count once, and distinct texts sharing an id each get a row.
    An item with a null id contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    ngrams = materialize(extract_item_ngrams(items, ngram_size))
    matches = materialize(find_phrases(index, ngrams, slop))
    word_counts = index.groupBy(*DOCUMENT_KEY).agg(
        (F.max("position") + 1).alias("n_words")
    )
    hit_words = matches.select(
        *DOCUMENT_KEY, F.explode(F.sequence("start", "end")).alias("word")
    )
    hit_counts = hit_words.groupBy(*DOCUMENT_KEY).agg(
        F.count_distinct("word").alias("n_hit")
    )
    matched_items = lookup(
        matches.select("phrase", *DOCUMENT_KEY).distinct(), ngrams, ["phrase"]
    )
    matched_items = matched_items.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return lookup(
        word_counts, lookup(hit_counts, matched_items, DOCUMENT_KEY), DOCUMENT_KEY
    ).select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop all rows of any ``doc_id`` that matches a benchmark n-gram, preserving all columns."""

    @keeping_only_result
    def find_contaminated_ids() -> DataFrame:
        ngrams = extract_item_ngrams(items, ngram_size)
        return find_phrases(build_index(documents), ngrams, slop).select("doc_id")

    return DocumentSet(find_contaminated_ids()).drop(documents)


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with ``offset`` and ``rarity`` rank (1 = rarest in the corpus)."""
    phrase_terms = phrases.withColumn("terms", terms("phrase")).select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    vocabulary = broadcast_if_small(materialize(phrase_terms.select("term").distinct()))
    frequencies = index.join(vocabulary, "term", "left_semi").groupBy("term").count()
    rarity = F.row_number().over(
        Window.partitionBy("phrase_id").orderBy("count", "offset")
    )
    return materialize(
        lookup(phrase_terms, frequencies, ["term"]).withColumn("rarity", rarity)
    )


def _explode_slop_offsets(slop: int) -> Column:
    """Generate one row per allowed shift, from 0 to ``slop``. The first term is never shifted."""
    return F.explode(
        F.sequence(F.lit(0), F.when(F.col("offset") > 0, slop).otherwise(0))
    )


def _match_phrase_greedily(term_matches: Column) -> Column:
    """Match the longest phrase prefix, taking each term's first occurrence after the previous."""

    def advance(state: Column, term: Column) -> Column:
        is_next_term = (term.offset == state.offset) & (term.shift >= state.shift)
        return F.when(
            is_next_term, term.withField("offset", term.offset + 1)
        ).otherwise(state)

    return F.aggregate(term_matches, F.expr("struct(0 AS offset, 0 AS shift)"), advance)
