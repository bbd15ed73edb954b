"""Queries that run each operator on a full input table, replacing large outputs with digests."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.llm import capture_index, decontamination, language, quality
from planledger.llm.chat import extract_loss_span_texts, parse_turns
from planledger.llm.corpus import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from planledger.llm.license_templates import BASE_PHRASES
from planledger.llm.licenses import scan_licenses
from planledger.llm.line_dedup import dedup_lines
from planledger.llm.near_duplicates import similarity_groups
from planledger.llm.pieces import encode_and_verify
from planledger.llm.text import null_to_empty
from planledger.llm.token_files import read_token_files, write_token_files
from planledger.llm.tokenizing import WordEncoder
from planledger.llm.warc import write_archives
from planledger.sources.scratch import materialize, new_output_folder

END_OF_DOCUMENT_ID = 2
# Fallback record date for pages without a capture timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    index = decontamination.build_index(read_table(spark, data_dir, "documents"))
    overlap = decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` from profile training."""
    documents = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    profiles = language.learn_profiles(documents.where(fold != 2))
    predictions = language.identify_languages(
        documents.select("doc_id", "text"), profiles
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_and_verify(documents, model or get_tokenizer_path(PIECE_MODEL))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines dropped as duplicates of newer documents, and hash each remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(null_to_empty("text"), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base and learned quality rules."""
    statistics = materialize(
        quality.compute_text_statistics(read_table(spark, data_dir, "documents"))
    )
    rules = quality.learn_quality_rules(
        statistics, read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.apply_quality_rules(statistics, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages, index the archives, and return all captures from the merged index."""
    folder = folder or new_output_folder(spark, "web-archive")
    manifest = write_archives(
        read_table(spark, data_dir, "pages"), folder, UNKNOWN_CAPTURE_TIME
    )
    blocks = capture_index.build_index(manifest, f"{folder}/index")
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    history_columns = ["position", "url_key", "capture_number", "n_captures"]
    return capture_index.read_capture_histories(blocks).select(
        *record_columns, *history_columns
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the licenses it names or quotes."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        _join_sorted_distinct(base_matches.label).alias("base_labels"),
        _join_sorted_distinct(F.col("matches.label")).alias("labels"),
        "score",
    )


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and loss span text, parsed from its segments.

    Partial digests can't be combined, so only this step needs a whole conversation in one row.
    """
    turns = parse_turns("text")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_segment = F.struct(
        "segment",
        F.array_join(lines, "").alias("turns"),
        F.array_join(
            extract_loss_span_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("parts"),
        F.sum(F.size(turns)).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("expanded_tokens").alias("expanded_tokens"),
    )
    loss_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = folder or new_output_folder(spark, "token-files")
    encoder = WordEncoder(spark, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, encoder, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 80%."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def statement(name: str) -> str:
    """Load the equivalent DuckDB SQL for a query. The SQL assumes that table ids are unique."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _join_sorted_distinct(texts: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(texts)), ",")
